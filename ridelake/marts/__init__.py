"""Gold marts: executive, city and passenger KPIs per city and month.

The marts read silver without deduplicating it, so a duplicate calendar, city or target row multiplies
the rows it matches. To avoid join fan-out, the marts count duplicates and weight by that count instead.
"""
