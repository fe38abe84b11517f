"""Business reports on revenue, demand, passengers and targets.

Each report aggregates trips first. Window functions run only over partitions whose size is bounded by
the calendar, such as one city's months; cross-city totals are aggregated separately and joined back.
"""
