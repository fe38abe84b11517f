"""Aggregate trips to the grain of the monthly feeds."""

from pyspark.sql import Column, DataFrame

from ridelake.functions.months import month_start
from ridelake.operators.bags import drop_null_rows


def aggregate_by_city_month(trips: DataFrame, /, **measures: Column) -> DataFrame:
    """Aggregate ``measures`` per ``city_id`` and ``start_of_month``, excluding trips with a null city or date."""
    grouped = drop_null_rows(trips, "city_id", "date").groupBy(
        "city_id", month_start("date").alias("start_of_month")
    )
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))
