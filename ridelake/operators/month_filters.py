"""Helpers for collecting a DataFrame's month partitions and filtering by them."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.months import NULL_MONTH_PARTITION, month_start


def collect_distinct_months(df: DataFrame, month_col: Column) -> list[str]:
    """Collect the distinct month partition names. Their number is bounded by the calendar, not by data volume."""
    return [name for (name,) in df.select(month_col).distinct().collect()]


def filter_by_months(
    df: DataFrame, date_col: Column, months: Collection[str]
) -> DataFrame:
    """Return the rows whose date falls in one of the given month partitions."""
    month_starts = F.lit(
        [month for month in months if month != NULL_MONTH_PARTITION]
    ).cast("array<date>")
    # The range predicate is logically redundant, but lets the Parquet scan skip row groups.
    in_range = date_col.between(
        F.array_min(month_starts), F.last_day(F.array_max(month_starts))
    )
    in_months = in_range & F.array_contains(month_starts, month_start(date_col))
    return df.where(
        in_months | date_col.isNull() if NULL_MONTH_PARTITION in months else in_months
    )
