"""Parse the monthly feeds' string columns into dates and numbers. Unparseable values become null.

A parsed feed has ``city_id``, ``date`` (the month as provided, which isn't always the first of the
month), ``start_of_month``, the feed's value columns and any lineage columns present in the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ridelake.functions.months import month_start
from ridelake.functions.text import iso_date, whole_number
from ridelake.schemas import LINEAGE_SCHEMA

CITY_MONTH_KEY = ["city_id", "start_of_month"]
PASSENGER_COUNT_COLUMNS = ["new_passengers", "repeat_passengers", "total_passengers"]


def parse_feed_month(feed: DataFrame) -> Column:
    """Return a feed's ``month`` column as a date, whether it is stored as a date or a string."""
    return (
        F.col("month")
        if isinstance(feed.schema["month"].dataType, DateType)
        else iso_date("month")
    )


def normalize_monthly_feed(feed: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Select a monthly feed's standard key columns, ``value_cols`` and any lineage columns."""
    date = parse_feed_month(feed)
    lineage_cols = [name for name in LINEAGE_SCHEMA.names if name in feed.columns]
    return feed.select(
        "city_id",
        date.alias("date"),
        month_start(date).alias("start_of_month"),
        *value_cols,
        *lineage_cols,
    )


def parse_summary(summary: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse ``new_passengers``, ``repeat_passengers`` and ``total_passengers``, and select any ``extra_cols``."""
    return normalize_monthly_feed(
        summary,
        whole_number("new_passengers").alias("new_passengers"),
        whole_number("repeat_passenger").alias("repeat_passengers"),
        whole_number("total_passengers").alias("total_passengers"),
        *extra_cols,
    )


def parse_buckets(buckets: DataFrame) -> DataFrame:
    """Parse ``repeat_passenger_count`` into ``passengers``, keeping the raw column and the ``trip_count`` label."""
    passengers = whole_number("repeat_passenger_count").alias("passengers")
    return normalize_monthly_feed(
        buckets, "trip_count", "repeat_passenger_count", passengers
    )


def parse_trip_targets(trip_targets: DataFrame) -> DataFrame:
    """Parse the trip targets feed, with ``target_trips`` as its value column."""
    return normalize_monthly_feed(
        trip_targets, F.col("total_target_trips").alias("target_trips")
    )


def parse_passenger_targets(passenger_targets: DataFrame) -> DataFrame:
    """Parse the passenger targets feed, with ``target_new_passengers`` as its value column."""
    return normalize_monthly_feed(
        passenger_targets,
        whole_number("target_new_passengers").alias("target_new_passengers"),
    )
