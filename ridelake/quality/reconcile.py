"""Reconciliation reports for tables that should be consistent with each other."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero, sum_if, sum_or_zero
from ridelake.functions.months import month_key, month_start
from ridelake.functions.trips import NEW, passenger_class
from ridelake.marts.monthly_feeds import (
    CITY_MONTH_KEY,
    PASSENGER_COUNT_COLUMNS,
    normalize_monthly_feed,
    parse_buckets,
    parse_summary,
)
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.operators.bags import count_row_occurrences, union_all
from ridelake.operators.joins import skew_aware_join


def reconcile_trips_with_gold(
    trips_df: DataFrame, calendar_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Reconcile monthly bronze trip counts and revenue with the executive mart.

    A trip counts once per matching combination of calendar and city rows: it is dropped if either
    dimension row is missing, and fans out if either is duplicated.
    """
    joined_df = skew_aware_join(
        trips_df,
        count_row_occurrences(calendar_df.select("date"), "day_rows"),
        "date",
        "left",
    )
    totals_df = joined_df.groupBy(
        "city_id", month_start("date").alias("month"), "day_rows"
    ).agg(F.count("*").alias("trips"), sum_or_zero("fare_amount").alias("revenue"))
    trip_count = F.col("trips")
    fanout = or_zero(F.col("day_rows") * F.col("city_rows"))
    return (
        skew_aware_join(
            totals_df,
            count_row_occurrences(cities_df.select("city_id"), "city_rows"),
            "city_id",
            "left",
        )
        .groupBy(month_key("month").alias("month"))
        .agg(
            F.sum(trip_count).alias("bronze_trips"),
            sum_if(F.isnull("day_rows"), trip_count).alias("no_calendar_trips"),
            sum_if(F.isnotnull("day_rows") & F.isnull("city_rows"), trip_count).alias(
                "no_city_trips"
            ),
            sum_if(fanout > 0, trip_count * (fanout - 1)).alias("extra_trips"),
            F.sum(trip_count * fanout).alias("gold_trips"),
            F.sum("revenue").alias("bronze_revenue"),
            F.sum(F.col("revenue") * fanout).alias("gold_revenue"),
        )
    )


def reconcile_passenger_feeds_with_trips(
    trips_df: DataFrame, summary_df: DataFrame, buckets_df: DataFrame
) -> DataFrame:
    """Compare the passenger summary with its own subtotals, the buckets and the trips per city and month."""
    new_trips_df = aggregate_by_city_month(
        trips_df, new_trips=F.count_if(passenger_class(F.col("passenger_type")) == NEW)
    )
    totals_df = (
        union_all([new_trips_df, parse_summary(summary_df), parse_buckets(buckets_df)])
        .dropna(subset=CITY_MONTH_KEY)
        .groupBy("city_id", F.col("start_of_month").alias("month"))
        .agg(
            *(F.sum(name).alias(name) for name in PASSENGER_COUNT_COLUMNS),
            F.sum("passengers").alias("bucket_passengers"),
            sum_or_zero("new_trips").alias("new_trips"),
        )
    )
    new_passengers, repeat_passengers, total_passengers = map(
        F.col, PASSENGER_COUNT_COLUMNS
    )
    return totals_df.withColumns(
        {
            "month": month_key("month"),
            "total_gap": total_passengers - new_passengers - repeat_passengers,
            "bucket_gap": repeat_passengers - F.col("bucket_passengers"),
            "new_gap": new_passengers - F.col("new_trips"),
        }
    )


def find_coverage_gaps(
    trips_df: DataFrame, monthly_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find each feed's city-months with trips but no feed rows (NO_FEED) or feed rows but no trips (NO_TRIPS)."""
    feed_dfs = [
        normalize_monthly_feed(df, F.lit(name).alias("feed"))
        for name, df in monthly_tables.items()
    ]
    counts_df = (
        union_all([aggregate_by_city_month(trips_df, trips=F.count("*")), *feed_dfs])
        .dropna(subset=CITY_MONTH_KEY)
        .groupBy(CITY_MONTH_KEY)
        .agg(
            sum_or_zero("trips").alias("trips"),
            *(F.count_if(F.col("feed") == name).alias(name) for name in monthly_tables),
        )
        .unpivot(
            [*CITY_MONTH_KEY, "trips"], list(monthly_tables), "table_name", "feed_rows"
        )
    )
    has_trips = F.col("trips") > 0
    return counts_df.where(has_trips != (F.col("feed_rows") > 0)).select(
        "table_name",
        "city_id",
        month_key("start_of_month").alias("month"),
        F.when(has_trips, "NO_FEED").otherwise("NO_TRIPS").alias("gap"),
        F.greatest("trips", "feed_rows").alias("row_count"),
    )
