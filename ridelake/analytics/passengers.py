"""Passenger acquisition and retention reports by city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import sum_if
from ridelake.functions.months import month_index, month_key
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY, parse_buckets, parse_summary
from ridelake.operators.bags import drop_null_rows
from ridelake.operators.latest import get_latest_values
from ridelake.operators.shares import with_group_totals

# Maps each repeat-trip bucket label to its number of trips per passenger.
TRIP_COUNT_BY_BUCKET = {
    f"{trip_count}-Trips": trip_count for trip_count in range(2, 11)
}


def parse_bucket_trip_count(label: Column | str) -> Column:
    """Return the trip count for a bucket label, or null if the label is unknown."""
    return F.try_element_at(
        F.map_from_arrays(
            F.lit(list(TRIP_COUNT_BY_BUCKET)),
            F.lit(list(TRIP_COUNT_BY_BUCKET.values())),
        ),
        label,
    )


def compute_repeat_frequency(buckets: DataFrame) -> DataFrame:
    """Compute each city's share of repeat passengers with exactly N and at least N trips, across all months."""
    valid_buckets = drop_null_rows(parse_buckets(buckets), "city_id").where(
        F.col("trip_count").isin(*TRIP_COUNT_BY_BUCKET) & (F.col("passengers") >= 0)
    )
    bucket_structs = [
        F.struct(
            F.lit(trip_count).alias("trips_per_passenger"),
            sum_if(F.col("trip_count") == label, F.col("passengers")).alias(
                "passengers"
            ),
        )
        for label, trip_count in TRIP_COUNT_BY_BUCKET.items()
    ]
    city_totals = valid_buckets.groupBy("city_id").agg(
        F.array(*bucket_structs).alias("buckets"), F.sum("passengers").alias("total")
    )
    cumulative_passengers = F.sum("passengers").over(
        Window.partitionBy("city_id").orderBy(F.desc("trips_per_passenger"))
    )
    return (
        city_totals.select("city_id", F.inline("buckets"), "total")
        .withColumns(
            {
                "bucket_share": F.try_divide("passengers", "total"),
                "share_at_least": F.try_divide(cumulative_passengers, "total"),
            }
        )
        .drop("total")
    )


def compute_repeat_rate_trend(summary: DataFrame) -> DataFrame:
    """Compute each city's monthly and rolling three-month repeat rates, plus the network-wide rate.

    All rates are ratios of sums.
    """
    repeat_sum = F.sum("repeat_passengers")
    total_sum = F.sum("total_passengers")
    monthly = (
        drop_null_rows(
            parse_summary(summary),
            *CITY_MONTH_KEY,
            "repeat_passengers",
            "total_passengers",
        )
        .groupBy(CITY_MONTH_KEY)
        .agg(repeat_sum.alias("repeat_passengers"), total_sum.alias("total_passengers"))
    )
    rolling_window = (
        Window.partitionBy("city_id")
        .orderBy(month_index("start_of_month"))
        .rangeBetween(-2, 0)
    )
    return with_group_totals(
        monthly, ["start_of_month"], network_rate=F.try_divide(repeat_sum, total_sum)
    ).select(
        "city_id",
        month_key("start_of_month").alias("month"),
        "repeat_passengers",
        "total_passengers",
        F.try_divide("repeat_passengers", "total_passengers").alias("repeat_rate"),
        F.try_divide(
            repeat_sum.over(rolling_window), total_sum.over(rolling_window)
        ).alias("three_month_rate"),
        "network_rate",
    )


def top_and_bottom_cities(summary: DataFrame, n: int = 3) -> DataFrame:
    """Return the top and bottom ``n`` cities by new passengers per month, using the latest reported values."""
    new_passengers = get_latest_values(
        parse_summary(summary), CITY_MONTH_KEY, "new_passengers"
    )

    def rank_cities(side: str, sort_order: Column) -> DataFrame:
        # Spark pushes the rank limit into each task before the shuffle, so no task sorts a whole month.
        rank = F.row_number().over(
            Window.partitionBy("start_of_month").orderBy(sort_order, "city_id")
        )
        return new_passengers.withColumns({"side": F.lit(side), "place": rank}).where(
            F.col("place") <= n
        )

    ranked = rank_cities("top", F.desc("new_passengers")).unionByName(
        rank_cities("bottom", F.asc("new_passengers"))
    )
    network_totals = new_passengers.groupBy("start_of_month").agg(
        F.sum("new_passengers").alias("network")
    )
    return ranked.join(network_totals, "start_of_month", "left").select(
        month_key("start_of_month").alias("month"),
        "side",
        "place",
        "city_id",
        "new_passengers",
        F.try_divide("new_passengers", "network").alias("network_share"),
    )
