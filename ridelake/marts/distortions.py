"""Measure how the marts' known issues affect their metrics, to help decide whether reports should migrate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.months import month_key, month_start
from ridelake.marts.executive import aggregate_joined_targets
from ridelake.marts.monthly_feeds import (
    CITY_MONTH_KEY,
    parse_passenger_targets,
    parse_trip_targets,
)
from ridelake.operators.bags import union_all, drop_null_rows
from ridelake.operators.latest import latest_non_null_value


def compare_passenger_views(established: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare the established (legacy) and corrected passenger marts per city and month.

    If a mart has several rows for a city and month, the maximum value is used. ``falsely_met`` flags a
    new-passenger target that only the established variant reports as met.
    """
    variants = {"established": established, "corrected": corrected}
    metrics = {
        "new_passengers": "new_passengers",
        "rating": "avg_passenger_rating",
        "attainment": "new_pax_target_attainment",
    }
    pivoted_metrics = [
        F.max(F.when(F.col("form") == variant, F.col(column))).alias(
            f"{variant}_{name}"
        )
        for name, column in metrics.items()
        for variant in variants
    ]
    return (
        union_all(
            mart.withColumn("form", F.lit(variant))
            for variant, mart in variants.items()
        )
        .groupBy("city_id", month_key("start_of_month").alias("month"))
        .agg(*pivoted_metrics)
        .withColumn(
            "falsely_met",
            (F.col("established_attainment") >= 1)
            & (F.col("corrected_attainment") < 1),
        )
    )


def find_inflated_targets(
    trip_targets: DataFrame, passenger_targets: DataFrame
) -> DataFrame:
    """Return the city-months whose targets in the executive mart differ from the latest targets.

    The mart sums duplicates and corrections, and duplicates of one target type also multiply the other type.
    """
    mart_targets = aggregate_joined_targets(trip_targets, passenger_targets).select(
        "city_id",
        month_start("date").alias("start_of_month"),
        F.col("total_target_trips").alias("mart_target_trips"),
        F.col("target_new_passengers").alias("mart_target_new_passengers"),
    )
    all_targets = union_all(
        [
            mart_targets,
            parse_trip_targets(trip_targets),
            parse_passenger_targets(passenger_targets),
        ]
    )
    agg_exprs, has_mismatch = [], F.lit(False)
    for name in ("target_trips", "target_new_passengers"):
        agg_exprs += [
            F.sum(f"mart_{name}").alias(f"mart_{name}"),
            latest_non_null_value(name).alias(f"current_{name}"),
        ]
        has_mismatch |= F.col(f"mart_{name}") != F.col(f"current_{name}")
    monthly = drop_null_rows(all_targets, *CITY_MONTH_KEY).groupBy(
        "city_id", month_key("start_of_month").alias("month")
    )
    return monthly.agg(*agg_exprs).where(has_mismatch)
