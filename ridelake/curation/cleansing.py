"""Trip cleansing: keep one valid row per trip and quarantine all other rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.concurrency import run_concurrently
from ridelake.functions.trips import passenger_class, valid_rating_or_null
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.latest import get_top_row_per_key, get_superseded_rows
from ridelake.schemas import (
    BRONZE,
    CALENDAR,
    CITIES,
    CLEANSED_TRIPS,
    QUARANTINED_TRIPS,
    SILVER,
    TRIPS,
)
from ridelake.sources.warehouse import Warehouse


def split_trips(
    trips_df: DataFrame, calendar_df: DataFrame, cities_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split trips into cleansed rows and quarantined rows, which keep their raw values and get a ``reason``.

    City IDs are trimmed and upper-cased, passenger types are normalized and out-of-range ratings are set to null.
    Valid rows are deduplicated by trip ID, keeping the one with the highest fare.
    """
    normalized_df = trips_df.withColumn(
        "original", F.struct(*trips_df.columns)
    ).withColumns(
        {
            "city_id": F.upper(F.trim("city_id")),
            "passenger_type": passenger_class(F.trim("passenger_type"), otherwise=None),
            "passenger_rating": valid_rating_or_null(F.col("passenger_rating")),
            "driver_rating": valid_rating_or_null(F.col("driver_rating")),
        }
    )
    for join_key, dim_df in (("date", calendar_df), ("city_id", cities_df)):
        normalized_df = skew_aware_join(
            normalized_df,
            dim_df.select(join_key, F.lit(True).alias(f"known_{join_key}")).distinct(),
            join_key,
            "left",
        )
    reject_reason = (
        F.when(F.isnull("trip_id"), "NO_TRIP_ID")
        .when(F.isnull("known_date"), "UNKNOWN_DATE")
        .when(F.isnull("known_city_id"), "UNKNOWN_CITY")
        .when(F.col("fare_amount") < 0, "NEGATIVE_FARE")
        .when(F.col("distance_travelled_km") < 0, "NEGATIVE_DISTANCE")
    )
    valid_df = normalized_df.where(reject_reason.isNull()).select(
        *trips_df.columns, "original"
    )
    rejected_df = normalized_df.where(reject_reason.isNotNull()).select(
        "original.*", reject_reason.alias("reason")
    )

    deduplicated_df = get_top_row_per_key(
        valid_df.drop("original"), ["trip_id"], ["fare_amount"]
    )
    superseded_df = get_superseded_rows(valid_df, ["trip_id"], ["fare_amount"])
    return deduplicated_df, rejected_df.unionByName(
        superseded_df.select("original.*", F.lit("SUPERSEDED").alias("reason"))
    )


def cleanse_trips(warehouse: Warehouse) -> None:
    """Rebuild the silver cleansed and quarantined trip tables from bronze."""
    cleansed_df, quarantined_df = split_trips(
        *(warehouse.read(BRONZE, name) for name in (TRIPS, CALENDAR, CITIES))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SILVER, CLEANSED_TRIPS).overwrite(cleansed_df),
        lambda: warehouse.table(SILVER, QUARANTINED_TRIPS).overwrite(quarantined_df),
    )
