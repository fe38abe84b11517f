"""Mart queries over a snapshot. Each mart is built in a sandbox, with the snapshot as silver, and read back."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.marts import distortions
from ridelake.marts.gold import (
    CITY_MART,
    EXECUTIVE_MART,
    PASSENGER_MART,
    CORRECTED_PASSENGER_MART,
    build_mart,
)
from ridelake.schemas import PASSENGER_TARGETS, TRIP_TARGETS
from ridelake.sources.snapshot import read_tables, create_sandbox


def executive_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue, distance, ratings, passenger counts and targets per city, month and day type."""
    return build_mart(
        create_sandbox(spark, data_dir, silver=EXECUTIVE_MART.inputs), EXECUTIVE_MART
    ).read()


def city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive mart by trip-frequency bucket, with each bucket's share of the repeat passengers."""
    warehouse = create_sandbox(
        spark, data_dir, silver=EXECUTIVE_MART.inputs + CITY_MART.inputs
    )
    build_mart(warehouse, EXECUTIVE_MART)
    return build_mart(warehouse, CITY_MART).read()


def passenger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the established (legacy) passenger KPIs: counts multiplied by calendar days, first-day ratings only."""
    return build_mart(
        create_sandbox(spark, data_dir, silver=PASSENGER_MART.inputs), PASSENGER_MART
    ).read()


def passenger_view_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger KPIs with corrected counts and full-month ratings."""
    return build_mart(
        create_sandbox(spark, data_dir, silver=PASSENGER_MART.inputs),
        CORRECTED_PASSENGER_MART,
    ).read()


def passenger_view_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two passenger mart variants per city and month, flagging targets wrongly reported as met."""
    inputs = read_tables(spark, data_dir, *PASSENGER_MART.inputs)
    return distortions.compare_passenger_views(
        PASSENGER_MART.compute(*inputs), CORRECTED_PASSENGER_MART.compute(*inputs)
    )


def inflated_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-months whose targets the executive mart misstates because of duplicate target rows."""
    return distortions.find_inflated_targets(
        *read_tables(spark, data_dir, TRIP_TARGETS, PASSENGER_TARGETS)
    )
