"""Curation queries that run on a snapshot, treating its tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.curation import cleansing, repair
from ridelake.curation.city_history import merge_city_loads
from ridelake.curation.summaries import merge_summaries, find_restatements
from ridelake.schemas import (
    BRONZE,
    BUCKETS,
    CALENDAR,
    CITIES,
    CLEANSED_TRIPS,
    CURRENT_SUMMARIES,
    NAME_HISTORY,
    SILVER,
    SUMMARY,
    TRIPS,
)
from ridelake.sources.snapshot import read_table, create_sandbox
from ridelake.streaming.replay import split_into_batches


def cleanse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed trips, with one valid row per trip. All other rows are quarantined."""
    warehouse = create_sandbox(spark, data_dir, bronze=[TRIPS, CALENDAR, CITIES])
    cleansing.cleanse_trips(warehouse)
    return warehouse.read(SILVER, CLEANSED_TRIPS)


def remove_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sandbox copy of the repeat-trip buckets, deduplicated to the latest load of each file."""
    buckets_table = create_sandbox(spark, data_dir).table(BRONZE, BUCKETS)
    buckets_table.append(read_table(spark, data_dir, BUCKETS))
    repair.remove_repeated_loads(buckets_table)
    return buckets_table.read()


def upsert_passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert summaries and corrections batch by batch, and return the current summary per city and month."""
    warehouse = create_sandbox(spark, data_dir)
    for batch_df in split_into_batches(read_table(spark, data_dir, SUMMARY)):
        merge_summaries(warehouse, batch_df)
    return warehouse.read(SILVER, CURRENT_SUMMARIES)


def summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per restatement of a city's reported monthly passenger total."""
    return find_restatements(read_table(spark, data_dir, SUMMARY))


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the city loads in two chronological batches, and return the validity period of each city name."""
    warehouse = create_sandbox(spark, data_dir)
    for batch_df in split_into_batches(read_table(spark, data_dir, CITIES), count=2):
        merge_city_loads(warehouse, batch_df)
    return warehouse.read(SILVER, NAME_HISTORY)
