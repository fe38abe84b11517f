"""Queries that run the incremental jobs on a snapshot replayed into a sandbox.

After each batch, the job resumes from its checkpoint and runs until it has caught up.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.environment import DEFAULT_CONFIG_DIR
from ridelake.ingest.loader import FileLoader
from ridelake.ingest.queries import LOADER_RUN
from ridelake.marts.gold import CITY_MART, EXECUTIVE_MART, PASSENGER_MART
from ridelake.quality.lineage import summarize_loaded_files
from ridelake.quality.rules import load_checks
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BRONZE_SCHEMAS,
    BUCKETS,
    CALENDAR,
    DAILY_TOTALS,
    FEED_CONTROL,
    FILE_FED_TABLES,
    GOLD,
    PASSENGER_TARGETS,
    STAGED_FILES,
    SUMMARY,
    TARGET_PROGRESS,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.sources.snapshot import read_table, create_sandbox
from ridelake.sources.stage import Stage
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming import gold
from ridelake.streaming.ingest import ingest_new_files
from ridelake.streaming.quality import (
    TRIP_STREAM_RULES_FILE,
    refresh_quality_report,
    report_table_name,
)
from ridelake.streaming.replay import split_into_batches, replay_snapshot
from ridelake.streaming.silver import refresh_mirror
from ridelake.streaming.trip_totals import (
    refresh_distinct_totals,
    refresh_target_progress,
)


def stream_ingest_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six scheduled feeds' files in arrival order and summarize what each file loaded into bronze."""
    warehouse = create_sandbox(spark, data_dir, audit=[FEED_CONTROL])
    loader = FileLoader(warehouse, Stage(warehouse.root / "stage"), LOADER_RUN)
    arrival_time = F.unix_micros(F.col("modified_at").cast("timestamp_ltz"))
    for files in split_into_batches(
        read_table(spark, data_dir, STAGED_FILES), arrival_time
    ):
        loader.stage.unpack(files)
        ingest_new_files(loader)
    return summarize_loaded_files(
        {name: warehouse.read(BRONZE, name) for name in FILE_FED_TABLES}
    )


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips after streaming all appends from bronze."""
    return (
        _replay_trips(spark, data_dir, partial(refresh_mirror, name=TRIPS))
        .mirror(TRIPS)
        .read()
    )


def refresh_executive_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive mart, refreshed incrementally as trips, summaries and targets arrive."""
    streamed_tables = (TRIPS, SUMMARY, TRIP_TARGETS, PASSENGER_TARGETS)
    return EXECUTIVE_MART.table(
        _replay_silver(spark, data_dir, streamed_tables, gold.refresh_executive_view)
    ).read()


def refresh_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city mart, refreshed downstream of the executive mart as trips and buckets arrive."""
    return CITY_MART.table(
        _replay_silver(
            spark, data_dir, (TRIPS, BUCKETS), gold.refresh_executive_and_city
        )
    ).read()


def refresh_passenger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passenger mart, refreshed incrementally as all inputs except the calendar arrive."""
    streamed_tables = [name for name in PASSENGER_MART.inputs if name != CALENDAR]
    return PASSENGER_MART.table(
        _replay_silver(spark, data_dir, streamed_tables, gold.refresh_passenger_view)
    ).read()


def stream_distinct_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per city, counting duplicate rows once."""
    return _replay_trips(spark, data_dir, refresh_distinct_totals).read(
        GOLD, DAILY_TOTALS
    )


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, uniqueness and row-count report for trips, refreshed incrementally as they arrive."""
    refresh = partial(
        refresh_quality_report,
        checks=load_checks(DEFAULT_CONFIG_DIR / TRIP_STREAM_RULES_FILE),
    )
    return (
        _replay_trips(spark, data_dir, refresh)
        .read(AUDIT, report_table_name(TRIPS))
        .drop("table_name")
    )


def stream_target_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's trip count against its monthly target, with the date the target was reached."""
    return _replay_trips(spark, data_dir, refresh_target_progress).read(
        GOLD, TARGET_PROGRESS
    )


def _replay_trips(
    spark: SparkSession, data_dir: str, refresh: Callable[[Warehouse], None]
) -> Warehouse:
    """Replay the trips into bronze; the other tables are complete from the start."""
    warehouse = create_sandbox(spark, data_dir, bronze=BRONZE_SCHEMAS.keys() - {TRIPS})
    replay_snapshot(
        spark,
        data_dir,
        {TRIPS: warehouse.table(BRONZE, TRIPS)},
        lambda: refresh(warehouse),
    )
    return warehouse


def _replay_silver(
    spark: SparkSession,
    data_dir: str,
    streamed_tables: Collection[str],
    refresh: Callable[[Warehouse], None],
) -> Warehouse:
    """Replay ``streamed_tables`` into silver; the other tables are complete from the start."""
    warehouse = create_sandbox(
        spark,
        data_dir,
        silver=[name for name in BRONZE_SCHEMAS if name not in streamed_tables],
    )
    targets = {name: warehouse.mirror(name) for name in streamed_tables}
    replay_snapshot(spark, data_dir, targets, lambda: refresh(warehouse))
    return warehouse
