"""File ingestion queries that unpack a snapshot's files to a sandbox stage and load them from there."""

from collections.abc import Collection
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ridelake.ingest.feeds import (
    get_active_feeds,
    match_feed_id,
    register_unknown_folders,
)
from ridelake.ingest.loader import FileLoader
from ridelake.ingest.repairs import reload_repaired, get_repair_outcomes
from ridelake.ingest.screening import copied_files, describe_packed_files, header_drift
from ridelake.run import Run
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BRONZE_SCHEMAS,
    BUCKETS,
    CITIES,
    FEED_CONTROL,
    PASSENGER_TARGETS,
    RATING_TARGETS,
    RECORD_REPAIRS,
    STAGED_FILES,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
    with_lineage,
)
from ridelake.sources.snapshot import (
    SANDBOX_RUN_TIME,
    read_table,
    read_tables,
    create_sandbox,
)
from ridelake.sources.stage import Stage

LOADER_RUN = Run("svc_loader", SANDBOX_RUN_TIME)
REPAIR_RUN = Run("svc_loader", SANDBOX_RUN_TIME + timedelta(weeks=1))
DEPLOY_RUN = Run("svc_deploy", SANDBOX_RUN_TIME)


def load_passenger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger summary files, whose headers vary, and return the bronze table."""
    return _load_table(spark, data_dir, SUMMARY)


def load_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city files, which contain quoted names and invalid bytes, and return the bronze table."""
    return _load_table(spark, data_dir, CITIES)


def load_repeat_trip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the repeat-trip distribution files and return the bronze table."""
    return _load_table(spark, data_dir, BUCKETS)


def load_target_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new-passenger target files and return the bronze table."""
    return _load_table(spark, data_dir, PASSENGER_TARGETS)


def load_target_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip target files and return the bronze table. Records with type mismatches are rejected."""
    return _load_table(spark, data_dir, TRIP_TARGETS)


def load_rating_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the city rating target files and return the bronze table."""
    return _load_table(spark, data_dir, RATING_TARGETS)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the trip exports and return the trips table with lineage columns."""
    return _load_table(spark, data_dir, TRIPS)


def load_active_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all active feeds and return the process log with each file's status, counts and first error."""
    return _load(spark, data_dir).log.read()


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all active feeds and return the rejected records with their location, reason and raw text."""
    return (
        _load(spark, data_dir)
        .quarantine.read()
        .drop("file_format", "header", "load_timestamp")
    )


def reload_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repairs a week after the initial load and return the outcome of each quarantined record."""
    warehouse = _load(spark, data_dir).warehouse
    repairs = read_table(spark, data_dir, RECORD_REPAIRS)
    reload_repaired(warehouse, repairs, REPAIR_RUN)
    return get_repair_outcomes(warehouse, repairs)


def archive_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive the staged files, and return each file's final location and the reason for it."""
    return _load(spark, data_dir).outcomes()


def register_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged folders that match no existing feed and return the new control rows."""
    files, existing_feeds = read_tables(spark, data_dir, STAGED_FILES, FEED_CONTROL)
    control = create_sandbox(spark, data_dir).table(AUDIT, FEED_CONTROL)
    control.append(existing_feeds)
    return register_unknown_folders(control, files, DEPLOY_RUN).drop(
        "bronze_table_name",
        "archive_file_path",
        "complete_archive_file_path",
        "file_format_type",
    )


def staged_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts staged for each table and how they differ from its schema."""
    files, control = read_tables(spark, data_dir, STAGED_FILES, FEED_CONTROL)
    return header_drift(describe_packed_files(files), get_active_feeds(control))


def copied_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged files that duplicate another file under a new name and would load its rows twice."""
    files, control = read_tables(spark, data_dir, STAGED_FILES, FEED_CONTROL)
    return copied_files(describe_packed_files(files), get_active_feeds(control))


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return _load(spark, data_dir, [table_name]).warehouse.read(BRONZE, table_name)


def _load(
    spark: SparkSession, data_dir: str, table_names: Collection[str] | None = None
) -> FileLoader:
    """Load the staged files into empty bronze tables, all of which have lineage columns."""
    schemas = {name: with_lineage(schema) for name, schema in BRONZE_SCHEMAS.items()}
    warehouse = replace(
        create_sandbox(spark, data_dir, audit=[FEED_CONTROL]), bronze_schemas=schemas
    )
    loader = FileLoader(warehouse, Stage(warehouse.root / "stage"), LOADER_RUN)
    feeds = loader.prepare(table_names)
    files = read_table(spark, data_dir, STAGED_FILES)
    if table_names is not None:
        files = files.where(match_feed_id(feeds, "stage_path").isNotNull())
    loader.stage.unpack(files)
    loader.load_feeds(feeds)
    return loader
