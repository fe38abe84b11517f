"""Data quality reports that treat a snapshot's tables as the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.environment import DEFAULT_CONFIG_DIR
from ridelake.quality import checks, lineage, profile, reconcile
from ridelake.quality.rules import load_checks
from ridelake.schemas import (
    BRONZE_SCHEMAS,
    BUCKETS,
    CALENDAR,
    CITIES,
    FILE_FED_TABLES,
    LINEAGE_SCHEMA,
    MONTHLY_TABLES,
    SUMMARY,
    TRIPS,
)
from ridelake.sources.snapshot import (
    read_table,
    read_tables,
    create_sandbox,
    read_tables_by_name,
)


def validate_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass/fail result of every null, uniqueness and row-count rule in the rules file."""
    warehouse = create_sandbox(spark, data_dir, bronze=BRONZE_SCHEMAS)
    return checks.validate(
        warehouse, load_checks(DEFAULT_CONFIG_DIR / "quality_rules.yml")
    )


def trip_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicate trip IDs per city and month."""
    return checks.summarize_trip_quality_by_month(read_table(spark, data_dir, TRIPS))


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column to help define quality rules."""
    tables = {
        name: read_table(spark, data_dir, name).drop(*LINEAGE_SCHEMA.names)
        for name in BRONZE_SCHEMAS
    }
    return profile.profile_columns(tables).drop("ordinal", "row_count")


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys and whether their rows are exact duplicates or conflicting versions."""
    return profile.find_duplicate_business_keys(
        read_tables_by_name(spark, data_dir, BRONZE_SCHEMAS)
    )


def unreadable_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month, count and rating target strings that fail to parse, with their lineage."""
    return profile.find_unparseable_values(
        read_tables_by_name(spark, data_dir, profile.TEXT_PARSERS)
    )


def bronze_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file for duplicate loads and missing records."""
    return lineage.audit_lineage(read_tables_by_name(spark, data_dir, FILE_FED_TABLES))


def late_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that missed the scheduled load per monthly feed and month."""
    return lineage.find_late_loads(read_tables_by_name(spark, data_dir, MONTHLY_TABLES))


def reconcile_trips_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that the executive mart drops or duplicates in each month."""
    return reconcile.reconcile_trips_with_gold(
        *read_tables(spark, data_dir, TRIPS, CALENDAR, CITIES)
    )


def reconcile_passenger_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the passenger summary with its own subtotals, the repeat-trip buckets and the trips."""
    return reconcile.reconcile_passenger_feeds_with_trips(
        *read_tables(spark, data_dir, TRIPS, SUMMARY, BUCKETS)
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city-months that have trips but are missing from a monthly feed, or vice versa."""
    return reconcile.find_coverage_gaps(
        read_table(spark, data_dir, TRIPS),
        read_tables_by_name(spark, data_dir, MONTHLY_TABLES),
    )
