"""Masked views and access audits of a snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ridelake.concurrency import map_concurrently, run_concurrently
from ridelake.governance import access
from ridelake.governance.leaks import find_mask_leaks
from ridelake.governance.masking import (
    apply_masking,
    apply_masking_per_role,
    export_masked,
    build_tag_report,
)
from ridelake.governance.stored_tags import (
    TagChange,
    apply_tag_changes,
    describe_exports,
    read_tagged,
)
from ridelake.governance.tags import NUMERIC_INFO, PII_INFO, SENSITIVITY, STRING_INFO
from ridelake.marts.gold import (
    CITY_MART,
    PASSENGER_MART,
    STANDARD_MARTS,
    build_gold,
    build_mart,
)
from ridelake.marts.queries import city_view, executive_view, passenger_view
from ridelake.schemas import (
    ACCESS_GRANTS,
    BRONZE,
    BRONZE_SCHEMAS,
    CATALOG_OBJECTS,
    GOLD,
    TRIPS,
)
from ridelake.sources.scratch import create_scratch_folder
from ridelake.sources.snapshot import read_table, read_tables, create_sandbox

# PII_INFO tags for the trip export. The tags on passenger_type and driver_rating don't match their data types.
TRIP_EXPORT_TAGS = {
    "trip_id": STRING_INFO,
    "passenger_type": NUMERIC_INFO,
    "fare_amount": NUMERIC_INFO,
    "passenger_rating": NUMERIC_INFO,
    "driver_rating": STRING_INFO,
}
# Requested changes to stored tags. The city_id change uses an invalid PII_INFO value.
TAG_CHANGES = [
    TagChange(BRONZE, TRIPS, "trip_id", PII_INFO, STRING_INFO),
    TagChange(BRONZE, TRIPS, "fare_amount", PII_INFO, NUMERIC_INFO),
    TagChange(BRONZE, TRIPS, "city_id", PII_INFO, "SECRET"),
    TagChange(BRONZE, TRIPS, "driver_rating", SENSITIVITY, "PII"),
    TagChange(GOLD, CITY_MART.name, "total_distance_km", PII_INFO, NUMERIC_INFO),
    TagChange(GOLD, CITY_MART.name, "avg_fare_per_km_new", PII_INFO, None),
    TagChange(
        GOLD, PASSENGER_MART.name, "target_avg_passenger_rating", PII_INFO, STRING_INFO
    ),
    TagChange(
        GOLD, PASSENGER_MART.name, "target_new_passengers", PII_INFO, STRING_INFO
    ),
]

logger = logging.getLogger(__name__)


def gold_column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tag of each stored mart column and the count of values visible to a non-exempt reader."""
    return build_tag_report(_read_stored_marts(spark, data_dir))


def masked_executive_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored executive mart as seen by the ANALYST and ACCOUNTADMIN roles."""
    return apply_masking_per_role(
        executive_view(spark, data_dir), "ANALYST", "ACCOUNTADMIN"
    )


def masked_city_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored city mart as seen by the DASHBOARD role."""
    return apply_masking(city_view(spark, data_dir), "DASHBOARD")


def masked_passenger_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored passenger mart as seen by the ANALYST and MASKING_ADMIN roles."""
    return apply_masking_per_role(
        passenger_view(spark, data_dir), "ANALYST", "MASKING_ADMIN"
    )


def masked_trip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trips for the ANALYST role, masking tagged string and numeric columns, and read them back."""
    export_dir = create_scratch_folder(spark) / "export"
    export_masked(
        read_table(spark, data_dir, TRIPS), "ANALYST", export_dir.path, TRIP_EXPORT_TAGS
    )
    return spark.read.parquet(export_dir.literal_glob)


def tag_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is masked in ANALYST exports of the trips and two marts after ``TAG_CHANGES`` and a rebuild."""
    warehouse = create_sandbox(spark, data_dir, silver=BRONZE_SCHEMAS)
    trips_table = warehouse.table(BRONZE, TRIPS)
    marts = (CITY_MART, PASSENGER_MART)
    run_concurrently(
        spark,
        lambda: trips_table.append(read_table(spark, data_dir, TRIPS)),
        lambda: build_gold(warehouse),
    )
    for change, reason in apply_tag_changes(warehouse, TAG_CHANGES).items():
        logger.info(
            "the change to %s.%s is refused: %s", change.table, change.column, reason
        )
    map_concurrently(spark, lambda mart: build_mart(warehouse, mart), marts)
    layer_by_table = {TRIPS: BRONZE} | {mart.name: GOLD for mart in marts}

    def export_table(name: str) -> DataFrame:
        export_dir = warehouse.root / "exports" / name
        export_masked(
            read_tagged(warehouse, layer_by_table[name], name),
            "ANALYST",
            export_dir.path,
        )
        return spark.read.parquet(export_dir.literal_glob)

    return describe_exports(
        dict(zip(layer_by_table, map_concurrently(spark, export_table, layer_by_table)))
    )


def mask_leak_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tagged gold values a non-exempt reader can infer from unmasked columns, by inference rule."""
    return find_mask_leaks(_read_stored_marts(spark, data_dir))


def role_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every role held by each user or role, with its inheritance depth."""
    return access.resolve_role_inheritance(read_table(spark, data_dir, ACCESS_GRANTS))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each grantee's privileges on each object, whether granted directly or inherited through roles."""
    return access.effective_privileges(
        *read_tables(spark, data_dir, ACCESS_GRANTS, CATALOG_OBJECTS)
    )


def read_only_role_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List read-only roles that have excess privileges, with the role whose grant causes each violation."""
    return access.find_read_only_violations(
        *read_tables(spark, data_dir, ACCESS_GRANTS, CATALOG_OBJECTS)
    )


def objects_without_read_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tables and views that aren't granted to any read-only role."""
    return access.find_objects_without_read_grant(
        *read_tables(spark, data_dir, ACCESS_GRANTS, CATALOG_OBJECTS)
    )


def users_who_can_unmask(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who can switch to a role that is exempt from masking."""
    return access.find_users_who_can_unmask(read_table(spark, data_dir, ACCESS_GRANTS))


def stale_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List object-level grants whose object was dropped or is already covered by a schema-level grant."""
    return access.find_stale_grants(
        *read_tables(spark, data_dir, ACCESS_GRANTS, CATALOG_OBJECTS)
    )


def _read_stored_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = create_sandbox(spark, data_dir, silver=BRONZE_SCHEMAS)
    build_gold(warehouse)
    return {mart.name: mart.table(warehouse).read() for mart in STANDARD_MARTS}
