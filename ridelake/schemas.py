"""Warehouse table names and schema definitions.

Column order matters: promotion and the positional CSV format map columns by position.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AUDIT, BRONZE, SILVER, GOLD = LAYERS = ("audit", "bronze", "silver", "gold")

TRIPS = "fact_trips"
CALENDAR = "dim_date"
CITIES = "dim_city"
SUMMARY = "fact_passenger_summary"
BUCKETS = "dim_repeat_trip_distribution"
TRIP_TARGETS = "monthly_target_trips"
PASSENGER_TARGETS = "monthly_target_new_passengers"
RATING_TARGETS = "city_target_passenger_rating"

CLEANSED_TRIPS = "fact_trips_cleansed"
QUARANTINED_TRIPS = "fact_trips_quarantine"
CURRENT_SUMMARIES = "passenger_summary_current"
NAME_HISTORY = "city_name_history"
NAME_SIGHTINGS = "city_name_sightings"

DAILY_TOTALS = "daily_trip_totals"
TARGET_PROGRESS = "target_progress"

TABLE_CONTROL = "table_load_metadata"
FEED_CONTROL = "file_load_metadata"
PROCESS_LOG = "process_log"
LOAD_CLAIMS = "load_claims"
REJECTED_RECORDS = "rejected_records"
RELOADED_RECORDS = "reloaded_records"
QUALITY_REPORT = "quality_report"
TAG_HISTORY = "tag_history"

STAGED_FILES = "staged_files"
RECORD_REPAIRS = "record_repairs"
CATALOG_OBJECTS = "catalog_objects"
ACCESS_GRANTS = "access_grants"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_LOCAL_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINEAGE_SCHEMA = _build_schema(
    source_file=_TEXT, file_row_num=_LONG, load_timestamp=_LOCAL_TIME
)


def without_lineage(schema: StructType) -> StructType:
    """Return the schema without its lineage columns (source file, record number and load timestamp)."""
    return StructType(
        [field for field in schema if field.name not in LINEAGE_SCHEMA.names]
    )


def with_lineage(schema: StructType) -> StructType:
    """Return the schema's business columns followed by the three lineage columns."""
    return StructType(without_lineage(schema).fields + LINEAGE_SCHEMA.fields)


def mirror_table_name(table: str) -> str:
    """Return the name of a bronze table's silver mirror."""
    return f"{table}_dynamic"


BRONZE_SCHEMAS = {
    TRIPS: _build_schema(
        trip_id=_TEXT,
        date=_DATE,
        city_id=_TEXT,
        passenger_type=_TEXT,
        distance_travelled_km=_LONG,
        fare_amount=_LONG,
        passenger_rating=_LONG,
        driver_rating=_LONG,
    ),
    CALENDAR: _build_schema(
        date=_DATE, start_of_month=_DATE, month_name=_TEXT, day_type=_TEXT
    ),
    CITIES: with_lineage(_build_schema(city_id=_TEXT, city_name=_TEXT)),
    SUMMARY: with_lineage(
        _build_schema(
            month=_TEXT,
            city_id=_TEXT,
            new_passengers=_TEXT,
            repeat_passenger=_TEXT,
            total_passengers=_TEXT,
        )
    ),
    BUCKETS: with_lineage(
        _build_schema(
            month=_TEXT, city_id=_TEXT, trip_count=_TEXT, repeat_passenger_count=_TEXT
        )
    ),
    TRIP_TARGETS: with_lineage(
        _build_schema(month=_DATE, city_id=_TEXT, total_target_trips=_LONG)
    ),
    PASSENGER_TARGETS: with_lineage(
        _build_schema(month=_TEXT, city_id=_TEXT, target_new_passengers=_TEXT)
    ),
    RATING_TARGETS: with_lineage(
        _build_schema(city_id=_TEXT, target_avg_passenger_rating=_TEXT)
    ),
}

MONTHLY_TABLES = (SUMMARY, BUCKETS, TRIP_TARGETS, PASSENGER_TARGETS)
FILE_FED_TABLES = (CITIES, *MONTHLY_TABLES, RATING_TARGETS)

# Business key of each bronze table. Uniqueness is not enforced: bronze stores data as received.
BUSINESS_KEYS = {
    TRIPS: ("trip_id",),
    CALENDAR: ("date",),
    CITIES: ("city_id",),
    SUMMARY: ("city_id", "month"),
    BUCKETS: ("city_id", "month", "trip_count"),
    TRIP_TARGETS: ("city_id", "month"),
    PASSENGER_TARGETS: ("city_id", "month"),
    RATING_TARGETS: ("city_id",),
}

# Silver tables that curation creates alongside the mirror tables.
CURATED_SCHEMAS = {
    CLEANSED_TRIPS: BRONZE_SCHEMAS[TRIPS],
    QUARANTINED_TRIPS: StructType(
        [*BRONZE_SCHEMAS[TRIPS], *_build_schema(reason=_TEXT)]
    ),
    CURRENT_SUMMARIES: with_lineage(
        _build_schema(
            city_id=_TEXT,
            start_of_month=_DATE,
            new_passengers=_LONG,
            repeat_passengers=_LONG,
            total_passengers=_LONG,
        )
    ),
    NAME_HISTORY: _build_schema(
        city_id=_TEXT,
        version=IntegerType(),
        city_name=_TEXT,
        valid_from=_LOCAL_TIME,
        valid_to=_LOCAL_TIME,
        is_current=BooleanType(),
    ),
    NAME_SIGHTINGS: _build_schema(
        city_id=_TEXT, load_timestamp=_LOCAL_TIME, file_row_num=_LONG, city_name=_TEXT
    ),
}

EXECUTIVE_SCHEMA = _build_schema(
    city_id=_TEXT,
    city_name=_TEXT,
    month=_TEXT,
    month_name=_TEXT,
    start_of_month=_DATE,
    total_trips=_LONG,
    total_revenue=_LONG,
    total_distance_km=_LONG,
    avg_passenger_rating=_DOUBLE,
    avg_driver_rating=_DOUBLE,
    distance_km_new=_LONG,
    distance_km_repeated=_LONG,
    revenue_new=_LONG,
    revenue_repeated=_LONG,
    trips_new=_LONG,
    trips_repeated=_LONG,
    revenue_weekday=_LONG,
    revenue_weekend=_LONG,
    trips_weekday=_LONG,
    trips_weekend=_LONG,
    day_type=_TEXT,
    new_passengers=_LONG,
    repeat_passengers=_LONG,
    total_passengers=_LONG,
    total_target_trips=_LONG,
    target_new_passengers=_LONG,
    avg_fare_per_km_new=_DOUBLE,
    avg_fare_per_km_repeat=_DOUBLE,
)
CITY_SCHEMA = StructType(
    [
        *EXECUTIVE_SCHEMA,
        *_build_schema(
            trips_bucket=_TEXT, repeat_passenger_count=_TEXT, bucket_share=_DOUBLE
        ),
    ]
)
PASSENGER_SCHEMA = _build_schema(
    city_id=_TEXT,
    city_name=_TEXT,
    month_key=_TEXT,
    month_name=_TEXT,
    start_of_month=_DATE,
    total_passengers=_LONG,
    new_passengers=_LONG,
    repeat_passengers=_LONG,
    repeat_passenger_rate=_DOUBLE,
    avg_passenger_rating=_DOUBLE,
    avg_driver_rating=_DOUBLE,
    target_avg_passenger_rating=_TEXT,
    target_new_passengers=_TEXT,
    new_pax_target_delta=_LONG,
    new_pax_target_attainment=_DOUBLE,
)
DAILY_TOTALS_SCHEMA = _build_schema(
    city_id=_TEXT, date=_DATE, trips=_LONG, revenue=_LONG, distance_km=_LONG
)
TARGET_PROGRESS_SCHEMA = _build_schema(
    city_id=_TEXT,
    month=_TEXT,
    trips=_LONG,
    target_trips=_LONG,
    attainment=_DOUBLE,
    reached_on=_DATE,
)

# Audit tables created at deployment.
AUDIT_SCHEMAS = {
    TABLE_CONTROL: _build_schema(
        source_type=_TEXT,
        source_db=_TEXT,
        source_schema=_TEXT,
        source_table=_TEXT,
        target_db=_TEXT,
        target_schema=_TEXT,
        target_table=_TEXT,
        is_active=BooleanType(),
        current_username=_TEXT,
        last_updated_timestamp=TimestampType(),
        error_code=_TEXT,
        status=_TEXT,
    ),
    FEED_CONTROL: _build_schema(
        metadata_id=_LONG,
        bronze_table_name=_TEXT,
        stage_name=_TEXT,
        file_path=_TEXT,
        archive_file_path=_TEXT,
        complete_archive_file_path=_TEXT,
        file_pattern=_TEXT,
        file_format_type=_TEXT,
        is_active=_TEXT,
        created_by=_TEXT,
        created_at=_LOCAL_TIME,
        updated_by=_TEXT,
        updated_at=_LOCAL_TIME,
    ),
    PROCESS_LOG: _build_schema(
        target_schema_name=_TEXT,
        file_name=_TEXT,
        target_table_name=_TEXT,
        last_load_time=_LOCAL_TIME,
        status=_TEXT,
        row_count=_LONG,
        row_parsed=_LONG,
        first_error_message=_TEXT,
        first_error_line_number=_LONG,
        first_error_col_name=_TEXT,
        error_count=_LONG,
        created_by=_TEXT,
    ),
}

# Audit tables created the first time files or repairs are loaded.
LOADER_SCHEMAS = {
    LOAD_CLAIMS: _build_schema(
        stage_path=_TEXT,
        size_bytes=_LONG,
        modified_ns=_LONG,
        digest=_TEXT,
        status=_TEXT,
        archive_name=_TEXT,
    ),
    REJECTED_RECORDS: _build_schema(
        source_file=_TEXT,
        file_row_num=_LONG,
        target_table_name=_TEXT,
        reason=_TEXT,
        column_name=_TEXT,
        field_count=IntegerType(),
        raw_line=_TEXT,
        file_format=_TEXT,
        header=_TEXT,
        load_timestamp=_LOCAL_TIME,
    ),
    RELOADED_RECORDS: StructType(
        [
            *LINEAGE_SCHEMA,
            *_build_schema(
                target_table_name=_TEXT, repair_id=_LONG, rejected_at=_LOCAL_TIME
            ),
        ]
    ),
}

# Audit table created on the first tag change. Deployments preserve it, even when they replace tables.
GOVERNANCE_SCHEMAS = {
    TAG_HISTORY: _build_schema(
        change_id=_LONG,
        layer=_TEXT,
        table_name=_TEXT,
        column_name=_TEXT,
        tag=_TEXT,
        value=_TEXT,
    ),
}

# All tables that a warehouse snapshot may contain.
SNAPSHOT_SCHEMAS = {
    **BRONZE_SCHEMAS,
    FEED_CONTROL: AUDIT_SCHEMAS[FEED_CONTROL],
    STAGED_FILES: _build_schema(
        stage_path=_TEXT, modified_at=_LOCAL_TIME, file_bytes=BinaryType()
    ),
    RECORD_REPAIRS: _build_schema(
        repair_id=_LONG,
        source_file=_TEXT,
        file_row_num=_LONG,
        repaired_line=_TEXT,
        repaired_at=_LOCAL_TIME,
    ),
    CATALOG_OBJECTS: _build_schema(
        object_id=_LONG,
        object_schema=_TEXT,
        object_kind=_TEXT,
        object_name=_TEXT,
        created_at=_LOCAL_TIME,
    ),
    ACCESS_GRANTS: _build_schema(
        grantee=_TEXT,
        grantee_kind=_TEXT,
        grant_scope=_TEXT,
        granted_role=_TEXT,
        privilege_name=_TEXT,
        object_id=_LONG,
        object_schema=_TEXT,
        object_kind=_TEXT,
        granted_at=_LOCAL_TIME,
    ),
}
