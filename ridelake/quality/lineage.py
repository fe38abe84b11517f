"""Load audits based on the lineage columns: duplicate file loads, missing records and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero
from ridelake.functions.months import month_key
from ridelake.marts.monthly_feeds import normalize_monthly_feed
from ridelake.operators.bags import union_all
from ridelake.schemas import LINEAGE_SCHEMA

# Each month's files are scheduled to load on this day of the following month.
SCHEDULED_LOAD_DAY = 15


def audit_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the loads and the duplicate and missing record numbers per table and source file."""
    lineage_df = union_all(
        df.select(F.lit(name).alias("table_name"), *LINEAGE_SCHEMA.names)
        for name, df in tables.items()
    )
    record_number = F.when(F.col("file_row_num") >= 1, F.col("file_row_num"))
    distinct_records = F.count_distinct(record_number)
    return lineage_df.groupBy("table_name", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("load_timestamp").alias("loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        distinct_records.alias("records"),
        (F.count(record_number) - distinct_records).alias("repeated_rows"),
        (or_zero(F.max(record_number)) - distinct_records).alias("missing_records"),
    )


def summarize_loaded_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, record number range and null field count per table and source file."""

    def count_null_fields(name: str, df: DataFrame) -> DataFrame:
        null_count = sum(
            F.isnull(column).cast("int")
            for column in df.columns
            if column not in LINEAGE_SCHEMA.names
        )
        return df.select(
            F.lit(name).alias("table_name"),
            "source_file",
            "file_row_num",
            null_count.alias("nulls"),
        )

    return (
        union_all(count_null_fields(name, df) for name, df in tables.items())
        .groupBy("table_name", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.min("file_row_num").alias("first_row_num"),
            F.max("file_row_num").alias("last_row_num"),
            F.sum("nulls").alias("null_fields"),
        )
    )


def find_late_loads(monthly_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the late row and city counts and the maximum delay in days per monthly feed and month."""
    feeds_df = union_all(
        normalize_monthly_feed(df, F.lit(name).alias("table_name"))
        for name, df in monthly_tables.items()
    )
    due_date = F.date_add(F.add_months("start_of_month", 1), SCHEDULED_LOAD_DAY - 1)
    days_late = F.datediff(F.col("load_timestamp").cast("date"), due_date)
    return (
        feeds_df.where(F.col("start_of_month").isNotNull())
        .groupBy("table_name", F.col("start_of_month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("load_timestamp")).alias("untimed_rows"),
            F.count_if(days_late > 0).alias("late_rows"),
            F.count_distinct(F.when(days_late > 0, F.col("city_id"))).alias(
                "late_cities"
            ),
            F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
        )
        .withColumn("month", month_key("month"))
    )
