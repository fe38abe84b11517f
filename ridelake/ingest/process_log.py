"""Audit output of a load: one quarantine row per rejected record and one process log entry per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.measures import or_zero, sum_or_zero
from ridelake.ingest.feeds import Feed
from ridelake.operators.bags import count_row_occurrences, union_all
from ridelake.run import Run
from ridelake.schemas import AUDIT, BRONZE, PROCESS_LOG
from ridelake.sources.csv_formats import NO_FAULT, WRONG_FIELD_COUNT
from ridelake.sources.warehouse import Warehouse

LOADED = "LOADED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
LOAD_FAILED = "LOAD_FAILED"
FIELD_COUNT = "FIELD_COUNT"
BAD_VALUE = "BAD_VALUE"


def rejected_records(
    records_df: DataFrame, feed: Feed, schema: StructType
) -> DataFrame:
    """Select malformed rows from numbered records, with the position, reason and raw text needed to repair them."""
    return records_df.where(F.col("fault") != NO_FAULT).select(
        "source_file",
        "file_row_num",
        F.lit(feed.table).alias("target_table_name"),
        F.when(F.col("fault") == WRONG_FIELD_COUNT, FIELD_COUNT)
        .otherwise(BAD_VALUE)
        .alias("reason"),
        F.get(F.lit(schema.names), F.col("fault") - 1).alias("column_name"),
        "field_count",
        "raw_line",
        F.lit(feed.format).alias("file_format"),
        "header",
        "load_timestamp",
    )


def build_log_entries(
    blocks_df: DataFrame, rejected_df: DataFrame, table_name: str, run: Run
) -> DataFrame:
    """Report the status, counts and first error of each file in ``blocks_df``, where empty files have null ``records``."""
    file_stats_df = (
        union_all([blocks_df, rejected_df])
        .groupBy("source_file")
        .agg(
            sum_or_zero("records").alias("parsed"),
            F.count("reason").alias("errors"),
            F.min_by(
                F.struct("file_row_num", "column_name", "field_count"), "file_row_num"
            ).alias("first_error"),
        )
    )
    parsed_count = F.col("parsed")
    error_count = F.col("errors")
    error_message = F.coalesce(
        F.concat(F.lit("unreadable value in column "), "first_error.column_name"),
        F.concat(
            F.lit("wrong number of fields: "),
            F.col("first_error.field_count").cast("string"),
        ),
    )
    return file_stats_df.select(
        F.lit(BRONZE).alias("target_schema_name"),
        F.col("source_file").alias("file_name"),
        F.lit(table_name).alias("target_table_name"),
        run.local_time.alias("last_load_time"),
        F.when(error_count == 0, LOADED)
        .when(error_count == parsed_count, LOAD_FAILED)
        .otherwise(PARTIALLY_LOADED)
        .alias("status"),
        (parsed_count - error_count).alias("row_count"),
        parsed_count.alias("row_parsed"),
        error_message.alias("first_error_message"),
        F.col("first_error.file_row_num").alias("first_error_line_number"),
        F.col("first_error.column_name").alias("first_error_col_name"),
        error_count.alias("error_count"),
        F.lit(run.user).alias("created_by"),
    )


def reconcile_log(warehouse: Warehouse) -> DataFrame:
    """Join log entries for tables with lineage to ``stored_rows``, the bronze row count per file and load time."""
    join_keys = ["file_name", "last_load_time", "target_table_name"]
    lineage_tables = [
        name
        for name, schema in warehouse.bronze_schemas.items()
        if "source_file" in schema.names
    ]
    bronze_df = union_all(
        warehouse.read(BRONZE, name)
        .select("source_file", "load_timestamp", F.lit(name))
        .toDF(*join_keys)
        for name in lineage_tables
    )
    log_df = warehouse.read(AUDIT, PROCESS_LOG).where(
        F.col("target_table_name").isin(lineage_tables)
    )
    joined_df = log_df.join(count_row_occurrences(bronze_df), join_keys, "left")
    return joined_df.select(
        *join_keys,
        "status",
        "row_count",
        "error_count",
        or_zero("copies").alias("stored_rows")
    )
