"""Promotion of bronze tables from one environment to another."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.operators.bags import (
    count_total_and_distinct_rows,
    diff_multisets,
    union_all,
)
from ridelake.schemas import BRONZE, BRONZE_SCHEMAS
from ridelake.sources.scratch import materialize
from ridelake.sources.warehouse import Warehouse


def promote(
    source: Warehouse,
    target: Warehouse,
    table_names: Iterable[str] = tuple(BRONZE_SCHEMAS),
    batch: str | None = None,
) -> None:
    """Append every row of the source's bronze tables to the target's, without deduplication.

    Columns are matched by position. All tables are validated before any is written, and a column count
    mismatch raises an error. Passing a ``batch`` name makes the promotion idempotent, so it can be
    retried after an interruption without appending anything twice.
    """

    def read_with_target_schema(name: str) -> DataFrame:
        df = source.table(BRONZE, name).read_as_stored()
        schema = target.read(BRONZE, name).schema
        if len(df.columns) != len(schema):
            raise ValueError(
                f"{name} has {len(df.columns)} columns in the source and {len(schema)} in the target"
            )
        return df.toDF(*schema.names).to(schema)

    table_names = list(table_names)
    source_dfs = dict(
        zip(
            table_names,
            map_concurrently(target.spark, read_with_target_schema, table_names),
        )
    )
    map_concurrently(
        target.spark,
        lambda name: target.table(BRONZE, name).append(source_dfs[name], batch),
        table_names,
    )


def count_bronze_rows(warehouse: Warehouse) -> DataFrame:
    """Materialize the current ``row_count`` and ``distinct_rows`` of each bronze table."""

    def count_table_rows(name: str) -> DataFrame:
        return count_total_and_distinct_rows(warehouse.read(BRONZE, name)).withColumn(
            "table_name", F.lit(name)
        )

    return materialize(
        union_all(map_concurrently(warehouse.spark, count_table_rows, BRONZE_SCHEMAS))
    )


def build_promotion_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Report row count changes per table, given :func:`count_bronze_rows` from before and after a promotion."""
    return after_df.join(
        before_df.selectExpr("table_name", "row_count AS rows_before"), "table_name"
    ).select(
        "table_name",
        "rows_before",
        (F.col("row_count") - F.col("rows_before")).alias("rows_appended"),
        F.col("row_count").alias("rows_after"),
        "distinct_rows",
    )


def compare_environments(dev_df: DataFrame, prod_df: DataFrame) -> DataFrame:
    """Return a table's rows whose occurrence counts differ between two environments. No primary key is needed."""
    return diff_multisets(dev_df, prod_df, "dev_copies", "prod_copies")
