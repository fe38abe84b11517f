"""Test that high-cardinality aggregations bound the rows per task, regardless of the number of rows per core."""

from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.ingest.replication import (
    register_tables,
    replicate_tables,
    build_replication_report,
)
from ridelake.operators.bags import count_total_and_distinct_rows
from ridelake.plans.promotion import compare_environments
from ridelake.quality.checks import check_table
from ridelake.quality.profile import profile_columns
from ridelake.quality.rules import UNIQUE, Check
from ridelake.run import Run
from ridelake.schemas import AUDIT_SCHEMAS, BRONZE, TABLE_CONTROL
from ridelake.sources.table import Table
from tests.support import assert_same_rows, list_data_files, settings

MAX_ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {"spark.ridelake.rowsPerTask": str(MAX_ROWS_PER_TASK)}):
        yield


@pytest.fixture
def n_rows(spark) -> int:
    return 4 * MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism


@pytest.fixture
def numbers(spark, n_rows) -> DataFrame:
    """Return four partitions of MAX_ROWS_PER_TASK rows per core, with id 1 as the only duplicate."""
    return spark.range(n_rows, numPartitions=n_rows // MAX_ROWS_PER_TASK).select(
        F.greatest("id", F.lit(1)).alias("id")
    )


@pytest.fixture
def stored(warehouse, numbers) -> DataFrame:
    warehouse.table(BRONZE, "numbers").append(numbers)
    return with_task_size_guard(warehouse.read(BRONZE, "numbers"))


def with_task_size_guard(df: DataFrame) -> DataFrame:
    """Return the id column with a guard that fails any task evaluating it for more than 2 * MAX_ROWS_PER_TASK rows."""
    is_within_limit = (
        F.monotonically_increasing_id() % (1 << 33) < 2 * MAX_ROWS_PER_TASK
    )
    return df.select(
        F.when(is_within_limit, F.col("id"))
        .otherwise(F.raise_error("too many rows"))
        .alias("id")
    )


def test_distinct_count_bounds_task_size(spark, stored, n_rows):
    conf_before = spark.conf.getAll
    assert_same_rows(count_total_and_distinct_rows(stored), [(n_rows, n_rows - 1)])
    assert spark.conf.getAll == conf_before


def test_distinct_count_distinguishes_rows_with_similar_string_representations(spark):
    texts = [None, "", ",", "1", "1,", "11", "é", "É"]
    numbers = [None, 1, 11]
    days = [None, date(1970, 1, 2)]
    rows = [
        (a, b, n, day, x)
        for a in texts
        for b in texts
        for n in numbers
        for day in days
        for x in (None, 0.5)
    ]
    df = spark.createDataFrame(
        rows * 2, "a string, b string, packed bigint, day date, x double"
    )
    assert_same_rows(count_total_and_distinct_rows(df), [(2 * len(rows), len(rows))])


def test_parquet_row_groups_do_not_exceed_rows_per_task(spark, warehouse):
    table = warehouse.table(BRONZE, "numbers")
    table.append(spark.range(10 * MAX_ROWS_PER_TASK, numPartitions=1))
    [footer] = (
        pq.read_metadata(f"{table.location.path}/{file}")
        for file in list_data_files(table)
    )
    assert (
        max(footer.row_group(i).num_rows for i in range(footer.num_row_groups))
        <= MAX_ROWS_PER_TASK
    )


def test_column_profiling_bounds_task_size(stored, n_rows):
    profile_df = profile_columns({"numbers": stored}).select(
        "row_count", "distinct_count", "top_value", "top_count"
    )
    assert_same_rows(profile_df, [(n_rows, n_rows - 1, "1", 2)])


def test_environment_comparison_bounds_task_size(stored):
    assert_same_rows(
        compare_environments(stored, stored.replace(2, 1)), [(1, 2, 3), (2, 1, 0)]
    )


def test_uniqueness_check_bounds_task_size(stored):
    assert_same_rows(
        check_table(stored, [Check(UNIQUE, "numbers", "id")]).select(
            "observed", "passed"
        ),
        [(1, False)],
    )


@pytest.mark.parametrize("source_type", ["CATALOG", "FILES"])
def test_replication_report_bounds_task_size(
    spark, warehouse, numbers, n_rows, source_type
):
    sources = {source_type: {"ops": SimpleNamespace(read=lambda *_: numbers)}}
    targets = {"dwh": warehouse}
    control_row = (source_type, "ops", BRONZE, "numbers", "dwh", BRONZE, "numbers")
    register_tables(
        warehouse,
        spark.createDataFrame([control_row], AUDIT_SCHEMAS[TABLE_CONTROL][:7]),
    )
    replicate_tables(
        warehouse, sources, targets, Run("copier", datetime(2025, 4, 15, 2))
    )
    with patch.object(
        Table, "read_as_stored", lambda table: with_task_size_guard(table.read())
    ):
        report_df = build_replication_report(warehouse, targets)
    assert_same_rows(
        report_df.select("target_rows", "target_distinct_rows"), [(n_rows, n_rows - 1)]
    )
