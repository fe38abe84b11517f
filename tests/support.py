"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from itertools import zip_longest
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridelake.schemas import SNAPSHOT_SCHEMAS
from ridelake.sources.table import Table


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted trailing columns with nulls."""
    schema = SNAPSHOT_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SNAPSHOT_SCHEMAS[name])


def write_snapshot(output_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write a Parquet snapshot and return its path. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SNAPSHOT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SNAPSHOT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates small floating-point differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = tuple(
            repr(None if isinstance(value, float) else value) for value in row
        )
        return non_float_key, tuple(
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        )

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of running ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ: {[pair for pair in zip_longest(actual_schema, expected_schema) if pair[0] != pair[1]]}"
    assert_same_rows(actual, expected)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crashing in the middle of a job."""


@contextmanager
def stopping(
    target: object,
    name: str,
    predicate: Callable[..., bool] = lambda *args, **kwargs: True,
):
    """Inject a crash into calls to ``target.name`` that match ``predicate``, and assert that the block raises it."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if predicate(*args, **kwargs):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(target, name, wrapper), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_data_files(table: Table) -> set[str]:
    """Return the paths of the table's non-hidden Parquet files, relative to the table directory."""
    files = (
        str(file.relative_to(table.location.path))
        for file in Path(table.location.path).rglob("*.parquet")
    )
    return {file for file in files if not file.startswith("_")}


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
