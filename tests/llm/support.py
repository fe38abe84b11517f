"""Small synthetic corpora and reference implementations of the operators."""

import random
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.sql_text import load_sql_definition
from tests.support import assert_same_rows

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row document key size range class handle place lines window features kept removed row_id template".split(),
    "a.b",
    "with space",
]
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    row = result.first()
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == [
        f"my {name}" for name in CONFLICTING_COLUMN_NAMES
    ]


def words(seed: Hashable, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def make_text(seed: Hashable, count: int) -> str:
    return " ".join(words(seed, count))


def components(
    sets: Mapping[Hashable, set], is_similar: Callable[[int, int], bool]
) -> dict:
    """Map each key to the smallest key in its connected component, using brute-force pairwise comparison."""
    component_by_key = {key: {key} for key in sets}
    for left, right in combinations(sets, 2):
        if component_by_key[left] is not component_by_key[right] and (
            overlap := len(sets[left] & sets[right])
        ):
            if is_similar(overlap, len(sets[left]) + len(sets[right]) - overlap):
                merged = component_by_key[left] | component_by_key[right]
                component_by_key.update(dict.fromkeys(merged, merged))
    return {key: min(members) for key, members in component_by_key.items()}


def assert_matches_sql_definition(
    result: DataFrame, name: str, **tables: DataFrame
) -> None:
    """Assert that the result has the same schema and rows as the named SQL definition run on the tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        expected = pa.table(connection.sql(load_sql_definition(name)))
    actual = result.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
