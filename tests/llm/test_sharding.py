import random
import zlib

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ridelake.llm.queries import document_shards, read_corpus_table
from ridelake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

INPUT_SCHEMA = "id long, name string, weight long"


def shard(df, n_shards, **options):
    return assign_shards(
        df, n_shards, F.col("name"), F.col("weight"), F.col("id"), **options
    )


def assert_balanced_and_contiguous(
    assignments: pd.DataFrame, size_col: str, n_shards: int, tolerance: float
) -> None:
    totals = assignments.groupby("shard")[size_col].sum()
    assert list(totals.index) == list(range(n_shards))
    assert (totals - totals.mean()).abs().max() <= max(
        tolerance * totals.mean(), assignments[size_col].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_splits_only_hot_keys_across_shards(spark):
    rng = random.Random(3)
    rows = [
        (row_id, f"k{rng.randrange(2000):04}", rng.choice([1, 5, 40]))
        for row_id in range(6000)
    ]
    rows += [(row_id, "k1000-hot", 15) for row_id in range(6000, 8000)] + [
        (None, "k1500-same", 15)
    ] * 1500

    assignments = (
        shard(table(spark, INPUT_SCHEMA, rows), 6)
        .toPandas()
        .sort_values(["shard", "slot"])
    )

    assert len(assignments) == len(rows)
    assert_balanced_and_contiguous(assignments, "weight", 6, 0.02)
    assert (
        assignments.name.is_monotonic_increasing
        and assignments[assignments.name == "k1000-hot"].id.is_monotonic_increasing
    )
    shards_per_key = assignments.groupby("name").shard.nunique()
    assert list(shards_per_key[shards_per_key > 1].index) == ["k1000-hot", "k1500-same"]


def test_write_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (None, None, None),
        (1, "a", 0),
        (1, "a", 0),
        (2, "", -5),
        (3, "z" * 100_000, 10**12),
        (4, "zz{", 7),
    ]
    sharded = shard(
        with_conflicting_columns(table(spark, INPUT_SCHEMA, rows)).withColumn(
            "slot", F.lit("old")
        ),
        4,
    )

    write_shards(sharded, str(tmp_path / "shards"))

    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("id", "name", "weight"), rows)
    assert_conflicting_columns_preserved(written)
    expected_assignments = [
        (None, 0, 0),
        (2, 0, 1),
        (1, 0, 2),
        (1, 0, 3),
        (3, 1, 0),
        (4, 3, 0),
    ]
    assert_same_rows(written.select("id", "shard", "slot"), expected_assignments)
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_empty_input(spark):
    assert shard(table(spark, INPUT_SCHEMA, []), 8).collect() == []


def test_query_balances_shards_by_byte_size(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assignments = document_shards(spark, data_dir).toPandas()
    documents = read_corpus_table(spark, data_dir, "documents").collect()
    encoded_texts = [(row.doc_id, (row.text or "").encode()) for row in documents]
    expected = [
        [doc_id, len(text) + 1, zlib.crc32(text)] for doc_id, text in encoded_texts
    ]
    assert sorted(
        assignments[["doc_id", "size", "text_crc32"]].values.tolist()
    ) == sorted(expected)
    assert_balanced_and_contiguous(assignments, "size", 8, 0.02)
