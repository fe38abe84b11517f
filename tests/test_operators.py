"""Tests for the generic operators against brute-force reference results, using multi-partition input."""

import random
from collections import Counter
from itertools import accumulate, groupby
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ridelake.operators.bags import diff_multisets, repeat_rows
from ridelake.operators.graph import shortest_paths, shortest_paths_from
from ridelake.operators.latest import get_top_row_per_key, get_superseded_rows
from ridelake.operators.ordered import find_value_changes, with_rank, with_running_total
from ridelake.operators.shares import with_share_of_total
from ridelake.sources.scratch import materialize
from tests.support import assert_same_rows, settings

KEYS = ["hot", "cold", None]
_rng = random.Random(1)
ROWS = [
    (_rng.choice(["hot"] * 8 + KEYS), position, _rng.choice([1, 1, 1, 1, 2, None]))
    for position in range(300)
]
ROWS += [("hot", position, 7) for position in range(300, 450)]


@pytest.fixture
def rows(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(
            ROWS, "key string, place int, value int"
        ).repartition(5)


def group(key):
    return [row for row in ROWS if row[0] == key]


def test_running_totals_carry_across_partitions(rows):
    expected = [
        (*row, total)
        for key in KEYS
        for row, total in zip(group(key), accumulate(r[2] or 0 for r in group(key)))
    ]
    assert_same_rows(
        with_running_total(rows, ["key"], ["place"], "value", "total"), expected
    )


def test_value_changes_are_tracked_across_partitions(rows):
    expected = []
    for key in KEYS:
        run_starts = [
            next(run) for _, run in groupby(group(key), key=lambda row: row[2])
        ]
        expected += [
            (*row, i + 1, run_starts[i - 1][2] if i else None)
            for i, row in enumerate(run_starts)
        ]
    assert_same_rows(find_value_changes(rows, ["key"], ["place"], "value"), expected)


def test_ties_get_the_same_rank(rows):
    expected = [
        (*row, row[2] and 1 + sum((other[2] or 0) > row[2] for other in ROWS))
        for row in ROWS
    ]
    assert_same_rows(with_rank(rows, "value", "rank"), expected)


def test_share_of_total_treats_null_keys_as_a_group(rows):
    expected = [
        (*row, row[2] and row[2] / sum(other[2] or 0 for other in group(row[0])))
        for row in ROWS
    ]
    assert_same_rows(with_share_of_total(rows, "value", ["key"], "share"), expected)


def test_union_of_top_and_superseded_rows_equals_input(rows):
    versions_df = rows.dropna(subset="key").drop("place")
    top_df = get_top_row_per_key(versions_df, ["key"], ["value"])
    assert_same_rows(top_df, [("hot", 7), ("cold", 2)])
    assert_same_rows(
        top_df.unionByName(get_superseded_rows(versions_df, ["key"], ["value"])),
        versions_df,
    )


def test_repeat_rows_handles_chunk_boundaries(spark):
    repeat_counts = {0: 0, 1: 1, 2: 10_000, 3: 10_001, 4: 25_000}
    repeated_df = repeat_rows(
        spark.createDataFrame(repeat_counts.items(), "id int, times bigint"),
        F.col("times"),
    )
    assert Counter(dict(repeated_df.groupBy("id").count().collect())) == Counter(
        repeat_counts
    )


def test_diff_multisets_compares_occurrence_counts(spark):
    left_df = spark.createDataFrame([(None,), (None,), ("a",), ("b",)], "v string")
    right_df = spark.createDataFrame([(None,), ("a",), ("B",)], "v string")
    assert_same_rows(
        diff_multisets(left_df, right_df, "l", "r"),
        [(None, 2, 1), ("b", 1, 0), ("B", 0, 1)],
    )
    assert diff_multisets(left_df, left_df, "l", "r").isEmpty()


def reference_shortest_paths(edges, start):
    depths, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in depths:
                depths[target] = depths[node] + 1
                frontier.append(target)
    return [(start, node, depth) for node, depth in depths.items() if depth]


def test_shortest_paths_on_long_cycle_with_shortcuts(spark):
    edges = [(node, (node + 1) % 40) for node in range(40)] + [
        (3, 9),
        (3, 9),
        (5, 5),
        (30, 50),
        (60, 0),
        (20, 12),
    ]
    edges_df = spark.createDataFrame(edges, "source int, target int")
    assert_same_rows(
        shortest_paths(edges_df),
        [
            path
            for start in range(61)
            for path in reference_shortest_paths(edges, start)
        ],
    )
    assert_same_rows(
        shortest_paths_from(edges_df, F.col("source").isin(60, 7, 50)),
        reference_shortest_paths(edges, 60) + reference_shortest_paths(edges, 7),
    )


def test_deep_traversal_only_materializes_paths_from_start_nodes(spark):
    edges = [(node, node + 1) for node in [*range(18), *range(100, 200)]]
    with patch(
        "ridelake.operators.graph.materialize", wraps=materialize
    ) as materialize_spy:
        paths_df = shortest_paths_from(
            spark.createDataFrame(edges, "source int, target int"), F.col("source") == 0
        )
    assert paths_df.count() == 18
    assert all(
        call.args[0].where("source <> 0").isEmpty()
        for call in materialize_spy.call_args_list[-6:]
    )
