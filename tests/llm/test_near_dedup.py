import random
import re
from collections import Counter
from functools import partial
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm import buckets, linking, near_dedup, tiles
from ridelake.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from ridelake.llm.queries import near_duplicate_groups, read_corpus_table
from ridelake.llm.ragged import Ragged
from ridelake.llm.shingles import word_shingles
from ridelake.llm.steps import store
from ridelake.llm.tiles import Jaccard
from ridelake.llm.union_find import connected_components
from ridelake.sources.location import OwnFolder
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql_definition,
    components,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def shingle_set(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def assert_matches_brute_force(spark, texts: list) -> dict:
    shingle_sets = dict(enumerate(map(shingle_set, texts)))
    component_ids = components(
        shingle_sets,
        lambda n_intersection, n_union: 100 * n_intersection >= 75 * n_union,
    )
    result = find_near_duplicates(corpus(spark, enumerate(texts))).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(
        result,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )
    return component_ids


def test_handles_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    base_words = words("base", 104)
    chain_words = words("road", 300)
    long_text = make_text("long", 150_000)
    texts = [
        " ".join(base_words),
        " ".join(base_words[:79]),
        " ".join(base_words[26:]),
        None,
        "",
        " \n",
        "",
        long_text,
        long_text[5000:] + " end",
    ]
    texts += [
        "a B\tc",
        " A b\x0bc ",
        "a b",
        "É x",
        "é x",
        "a\u00a0b c",
        "w " * 5,
        "w " * 50,
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 190, 10)]

    component_ids = assert_matches_brute_force(spark, texts)

    assert (
        component_ids[1],
        component_ids[2],
        component_ids[6],
        component_ids[len(texts) - 1],
    ) == (0, 2, 6, 17)


def test_finds_pair_when_rarest_quarter_of_shingles_is_not_shared(spark):
    pairs = [
        (make_text(quarter, 4 * quarter + 4), make_text(quarter, 3 * quarter + 4))
        for quarter in range(1, 70)
    ]
    component_ids = assert_matches_brute_force(
        spark, [text for pair in pairs for text in pair]
    )
    assert len(set(component_ids.values())) == len(pairs)


def test_handles_dense_groups_near_threshold_with_small_tiles_and_no_frequency_ordering(
    spark,
):
    rng, texts = random.Random(2), []
    for doc_id in range(360):
        edited_words = words(doc_id % 2, 90)[: rng.choice([90, 90, 80, 70])]
        for index in rng.sample(range(len(edited_words)), rng.choice([2, 2, 3])):
            edited_words[index] = f"edit{index}"
        texts.append(" ".join(edited_words))

    with (
        patch.object(linking, "_BLOCK_BYTES", 2000),
        patch.object(buckets, "_POSTINGS_PER_SLOT", 500),
        patch.object(near_dedup, "_MAX_FREQUENT_SHINGLES", 0),
    ):
        component_ids = assert_matches_brute_force(spark, texts)

    assert 20 < len(set(component_ids.values())) < 300


def test_finds_all_matches_when_bitmap_filter_prunes_nothing(spark):
    chain_words = words("winding road", 400)
    texts = [
        " ".join(chain_words[start : start + 154])
        for start in [*range(0, 40, 2), *range(59, 240, 21)]
    ]

    def make_zero_bitmaps(sets):
        return Ragged.of(
            [8] * len(sets.lengths), np.zeros(8 * len(sets.lengths), np.uint8)
        )

    with (
        patch.object(tiles, "_bitmaps", make_zero_bitmaps),
        patch.object(linking, "_remaining", wraps=linking._remaining) as remaining_spy,
        patch.object(OwnFolder, "remove"),
    ):
        component_ids = assert_matches_brute_force(spark, texts)
        assert any(not call.args[1].isEmpty() for call in remaining_spy.call_args_list)
    assert set(component_ids.values()) == {0}


def test_large_near_duplicate_group_needs_few_exact_comparisons(spark):
    texts = [f"{make_text('copied', 150)} tail{doc_id}" for doc_id in range(3000)] + [
        make_text("copied", 150)
    ] * 3000
    original_verify, pair_counts = linking._verify, []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with patch.object(linking, "_verify", verify_spy):
        result = find_near_duplicates(corpus(spark, enumerate(texts)))

    assert result.select("component_id", "component_size").distinct().collect() == [
        (0, 6000)
    ]
    assert 3000 <= sum(pair_counts) < 10 * 3000


def test_similarity_join_returns_all_pairs_and_counts_links_of_exact_duplicates(spark):
    chain_words = words("road", 400)
    long_text = make_text("long", 50_000)
    texts = [
        " ".join(chain_words[start : start + length])
        for start in range(0, 150, 4)
        for length in (79, 104, 130)
    ]
    texts += [
        *texts[:5],
        *texts[:2],
        long_text,
        f"{long_text} end",
        "a b",
        "A  b",
        None,
        "",
        "",
        " ",
    ]
    shingle_sets = list(map(shingle_set, texts))
    canonical_ids = [texts.index(text) for text in texts]
    expected_pairs, n_links = [], Counter()
    for left, right in combinations(range(len(texts)), 2):
        n_intersection = len(shingle_sets[left] & shingle_sets[right])
        n_union = len(shingle_sets[left]) + len(shingle_sets[right]) - n_intersection
        if n_intersection and 4 * n_intersection >= 3 * n_union:
            n_links.update([left, right])
            if (canonical_ids[left], canonical_ids[right]) == (left, right):
                expected_pairs.append(
                    (left, right, n_intersection, n_intersection / n_union)
                )
    duplicate_rows = [(None, "twin"), (None, "twin"), (500, "TWIN")]

    with patch.object(linking, "_BLOCK_BYTES", 1000):
        joined = join_similar(
            with_conflicting_columns(
                corpus(spark, [*enumerate(texts), *duplicate_rows])
            )
        )

    expected_members = [
        (
            doc_id,
            canonical_ids[doc_id] if shingle_sets[doc_id] else doc_id,
            n_links[doc_id],
        )
        for doc_id in range(len(texts))
    ]
    assert_same_rows(joined.pairs, [*expected_pairs, (500, None, 1, 1.0)])
    assert_same_rows(
        joined.members,
        [*expected_members, (None, None, 2), (None, None, 2), (500, 500, 2)],
    )


def test_similarity_join_handles_empty_input(spark):
    assert [df.collect() for df in join_similar(corpus(spark, []))] == [[], []]


def test_bitmap_filter_prunes_most_dissimilar_pairs_without_false_negatives():
    jaccard = Jaccard.at_least(0.75, partial(word_shingles, width=1))
    base_words = words("bitmaps", 400)
    spans = [
        (start, start + length)
        for start in range(0, 200, 9)
        for length in (150, 170, 171, 200)
    ]
    batch = pa.record_batch(
        {
            "node": range(len(spans)),
            "text": [" ".join(base_words[start:end]) for start, end in spans],
        }
    )
    batch = batch.append_column("component", batch["node"]).append_column(
        "exhaustive", pa.repeat(False, len(batch))
    )
    signatures = next(jaccard.sign([batch])).to_struct_array()
    block = pa.ListArray.from_arrays([0, len(signatures)], signatures)

    tile = pa.record_batch({"probes": block, "members": block, "width": [64]})
    candidates = pa.Table.from_batches(jaccard.screen([tile]))

    candidate_pairs = {
        tuple(sorted(pair))
        for pair in zip(
            candidates["probe"].to_pylist(), candidates["partner"].to_pylist()
        )
    }
    word_sets = [set(base_words[start:end]) for start, end in spans]
    similarity = {
        (i, j): len(word_sets[i] & word_sets[j]) / len(word_sets[i] | word_sets[j])
        for j in range(len(word_sets))
        for i in range(j)
    }
    assert {pair for pair in similarity if similarity[pair] >= 0.75} <= candidate_pairs
    assert min(similarity[pair] for pair in candidate_pairs) > 0.65


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_union_find_merges_components_across_tasks(spark, links_per_task):
    rng = np.random.default_rng(4)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, -node) for node in range(2, 100)
    ]
    edges += [tuple(pair) for pair in rng.integers(1000, 1200, (130, 2)).tolist()]
    incident_edges = {
        node: {edge for edge in edges if node in edge}
        for edge in edges
        for node in edge
    }

    edges_df = store(table(spark, "left long, right long", edges))
    labels = dict(
        connected_components(edges_df, links_per_task=links_per_task).collect()
    )

    min_node_by_label = {
        label: min(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }
    assert {
        node: min_node_by_label[label] for node, label in labels.items()
    } == components(incident_edges, lambda *_: True)


def test_drop_keeps_one_row_per_component_and_preserves_columns(spark):
    text = make_text(1, 60)
    other_text = make_text(2, 60)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text + " more"),
        (None, other_text),
        (8, None),
        (9, ""),
        (5, "own text"),
    ]
    deduplicated = drop_near_duplicates(with_conflicting_columns(corpus(spark, rows)))
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(5, text), (None, other_text), (8, None), (9, ""), (5, "own text")],
    )
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_or_null_text(spark, rows):
    assert find_near_duplicates(corpus(spark, rows)).collect() == [
        (1, 0, 1, 1, True)
    ] * len(rows)


def test_query_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = read_corpus_table(spark, data_dir, "documents")
    assert_matches_sql_definition(
        near_duplicate_groups(spark, data_dir),
        "near_duplicate_groups",
        documents=documents,
    )
