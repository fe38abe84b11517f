import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from ridelake.llm import linking
from ridelake.llm.line_dedup import MinHash, deduplicate_lines, drop_duplicate_lines
from ridelake.llm.queries import deduplicated_lines, read_corpus_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    components,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingle_set(line: str) -> set:
    normalized = " ".join(line.lower().split())
    return {
        normalized[start : start + 5] for start in range(max(len(normalized) - 4, 1))
    }


def brute_force_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    lines = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        position: shingle_set(line) for position, line in lines.items() if line.strip()
    }
    first_occurrence = components(
        shingle_sets, lambda n_intersection, n_union: 5 * n_intersection >= 4 * n_union
    )
    result = []
    for doc_id, text in rows:
        positions = [(doc_id, line_no) for line_no in range(text.count("\n") + 1)]
        keep_mask = [
            first_occurrence.get(position, position) == position
            for position in positions
        ]
        kept_lines = [line for line, keep in zip(text.split("\n"), keep_mask) if keep]
        result.append(
            (
                doc_id,
                "\n".join(kept_lines),
                sum(bool(line.strip()) for line in kept_lines),
                keep_mask.count(False),
            )
        )
    return result


def test_result_matches_brute_force(spark):
    rng = random.Random(6)

    def random_line() -> str:
        chars = list(make_text(rng.randrange(25), 14))
        for _ in range(rng.choice([0, 1, 2, 3, 5])):
            chars[rng.randrange(len(chars))] = rng.choice("é語😀#")
        return rng.choice([str, str.upper, lambda text: f" {text}\r", lambda _: " "])(
            "".join(chars)
        )

    rows = [
        (doc_id, "\n".join(random_line() for _ in range(6)))
        for doc_id in rng.sample(range(1000), 80)
    ]
    assert_same_rows(deduplicate_lines(corpus(spark, rows)), brute_force_dedup(rows))


def test_near_duplicate_group_is_labelled_once_per_screening_round(spark):
    rng = random.Random(2)

    def make_near_duplicate() -> str:
        words = make_text("common", 40).split()
        for index in rng.sample(range(len(words)), rng.choice([1, 1, 6])):
            words[index] = str(rng.randrange(10**6))
        return " ".join(words)

    rows = [(doc_id, make_near_duplicate()) for doc_id in range(300)]
    with (
        patch.object(linking, "store", wraps=linking.store) as store_spy,
        patch.object(linking, "_screen", wraps=linking._screen) as screen_spy,
    ):
        assert_same_rows(
            deduplicate_lines(corpus(spark, rows)), brute_force_dedup(rows)
        )
    plans = "".join(
        call.args[0]._jdf.queryExecution().analyzed().toString()
        for call in store_spy.call_args_list
    )
    assert plans.count("Join LeftOuter") == screen_spy.call_count > 1


def test_banding_has_high_recall_at_threshold_and_no_collisions_for_unrelated_lines():
    minhash = MinHash()
    lines = [make_text(seed, 30).replace(" ", "_")[:104] for seed in range(3000)]
    truncated = [line[:84] for line in lines]
    full_keys, truncated_keys = (
        minhash.band_keys(pa.array(texts)).values.reshape(3000, -1)
        for texts in (lines, truncated)
    )
    assert minhash.recall(0.8) > 0.997
    assert (full_keys == truncated_keys).any(axis=1).mean() > 0.99
    assert len(set(full_keys.ravel())) == full_keys.size


@pytest.mark.parametrize("n_shingles", [5, 10, 30, 500, 5000])
def test_recall_holds_for_short_and_long_lines(n_shingles):
    lines = [
        make_text(seed, n_shingles // 4 + 2).replace(" ", "_")[: n_shingles + 4]
        for seed in range(600)
    ]
    truncated = [line[: n_shingles * 4 // 5 + 4] for line in lines]
    full_keys, truncated_keys = (
        MinHash().band_keys(pa.array(texts)).values.reshape(600, -1)
        for texts in (lines, truncated)
    )
    assert (full_keys == truncated_keys).any(axis=1).mean() > 0.99


def test_band_keys_do_not_depend_on_other_lines_in_batch():
    single_keys = MinHash().band_keys(pa.array(["Café  noir"])).rows()
    batch_keys = (
        MinHash()
        .band_keys(pa.array(["\U0010ffff 語", " ", "CAFÉ noir", make_text(1, 500)]))
        .rows()
    )
    assert [len(keys) for keys in batch_keys] == [20, 0, 20, 20]
    assert batch_keys[2].tolist() == single_keys[0].tolist()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = make_text("long", 100_000)
    repeated_lines = "\n".join(["again"] * 30_000)
    rows = [
        (None, "hello\nmine"),
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "Hello\n\nab\nAB\n"),
        (4, "Hello\n\nab\nAB\n"),
    ]
    rows += [(5, "ab"), (6, long_line), (7, f"{long_line}!\nrest"), (8, repeated_lines)]

    result = deduplicate_lines(with_conflicting_columns(corpus(spark, rows)))

    expected = [
        (None, "mine", 1, 1),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "\n \n", 0, 0),
    ]
    expected += [(4, "Hello\n\nab\n", 2, 1)] * 2
    expected += [
        (5, "", 0, 1),
        (6, long_line, 1, 0),
        (7, "rest", 1, 1),
        (8, "again", 1, 29_999),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_kept_lines", "n_removed_lines"), expected
    )
    assert_conflicting_columns_preserved(result)


def test_drops_only_documents_with_all_lines_removed(spark):
    deduplicated = drop_duplicate_lines(
        corpus(
            spark, [(1, "same"), (2, "same\n"), (3, "same\nnew"), (4, ""), (5, None)]
        )
    )
    assert_same_rows(deduplicated, [(1, "same"), (3, "new"), (4, ""), (5, None)])


def test_handles_empty_input(spark):
    assert deduplicate_lines(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(deduplicated_lines(spark, data_dir), brute_force_dedup(rows))


def test_normalizes_invalid_utf8_and_whitespace_before_comparing(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [(1, b"caf\xe9 au lait"), (2, b"CAF\xff \t au\xc2\xa0lait\nrest")]
    documents = table(spark, "doc_id long, text binary", rows).selectExpr(
        "doc_id", "string(text) AS text"
    )
    assert_same_rows(deduplicate_lines(documents).drop("text"), [(1, 1, 0), (2, 1, 1)])
