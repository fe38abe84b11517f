import pytest
from pyspark.sql import functions as F

from ridelake.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from ridelake.llm.queries import exact_duplicate_groups, read_corpus_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql_definition,
    corpus,
    make_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(("fingerprint_bits", "longest"), [(64, 300_000), (2, 3_000)])
def test_groups_match_sql_definition_despite_fingerprint_collisions(
    spark, fingerprint_bits, longest
):
    long_text = make_text("long", longest)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a b",
        "ab",
        "a\nb",
        "A b",
        "a\u00a0b",
        "😀 é",
        "😀é  ",
        long_text,
        long_text + " ",
    ]
    texts += [
        long_text[:-1] + "!",
        "!" + long_text[1:],
        *(make_text(seed % 20, 5) for seed in range(50)),
    ]
    documents = corpus(
        spark,
        [
            *enumerate(texts),
            (None, "a b"),
            (None, "alone"),
            (3, "a b"),
            (4, "other text"),
        ],
    )

    result = find_exact_duplicates(
        with_conflicting_columns(documents), fingerprint_bits
    )

    assert_matches_sql_definition(
        result.drop("n_chunks"), "exact_duplicate_groups", documents=documents
    )


def test_chunks_round_trip_and_are_stable_after_insertion(spark):
    text = make_text("chunks", 20_000) + " 語😀" * 9_000
    chunked = corpus(spark, [(1, text), (2, "a new start " + text)]).select(
        content_defined_chunks(F.col("text"))
    )
    original, shifted = (list(map(bytes, row[0])) for row in chunked.collect())
    assert b"".join(original) == text.encode()
    assert len(original) > 20 and all(
        1024 <= len(chunk) <= 16384 for chunk in original[:-1]
    )
    assert len(set(shifted) - set(original)) <= 2


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "ab"),
        (None, "c"),
        (None, "d"),
        (3, None),
        (4, ""),
        (5, "e"),
        (6, "e "),
    ]
    deduplicated = drop_exact_duplicates(with_conflicting_columns(corpus(spark, rows)))
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b"), (None, "c"), (None, "d"), (3, None), (6, "e ")],
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = read_corpus_table(spark, data_dir, "documents")
    assert_matches_sql_definition(
        exact_duplicate_groups(spark, data_dir),
        "exact_duplicate_groups",
        documents=documents,
    )
