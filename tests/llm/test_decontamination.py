from unittest.mock import patch

import pytest

from ridelake.llm import decontamination
from ridelake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from ridelake.llm.queries import benchmark_contamination, read_corpus_table
from ridelake.llm.templates import with_template
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    assert_conflicting_columns_preserved,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

ITEMS_SCHEMA = "item_id long, text string"
# These questions are synthetic test data.
QUESTION_TEMPLATE = "If {0} walks {2} {4} to the lake and {1} walks {3} {4} to the hill, how far beyond {2} {4} is {1} from {0}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 7, "km")
PASSAGE = make_text("passage", 40)
SHORT_QUESTION = "Which river flows through Paris?"


def test_numbers_names_and_units_become_placeholders(spark):
    documents = corpus(
        spark, [(1, "If Mary Ann pays $1,200.50 for twelve kg, THE rest is Émile's.")]
    )
    row = with_template(documents).first()
    assert (
        " ".join(row.template)
        == "if <name> pays <unit> <number> for <number> <unit> the rest is <name> s"
    )
    assert row["values"][:5] == ["if", "mary ann", "pays", "$", "1,200.50"]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_flags_only_copies_and_consistent_substitutions(spark, max_broadcast_bytes):
    variant = QUESTION_TEMPLATE.format("Mary Ann", "Bob", 12.5, "forty", "miles")
    cases = [
        (ORIGINAL_QUESTION, [1], False),
        (ORIGINAL_QUESTION.lower(), [1], False),
        (ORIGINAL_QUESTION.upper().replace(" ", "\n"), [1], False),
        (variant, [1], True),
        (
            variant + " " + QUESTION_TEMPLATE.format("Li", "Omar", 1, 2, "feet"),
            [1],
            True,
        ),
        (variant.replace("is Bob", "is Eve"), [], False),
        (variant.replace("beyond 12.5", "beyond 9"), [], False),
        (QUESTION_TEMPLATE.format("Sue", "Sue", 4, 5, "miles"), [], False),
        (" ".join(PASSAGE.split()[10:23]), [2, 4], False),
        (" ".join(PASSAGE.split()[10:22]), [], False),
        (
            PASSAGE.replace(PASSAGE.split()[20], "new words") + " " + SHORT_QUESTION,
            [2, 3, 4],
            False,
        ),
        ("Which river flows through Rome?", [3], True),
        ("Which river flows north?", [], False),
    ]
    documents = corpus(
        spark,
        [
            (n, f"{make_text(n, 30)} {case[0]} {make_text(-n, 30)}")
            for n, case in enumerate(cases)
        ],
    )
    benchmark = table(
        spark,
        ITEMS_SCHEMA,
        [(1, ORIGINAL_QUESTION), (2, PASSAGE), (3, SHORT_QUESTION), (4, PASSAGE)],
    )

    with settings(spark, NO_BROADCAST_SETTINGS):
        result = find_contamination(
            documents, benchmark, MatchConfig(max_broadcast_bytes=max_broadcast_bytes)
        )

    expected = [
        (n, bool(item_ids), item_ids, is_variant)
        for n, (_, item_ids, is_variant) in enumerate(cases)
    ]
    assert_same_rows(result.drop("coverage"), expected)


def test_matches_boilerplate_without_join_explosion(spark):
    opening = make_text("opening", 10)
    preamble = make_text("preamble", 13)
    items = [(n, f"{opening} {make_text(n, 20)}") for n in range(200)]
    items += [(n, f"{preamble} {make_text(n, 20)}") for n in range(200, 220)]
    rows = [(n, f"{opening} {make_text(f'clean {n}', 20)}") for n in range(200)]
    rows += [
        (200, f"{opening} {make_text(7, 3)}"),
        (201, f"{opening} {make_text(7, 2)}"),
        (202, preamble),
    ]
    original_accepted_tokens = decontamination._accepted_tokens
    match_counts = []

    def accepted_tokens_spy(matches):
        match_counts.append(matches.count())
        return original_accepted_tokens(matches)

    with patch.object(decontamination, "_accepted_tokens", accepted_tokens_spy):
        result = find_contamination(
            corpus(spark, rows), table(spark, ITEMS_SCHEMA, items)
        )

    assert_same_rows(
        result.where("contaminated").select("doc_id", "item_ids"),
        [(200, [7]), (202, [*range(200, 220)])],
    )
    assert sum(match_counts) < len(rows)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_flags_questions_that_are_mostly_numbers_names_or_units(
    spark, max_broadcast_bytes
):
    # These questions are synthetic test data.
    items = [
        "What is the median of 3, 7, 8, 12, 15, 21, 30?",
        "Find the mean of 12, 15, 18, 22, 30, 41, 55, 60, 72, 88.",
        "Is Tom 3 kg, Ann 5 kg, Bob 7 kg and Eve 9 kg, Li 11 kg, Tom 13 kg enough?",
        "2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, ?",
        "What is 17 * 23?",
    ]
    cases = [(text, [n], False) for n, text in enumerate(items)]
    cases += [
        (items[2].upper(), [2], False),
        ("What is the median of 4, 9, 10, 13, 16, 22, 31?", [0], True),
        ("Find the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10.", [1], True),
        (
            "Is Sue 1 lb, Max 2 lb, Joe 4 lb and Kim 6 lb, Al 8 lb, Sue 10 lb enough?",
            [2],
            True,
        ),
        (
            "Is Sue 1 lb, Max 2 lb, Joe 4 lb and Kim 6 lb, Al 8 lb, Ida 10 lb enough?",
            [],
            False,
        ),
        ("Sue 1 lb, Max 2 lb, Joe 4 lb and Kim 6 lb, Al 8 lb, Sue 10 lb", [], False),
        (
            "Find the mean of 1, 2, 3, 4, 5, but not of 6, 7, 8, 9, 10, 11, 12, 13, 14, 15.",
            [],
            False,
        ),
        ("12, 15, 18, 22, 30, 41, 55, 60, 72, 88", [], False),
        ("2, 3, 5, 7, 11, 13, 17, 19, 20, 21, 22, 23, 24, 25", [], False),
        ("What is 18 * 24?", [], False),
    ]
    documents = corpus(
        spark,
        [
            (n, f"{make_text(n, 30)} {case[0]} {make_text(-n, 30)}")
            for n, case in enumerate(cases)
        ],
    )
    benchmark = table(spark, ITEMS_SCHEMA, list(enumerate(items)))

    with settings(spark, NO_BROADCAST_SETTINGS):
        result = find_contamination(
            documents, benchmark, MatchConfig(max_broadcast_bytes=max_broadcast_bytes)
        )

    assert_same_rows(
        result,
        [
            (n, bool(ids), ids, float(bool(ids)), is_variant)
            for n, (_, ids, is_variant) in enumerate(cases)
        ],
    )


def test_flags_boilerplate_followed_by_number_list(spark):
    def make_question(n: int) -> str:
        return f"Find the mean of {list(range(10 * n, 10 * n + 10))}."

    benchmark = table(spark, ITEMS_SCHEMA, [(n, make_question(n)) for n in range(20)])
    documents = corpus(
        spark,
        [
            (1, make_question(3)),
            (2, make_question(99)),
            (3, "Find the mean of 1, 2, 3, 4, 5."),
        ],
    )
    assert_same_rows(drop_contaminated(documents, benchmark).select("doc_id"), [(3,)])


def test_number_lists_do_not_cause_join_explosion(spark):
    items = [
        (n, f"{make_text(n, 4)} {list(range(20 * n, 20 * n + 20))}") for n in range(50)
    ]
    numbers = str(list(range(5000, 5500)))
    rows = [(n, numbers) for n in range(50)] + [(50, f"{items[7][1]} {numbers}")]
    original_accepted_tokens = decontamination._accepted_tokens
    match_counts = []

    def accepted_tokens_spy(matches):
        match_counts.append(matches.count())
        return original_accepted_tokens(matches)

    with patch.object(decontamination, "_accepted_tokens", accepted_tokens_spy):
        result = find_contamination(
            corpus(spark, rows), table(spark, ITEMS_SCHEMA, items)
        )

    assert_same_rows(
        result.where("contaminated").select("doc_id", "item_ids", "coverage"),
        [(50, [7], 1.0)],
    )
    assert sum(match_counts) < len(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = f"{make_text('long', 200_000)} {'1,' * 50_000} {PASSAGE}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, PASSAGE),
        (None, "clean"),
        (4, PASSAGE),
        (4, PASSAGE),
        (4, "7 km"),
    ]
    documents = with_conflicting_columns(corpus(spark, rows))
    items = [
        (1, None),
        (2, ""),
        (3, "7 km"),
        (5, PASSAGE),
        (5, PASSAGE),
        (None, PASSAGE),
    ]
    benchmark = with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))

    clean = (False, [], 0.0, False)
    contaminated = (True, [5], 1.0, False)
    expected = [
        (doc_id, *(contaminated if PASSAGE in (text or "") else clean))
        for doc_id, text in rows
    ]
    assert_same_rows(find_contamination(documents, benchmark), expected)
    decontaminated = drop_contaminated(
        documents.where("doc_id IS DISTINCT FROM 3"), benchmark
    )
    assert_same_rows(
        decontaminated.select("doc_id", "text"),
        [(1, None), (2, ""), (None, "clean"), (4, "7 km")],
    )
    assert_conflicting_columns_preserved(decontaminated)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            corpus(spark, []), table(spark, ITEMS_SCHEMA, [(1, PASSAGE)])
        ).collect()
        == []
    )
    result = find_contamination(
        corpus(spark, [(1, PASSAGE)]), table(spark, ITEMS_SCHEMA, [])
    )
    assert result.collect() == [(1, False, [], 0.0, False)]


def test_query_finds_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents, items = (
        read_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (row.doc_id, sorted(item.item_id for item in items if item.text in row.text))
        for row in documents
    ]
    assert_same_rows(
        benchmark_contamination(spark, data_dir).select("doc_id", "item_ids"), expected
    )
