import math
import random
import zlib
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ridelake.llm import queries
from ridelake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from ridelake.llm.rule_ensemble import Condition, RuleEnsemble
from ridelake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"
UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    2.0,
    ((-5.0, (Condition("capital_share", ">", 0.5), Condition("words", "<=", 3.0))),),
)


def test_statistics_match_hand_computed_values(spark):
    documents = corpus(spark, [(1, "Él ve 2.\n\nÉl ve 2.\nok, #😀"), (2, "")])
    stats, empty_stats = (
        row[0].asDict()
        for row in documents.select(text_statistics(F.col("text"))).collect()
    )
    assert empty_stats == dict.fromkeys(STATISTICS, 0.0)
    assert list(stats.values()) == pytest.approx(
        [
            8,
            17 / 8,
            8 / 3,
            2 / 8,
            10 / 17,
            2 / 10,
            2 / 17,
            2 / 17,
            0,
            3 / 8,
            2 / 7,
            0,
            1 / 3,
        ]
    )


def test_repetition_share_is_independent_of_text_length(spark):
    rng = random.Random(9)
    vocabulary = make_text("vocabulary", 2000).split()
    texts = [
        " ".join(rng.choices(vocabulary, k=count)) for count in (1000, 100_000)
    ] + ["so so so it", "it is"]
    stats_df = corpus(spark, enumerate(texts)).select(text_statistics(F.col("text")))
    short_stats, long_stats, *doubled_word_stats = (
        row[0] for row in stats_df.collect()
    )
    assert long_stats.repeated_word_share == pytest.approx(
        short_stats.repeated_word_share, abs=0.02
    )
    assert [row.doubled_word_share for row in doubled_word_stats] == [0.5, 0]


def test_ensemble_learns_interaction_with_sparse_rules_and_round_trips_through_json(
    spark,
):
    rng = random.Random(8)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    rows = [(point, float(point[0] > 0.4 and point[1] <= 0.6)) for point in points]
    train_df, test_df = (
        table(
            spark,
            "features struct<x: double, y: double, noise: double>, label double",
            split,
        ).coalesce(1)
        for split in (rows[:2000], rows[2000:])
    )

    model = RuleEnsemble.fit(train_df, penalty=3.0)

    misclassified = test_df.where(
        (model.probability(F.col("features")) >= 0.5) != (F.col("label") == 1)
    )
    assert misclassified.count() < 20
    assert 0 < len(model.rules) < 60
    assert {condition.feature for condition in model.rules[0][1]} <= {"x", "y"}
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_scoring_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "BUY NOW"),
        (3, "fine"),
        (3, "fine"),
        (4, make_text("long", 400_000).upper()),
    ]
    documents = with_conflicting_columns(corpus(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    high_score = 1 / (1 + math.exp(-2))
    low_score = 1 / (1 + math.exp(3))

    expected = [
        (doc_id, low_score if doc_id is None else high_score) for doc_id, _ in rows
    ]
    assert_same_rows(
        score_quality(documents, UPPERCASE_PENALTY_MODEL).select("doc_id", "score"),
        expected,
    )
    filtered = drop_low_quality(documents, UPPERCASE_PENALTY_MODEL)
    assert_same_rows(
        filtered.select("doc_id", "score"),
        [(doc_id, "old") for doc_id in (1, 2, 3, 3, 4)],
    )
    assert_conflicting_columns_preserved(filtered)
    assert score_quality(corpus(spark, []), UPPERCASE_PENALTY_MODEL).collect() == []


@pytest.mark.parametrize(
    ("labels", "max_examples", "odds"),
    [
        ([], 10, 1),
        ([(1, 1), (1, 1), (2, None), (None, 0), (9, 0), (3, 7)], 10, 3),
        ([(1, 0), (2, 0), (3, 0)], 2, 1 / 5),
        ([(1, 1), (1, 0)], 10, 1),
    ],
)
def test_uninformative_labels_yield_intercept_only_model(
    spark, labels, max_examples, odds
):
    documents = corpus(spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    model = fit_quality_model(
        documents, table(spark, LABELS_SCHEMA, labels), max_examples
    )
    assert (model.rules, model.intercept) == ((), pytest.approx(math.log(odds)))


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with patch.object(queries, "fit_quality_model", wraps=fit_quality_model) as fit_spy:
        scores = queries.quality_scores(spark, data_dir).toPandas()

    assert not set(fit_spy.call_args.args[1].toPandas().doc_id) & set(
        scores.doc_id[scores.held_out]
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(
        queries.read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9
