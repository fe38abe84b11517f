"""Document quality classifier: a sparse rule ensemble that uses only text statistics as features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.documents import sanitize_text
from ridelake.llm.rule_ensemble import RuleEnsemble
from ridelake.llm.steps import store
from ridelake.llm.text_statistics import text_statistics
from ridelake.sources.scratch import create_scratch_folder

MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Train a classifier on the binary ``quality`` column of ``labels``, joined to ``documents`` on ``doc_id``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. Labels are ignored if
    they are null or not 0 or 1, or if their id is null or matches no document. Duplicate labels and documents
    count once; conflicting labels are both kept. Unless both classes are present, the model's score is constant.
    """
    valid = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    with create_scratch_folder(documents.sparkSession) as scratch_dir:
        matched = valid.distinct().join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled = store(matched.orderBy(*sort_keys).limit(max_examples), scratch_dir)
        labelled = documents.select("doc_id", "text").join(
            F.broadcast(sampled), "doc_id"
        )
        examples = labelled.select(
            "doc_id", "label", text_statistics(sanitize_text()).alias("features")
        ).distinct()
        return RuleEnsemble.fit(
            store(
                examples.orderBy(*sort_keys, "features").limit(max_examples),
                scratch_dir,
            )
        )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1], computed from each row's full text without truncation.

    Null text is scored as an empty string, whose statistics are all 0. Identical texts get identical scores
    regardless of other columns. No shuffle is required. Empty input returns an empty DataFrame.
    """
    scored = _compute_scores(documents, model)
    return scored.select(
        F.col("row").withField("score", F.col("score")).alias("row")
    ).select("row.*")


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    return (
        _compute_scores(documents, model)
        .where(F.col("score") >= min_score)
        .select("row.*")
    )


def _compute_scores(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    featurized = documents.select(
        F.struct("*").alias("row"), text_statistics(sanitize_text()).alias("features")
    )
    return featurized.select("row", model.probability(F.col("features")).alias("score"))
