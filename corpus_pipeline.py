"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory holding the ``documents``,
``labels`` and ``benchmark`` tables, and processes the full output of the previous stage. All stages except
the last preserve their input columns. Any column may be null, texts may have any length, extra columns may
have any name, and an empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.line_dedup import drop_duplicate_lines
from ridelake.llm.near_dedup import drop_near_duplicates
from ridelake.llm.quality import drop_low_quality
from ridelake.llm.queries import packing_manifest, quality_model, read_corpus_table
from ridelake.llm.steps import store
from ridelake.session import build_session
from ridelake.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is scored as an empty string, and identical texts get the same result.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact or near duplicates of lines seen earlier in the same document or in one with a smaller id.

    Documents with no remaining lines are dropped, and ``n_chars`` is recomputed. Null and blank texts pass
    through, and duplicate rows get the same result.
    """
    deduped_docs = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Null and blank texts pass through.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and blank texts pass through, and identical texts get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a sequence. Null or blank text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_recurring_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and kept until the next stage completes."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the place of every piece"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
