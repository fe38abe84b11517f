"""Queries that run the corpus operators over full tables in a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import find_contamination
from ridelake.llm.documents import sanitize_text
from ridelake.llm.exact_dedup import find_exact_duplicates
from ridelake.llm.line_dedup import deduplicate_lines
from ridelake.llm.near_dedup import find_near_duplicates
from ridelake.llm.packing import tokenize_and_split, pack_pieces
from ridelake.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from ridelake.llm.rule_ensemble import RuleEnsemble
from ridelake.llm.sharding import assign_shards
from ridelake.llm.tokenization import SharedTokenizer
from ridelake.llm.url_filter import ALLOW, BLOCK, classify_urls
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
FOLDS, SHARDS = 5, 8
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring the schema from its Parquet files."""
    return spark.read.parquet(
        (Location(spark, data_dir) / f"{name}.parquet").literal_glob
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(documents, labels.where(~_is_held_out()))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        documents,
        SharedTokenizer(documents.sparkSession, TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains, verbatim or with different parameters."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a training sequence of at most 4,096 tokens."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents at 75% similarity of five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    scored = score_quality(documents, quality_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by byte size and ordered by text hash."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    sharded = assign_shards(
        documents, SHARDS, F.col("text_hash"), F.col("size"), F.col("doc_id")
    )
    # Balancing by bytes gives no guarantee about where a document is reassigned when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is retained."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "n_chunks"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and its verdict. Unmatched pages are allowed."""
    rule_structs = F.array([F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1).select(F.inline(rule_structs)).toDF("host", "path", "verdict")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
