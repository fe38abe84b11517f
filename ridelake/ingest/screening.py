"""Check incoming files for problems the loader would silently accept: header drift and duplicate files.

Both reports take per-file metadata: ``stage_path``, ``modified_at``, ``size_bytes``, a content ``digest``
and the ``header``. The metadata can be extracted from files on a stage or from files packed into a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.ingest.feeds import Feed, feed_property, match_feed_id
from ridelake.operators.bags import union_all
from ridelake.operators.joins import skew_aware_join
from ridelake.schemas import BRONZE_SCHEMAS, without_lineage
from ridelake.sources.csv_formats import (
    BY_HEADER,
    get_block_headers,
    parse_header_names,
)
from ridelake.sources.scratch import materialize, create_scratch_folder
from ridelake.sources.stage import Stage, split_into_scan_batches

# Skips any byte-order mark and blank lines, then captures the first line, including any trailing CR.
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?: *+\r?\n)*+([^\n]*)"
_HEAD_BYTES = 4096


def describe_packed_files(packed_files: DataFrame) -> DataFrame:
    """Extract file metadata from rows of ``stage_path``, ``modified_at`` and ``file_bytes``."""

    def extract_first_line(content: Column, terminator: str) -> Column:
        return F.regexp_extract(
            F.make_valid_utf8(content.cast("string")),
            _FIRST_LINE_PATTERN + terminator,
            1,
        )

    # Decode the whole file only if its first line doesn't end within the first _HEAD_BYTES bytes.
    header_in_prefix = F.nullif(
        extract_first_line(F.substring("file_bytes", 1, _HEAD_BYTES), r"\n"), F.lit("")
    )
    header = F.regexp_replace(
        F.coalesce(header_in_prefix, extract_first_line(F.col("file_bytes"), "")),
        r"\r\z",
        "",
    )
    return packed_files.select(
        "stage_path",
        "modified_at",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        F.sha2("file_bytes", 256).alias("digest"),
        header.alias("header"),
    )


def describe_staged_files(stage: Stage, feeds: Sequence[Feed]) -> DataFrame:
    """Extract metadata from the files in the feeds' folders. Headers are read only for ``BY_HEADER`` feeds."""
    scratch = create_scratch_folder(stage.root.spark)
    listing = stage.files_in(feed.folder for feed in feeds).withColumn(
        "metadata_id", match_feed_id(feeds, "stage_path")
    )
    feed_files = materialize(listing.where(F.isnotnull("metadata_id")), scratch)
    header_files = feed_files.where(
        feed_property(feeds, lambda feed: feed.format) == BY_HEADER
    )
    path_batches = (
        [row.stage_path for row in files.collect()]
        for files in split_into_scan_batches(header_files, header_files.count() or 1)
    )
    block_headers = union_all(
        materialize(get_block_headers(stage.lines_of(paths, scratch)), scratch)
        for paths in path_batches
    )
    headers = block_headers.select(
        stage.path_of("file_uri", scratch).alias("stage_path"), "header"
    ).distinct()
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    modified_at = F.timestamp_add("MICROSECOND", F.expr("modified_ns div 1000"), epoch)
    return (
        stage.digests(feed_files)
        .withColumn("modified_at", modified_at)
        .join(headers, "stage_path", "left")
    )


def header_drift(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report file counts, arrival times and missing, unknown or reordered columns per table and header layout.

    Only ``BY_HEADER`` feeds are checked. In those feeds, a column missing from the header loads as null.
    """
    target_table = feed_property(
        feeds, lambda feed: feed.table if feed.format == BY_HEADER else None
    )
    expected_columns = feed_property(
        feeds,
        lambda feed: without_lineage(BRONZE_SCHEMAS[feed.table]).names,
        "array<string>",
    )
    headers = (
        files.withColumn("metadata_id", match_feed_id(feeds, "stage_path"))
        .where(
            F.col("metadata_id").isin(
                [feed.id for feed in feeds if feed.format == BY_HEADER]
            )
        )
        .where(F.trim("header") != "")
        .withColumns(
            {
                "target_table_name": target_table,
                "expected": expected_columns,
                "names": parse_header_names(F.col("header")),
            }
        )
    )
    layouts = headers.groupBy(
        "target_table_name", "expected", F.array_join("names", ",").alias("layout")
    ).agg(
        F.count("*").alias("files"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.min("names").alias("names"),
    )
    unknown_columns = F.filter(
        "names", lambda name: ~F.array_contains("expected", name)
    )
    return layouts.select(
        "target_table_name",
        "layout",
        "files",
        "first_seen",
        "last_seen",
        F.array_join(F.array_except("expected", "names"), ",").alias("missing_columns"),
        F.array_join(unknown_columns, ",").alias("unknown_columns"),
        (
            F.array_intersect("names", "expected")
            != F.array_intersect("expected", "names")
        ).alias("reordered"),
    )


def copied_files(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report non-empty files that duplicate an earlier file for the same table and would load its rows twice."""
    files_with_feed_id = files.withColumn(
        "metadata_id", match_feed_id(feeds, "stage_path")
    )
    target_table = feed_property(feeds, lambda feed: feed.table).alias(
        "target_table_name"
    )
    non_empty_files = files_with_feed_id.where(
        F.isnotnull("metadata_id") & (F.col("size_bytes") > 0)
    )
    digests = materialize(
        non_empty_files.select(
            "stage_path", "modified_at", target_table, "digest", "size_bytes"
        )
    )
    content_key = ["target_table_name", "digest"]
    originals = digests.groupBy(content_key).agg(
        F.min(F.struct("modified_at", "stage_path")).stage_path.alias("copy_of")
    )
    duplicates = skew_aware_join(digests, originals, content_key).where(
        F.col("stage_path") != F.col("copy_of")
    )
    return duplicates.select(
        "stage_path", "copy_of", "target_table_name", "modified_at", "size_bytes"
    )
