"""Archive loaded files and report the location and outcome of each staged file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.ingest.feeds import Feed, feed_property, match_feed_id
from ridelake.ingest.process_log import LOAD_FAILED
from ridelake.sources.scratch import materialize
from ridelake.sources.stage import FILE_VERSION_KEY, Stage


def archive_name(has_prior_version: Column) -> Column:
    """Build a file's relative archive path: its name, under ``resent/<time>/`` if an earlier version was loaded."""
    folder = F.when(
        has_prior_version, F.format_string("resent/%d/", "modified_ns")
    ).otherwise("")
    return F.concat(folder, F.substring_index("stage_path", "/", -1))


def archive_files(
    stage: Stage, feeds: Sequence[Feed], listed_df: DataFrame, claims_df: DataFrame
) -> None:
    """Move the fully or partially loaded files in ``listed_df`` to their feed's archive, if it has one.

    ``claims_df`` covers all completed loads, so files left by a run interrupted before archiving are moved too.
    A file is never moved to a path where another file was delivered.
    """
    loaded_df = claims_df.where(F.col("status") != LOAD_FAILED).join(
        listed_df, FILE_VERSION_KEY, "left_semi"
    )
    moves_df = _with_destination(loaded_df, feeds, "target_path").where(
        F.isnotnull("target_path")
    )
    stage.move(
        moves_df.join(
            claims_df.selectExpr("stage_path AS target_path"),
            "target_path",
            "left_anti",
        )
    )


def get_file_outcomes(
    stage: Stage, feeds: Sequence[Feed], claims_df: DataFrame
) -> DataFrame:
    """Return one row per staged file with its original path, feed, current path and outcome.

    ``outcome`` is ARCHIVED, FAILED (no record was accepted), KEPT (loaded, but the feed has no archive
    or the archive path is taken), PENDING (not loaded yet) or UNCLAIMED (no active feed matches it).
    """
    current_files_df = materialize(stage.all_files())
    missing_files_df = claims_df.where(F.col("status") != LOAD_FAILED).join(
        current_files_df, FILE_VERSION_KEY, "left_anti"
    )
    archived_df = (
        _with_destination(missing_files_df, feeds, "final_path")
        .join(
            current_files_df.selectExpr("stage_path AS final_path", "size_bytes"),
            ["final_path", "size_bytes"],
        )
        .withColumn("outcome", F.lit("ARCHIVED"))
    )
    outcome = (
        F.when(F.isnull("metadata_id"), "UNCLAIMED")
        .when(F.isnull("status"), "PENDING")
        .when(F.col("status") == LOAD_FAILED, "FAILED")
        .otherwise("KEPT")
    )
    unarchived_df = (
        current_files_df.withColumn("final_path", F.col("stage_path"))
        .join(archived_df.select("final_path"), "final_path", "left_anti")
        .join(claims_df, FILE_VERSION_KEY, "left")
        .withColumn("metadata_id", match_feed_id(feeds, "stage_path"))
        .withColumn("outcome", outcome)
    )
    columns = ["stage_path", "metadata_id", "outcome", "final_path", "size_bytes"]
    return archived_df.select(columns).unionByName(unarchived_df.select(columns))


def _with_destination(
    claims_df: DataFrame, feeds: Sequence[Feed], name: str
) -> DataFrame:
    destination = F.concat(
        feed_property(feeds, lambda feed: feed.archive_prefix), "archive_name"
    )
    return claims_df.withColumn(
        "metadata_id", match_feed_id(feeds, "stage_path")
    ).withColumn(name, destination)
