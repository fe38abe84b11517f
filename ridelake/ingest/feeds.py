"""Manage feed definitions in the file control table and match staged files to them."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.audit_columns import with_audit_columns, with_surrogate_id
from ridelake.run import Run
from ridelake.schemas import BRONZE_SCHEMAS
from ridelake.sources.csv_formats import READERS
from ridelake.sources.location import escape_glob
from ridelake.sources.table import Table

# Values of is_active that enable a feed (case-insensitive).
ACTIVE_FLAGS = ("Y", "YES", "TRUE", "1")


@dataclass(frozen=True)
class Feed:
    """An active feed. It ingests files whose stage path is ``prefix`` followed by a name matching ``pattern``."""

    id: int
    table: str
    format: str
    prefix: str
    pattern: str
    archive_prefix: str | None

    @property
    def folder(self) -> str:
        return self.prefix[: self.prefix.rindex("/") + 1]

    @property
    def name_glob(self) -> str:
        """The Hadoop glob for this feed's file names in ``folder``."""
        pattern = "".join(
            char if char in "*?" else escape_glob(char) for char in self.pattern
        )
        return escape_glob(self.prefix.removeprefix(self.folder)) + pattern

    def matches(self, stage_path: Column) -> Column:
        """Match a path to this feed, case-sensitively and excluding subfolders. Only ``*`` and ``?`` are wildcards."""
        glob_to_regex = {"*": "[^/]*", "?": "[^/]", "/": "(?!)"}
        name_regex = "".join(
            glob_to_regex.get(char) or re.escape(char) for char in self.pattern
        )
        return stage_path.rlike(rf"\A{re.escape(self.prefix)}{name_regex}\z")


def get_active_feeds(control_df: DataFrame) -> list[Feed]:
    """Return the active feeds with a known bronze table, a supported format and a source location, sorted by id."""
    feeds_df = control_df.where(
        F.upper(F.trim("is_active")).isin(*ACTIVE_FLAGS)
    ).select(
        F.col("metadata_id").alias("id"),
        F.lower(F.trim("bronze_table_name")).alias("table"),
        F.upper(F.trim("file_format_type")).alias("format"),
        F.concat("stage_name", F.lit("/"), "file_path").alias("prefix"),
        F.col("file_pattern").alias("pattern"),
        F.col("complete_archive_file_path").alias("archive_prefix"),
    )
    valid_df = feeds_df.where(
        F.col("table").isin(*BRONZE_SCHEMAS) & F.col("format").isin(*READERS)
    )
    rows = valid_df.dropna(subset=["prefix", "pattern"]).collect()
    return sorted((Feed(**row.asDict()) for row in rows), key=lambda feed: feed.id)


def match_feed_id(feeds: Sequence[Feed], path_col: str) -> Column:
    """Return the id of the first feed matching the stage path in ``path_col``, or null if none matches."""
    path = F.col(path_col)
    feed_id = F.when(path.isNull(), None)
    for feed in feeds:
        feed_id = feed_id.when(feed.matches(path), feed.id)
    return feed_id.cast("bigint")


def feed_property(
    feeds: Sequence[Feed], getter: Callable[[Feed], object], data_type: str = "string"
) -> Column:
    """Look up a property of the feed identified by the ``metadata_id`` column."""
    case_expr = F.when(F.isnull("metadata_id"), F.lit(None).cast(data_type))
    for feed in feeds:
        case_expr = case_expr.when(F.col("metadata_id") == feed.id, F.lit(getter(feed)))
    return case_expr


def add_feeds(control_table: Table, new_feeds_df: DataFrame, run: Run) -> DataFrame:
    """Append control rows with surrogate ids and audit defaults, and return them as stored.

    Omitted columns default to null. A null in a supplied audit column rejects the whole batch.
    """
    existing_df = control_table.read()
    if unknown_columns := set(new_feeds_df.columns) - set(existing_df.columns):
        raise ValueError(f"the control table has no columns {sorted(unknown_columns)}")
    enriched_df = with_surrogate_id(
        with_audit_columns(new_feeds_df, run), existing_df, "metadata_id"
    )
    return control_table.read_batch(
        control_table.append(enriched_df.to(existing_df.schema))
    )


def register_unknown_folders(
    control_table: Table, files_df: DataFrame, run: Run
) -> DataFrame:
    """Add an inactive feed for each folder that has staged files but no control row, and return the new rows."""
    folder_regex = r"(?s)\A([^/]*)/(.*/)"
    folders_df = files_df.where(F.col("stage_path").rlike(folder_regex)).select(
        F.regexp_extract("stage_path", folder_regex, 1).alias("stage_name"),
        F.regexp_extract("stage_path", folder_regex, 2).alias("file_path"),
    )
    unregistered_df = folders_df.distinct().join(
        control_table.read(), ["stage_name", "file_path"], "left_anti"
    )
    return add_feeds(
        control_table,
        unregistered_df.withColumns(
            {"file_pattern": F.lit("*.csv"), "is_active": F.lit("N")}
        ),
        run,
    )
