"""Deduplicate bronze tables into which files were loaded or promoted more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.bags import drop_null_rows
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.table import Table

_FILE_LOAD_KEY = ["source_file", "load_timestamp"]


def get_latest_loads(df: DataFrame) -> DataFrame:
    """Return the distinct rows of each file's latest load, plus all rows with a null file or load timestamp."""
    latest_loads_df = df.groupBy("source_file").agg(
        F.max("load_timestamp").alias("load_timestamp")
    )
    null_key_df = df.where(F.isnull("source_file") | F.isnull("load_timestamp"))
    # Deduplicate first: with no shuffle after the join, AQE can split a skewed file's partition under default settings.
    distinct_df = drop_null_rows(df, *_FILE_LOAD_KEY).distinct()
    return null_key_df.unionByName(
        skew_aware_join(distinct_df, latest_loads_df, _FILE_LOAD_KEY, "left_semi")
    )


def remove_repeated_loads(table: Table) -> None:
    """Delete superseded loads and duplicate rows from a table. An interruption at any point causes no data loss.

    The table is left unchanged if there is nothing to delete. Otherwise silver and gold detect the rewrite
    and pick it up on their next refresh.
    """
    table.begin_write()
    if _may_have_duplicates(table.read()):
        table.rewrite(lambda: get_latest_loads(table.read()))


def _may_have_duplicates(df: DataFrame) -> bool:
    """Check whether any file has multiple loads or duplicate row hashes. Shuffles hashes rather than full rows."""
    hash_counts_df = (
        drop_null_rows(df, *_FILE_LOAD_KEY)
        .groupBy(*_FILE_LOAD_KEY, F.xxhash64(F.to_json(F.struct(*df.columns))))
        .count()
    )
    has_duplicates = (F.min("load_timestamp") < F.max("load_timestamp")) | (
        F.max("count") > 1
    )
    return (
        not hash_counts_df.groupBy("source_file")
        .agg(has_duplicates.alias("repeated"))
        .where("repeated")
        .isEmpty()
    )
