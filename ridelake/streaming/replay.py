"""Replay of a snapshot in arrival order, to backfill or test an incremental job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.sources.snapshot import read_table
from ridelake.sources.table import Table

DEFAULT_BATCH_COUNT = 3


def split_into_batches(
    df: DataFrame, order_col: Column | None = None, count: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split all rows, unchanged, into ``count`` equal-width ranges of the integer column ``order_col``.

    The default is the row index within each file, which requires ``df`` to be read directly from Parquet.
    """
    order_col = F.col("_metadata.row_index") if order_col is None else order_col
    lower, upper = (
        bound or 0
        for bound in df.select(order_col.alias("at"))
        .agg(F.min("at"), F.max("at"))
        .first()
    )
    stride = (upper - lower) // count + 1
    order_col = F.coalesce(order_col, F.lit(upper))
    return [
        df.where(order_col.between(start, start + stride - 1))
        for start in range(lower, lower + stride * count, stride)
    ]


def replay_snapshot(
    spark: SparkSession,
    data_dir: str,
    targets: Mapping[str, Table],
    refresh: Callable[[], None],
) -> None:
    """Append the named snapshot tables to their targets in batches, calling ``refresh`` after each batch."""
    batches_per_table = map_concurrently(
        spark,
        lambda name: split_into_batches(read_table(spark, data_dir, name)),
        targets,
    )
    for batch_dfs in zip(*batches_per_table):
        map_concurrently(
            spark,
            lambda table_and_df: Table.append(*table_and_df),
            zip(targets.values(), batch_dfs),
        )
        refresh()
