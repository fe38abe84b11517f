"""Deduplication by selecting one record version per key.

Each task selects among its own rows before the shuffle, so a key with many versions
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.bags import drop_null_rows
from ridelake.sources.scratch import materialize


def latest_loaded_value(value_col: str) -> Column:
    """Aggregate to the last loaded value, breaking ties by highest file row number, then value. Nulls sort lowest."""
    return F.max(F.struct("load_timestamp", "file_row_num", value_col))[value_col]


def latest_non_null_value(value_col: str) -> Column:
    """Aggregate like :func:`latest_loaded_value`, ignoring null values."""
    return F.max(
        F.when(
            F.isnotnull(value_col),
            F.struct("load_timestamp", "file_row_num", value_col),
        )
    )[value_col]


def get_latest_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the last loaded value per key, ignoring rows with a null key or value."""
    return (
        drop_null_rows(df, *keys, value_col)
        .groupBy(*keys)
        .agg(latest_loaded_value(value_col).alias(value_col))
    )


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest."""
    top_row = F.max(F.struct(*_order_with_tiebreakers(df, keys, order_by))).alias(
        "_best"
    )
    return df.groupBy(*keys).agg(top_row).select(*keys, "_best.*").select(df.columns)


def get_superseded_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows with non-null keys except the one per key that :func:`get_top_row_per_key` keeps.

    Only duplicate keys are ranked, in two stages: first within each input partition, then across the
    top rows of those partitions. This avoids sending all rows of a key to a single task.
    """
    keys = list(keys)
    duplicate_keys_df = materialize(
        df.groupBy(keys).count().where(F.col("count") > 1).select(keys)
    )
    descending_order = [
        F.desc(name) for name in _order_with_tiebreakers(df, keys, order_by)
    ]

    def is_superseded_within(subgroup: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys, subgroup).orderBy(descending_order)
            )
            > 1
        )

    return (
        df.withColumn("_heat", F.spark_partition_id())
        .join(duplicate_keys_df, keys, "left_semi")
        .withColumn("_lost_heat", is_superseded_within(F.col("_heat")))
        .withColumn(
            "_lost_final",
            is_superseded_within(F.when(F.col("_lost_heat"), F.col("_heat"))),
        )
        .where(F.col("_lost_heat") | F.col("_lost_final"))
        .select(df.columns)
    )


def _order_with_tiebreakers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]
