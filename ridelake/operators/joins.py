"""A join structured so that adaptive query execution can split skewed partitions.

No broadcast hint is used: Spark broadcasts a side if it is small enough, and shuffles otherwise.
"""

from pyspark.sql import Column, DataFrame


def skew_aware_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to the result of a ``groupBy`` or ``distinct``.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A
    side that was just aggregated by the join key doesn't, so it is rebalanced to discard its partitioning.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)
