"""Group totals and share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.joins import skew_aware_join


def with_group_totals(
    df: DataFrame, keys: Sequence[str], /, **aggregations: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys form groups too.

    Equivalent to an unbounded window, but a window would process each group in a single task.
    This uses ``groupBy``, which benefits from partial aggregation, and joins the result back.
    """
    group_key = F.struct(*keys)
    totals_df = df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    totals_df = totals_df.select(group_key.alias("_group"), *aggregations)
    return skew_aware_join(
        df.withColumn("_group", group_key), totals_df, "_group", "left"
    ).drop("_group")


def with_share_of_total(
    df: DataFrame, value_col: str, keys: Sequence[str], name: str
) -> DataFrame:
    """Add ``value_col`` divided by its group's sum, or null if the value is null or the sum is zero."""
    with_totals_df = with_group_totals(df, keys, _total=F.sum(value_col))
    return with_totals_df.withColumn(name, F.try_divide(value_col, "_total")).drop(
        "_total"
    )
