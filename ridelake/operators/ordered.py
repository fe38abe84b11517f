"""Order-dependent operations that scale to groups of any size.

A window sorts each of its partitions in a single task. These operations first range-partition the
rows into ordered slices, so that a large group spans many slices. Windows then run within each slice,
and state from preceding slices is carried over through one summary row per slice.

Rows with identical keys and sort values land in the same slice, so aggregate or deduplicate them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.scratch import materialize

_SLICE_KEY = ["_group", "_slice"]


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column | str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    sliced_df = _assign_range_slices(df, keys, order_by)
    offsets_df = (
        sliced_df.groupBy(_SLICE_KEY)
        .agg(F.sum(amount).alias("_amount"))
        .select(*_SLICE_KEY, _sum_preceding_slices("_amount").alias("_offset"))
    )
    cumulative_window = (
        Window.partitionBy(_SLICE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + or_zero(F.sum(amount).over(cumulative_window))
    return sliced_df.join(offsets_df, _SLICE_KEY).select(
        *df.columns, running_total.alias(name)
    )


def with_rank(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add the descending rank of ``value_col``, with gaps after ties. Null values get a null rank."""
    value_counts_df = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("_ties"))
    )
    cumulative_df = with_running_total(
        value_counts_df, [], [F.desc(value_col)], "_ties", "_at_least"
    )
    ranks_df = cumulative_df.select(
        value_col, (F.col("_at_least") - F.col("_ties") + 1).alias(name)
    )
    return skew_aware_join(df, ranks_df, value_col, "left").select(*df.columns, name)


def find_value_changes(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's first row and the rows where ``value_col`` changes, using null-safe comparison.

    Adds ``run``, the 1-based sequence number of these rows within the group, and ``previous_value``.
    """
    sliced_df = _assign_range_slices(df, keys, order_by)
    slice_window = Window.partitionBy(_SLICE_KEY).orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    value_struct = F.struct(F.col(value_col).alias("value"))
    lagged_df = sliced_df.select(
        "*",
        value_struct.alias("_value"),
        F.lag(value_struct).over(slice_window).alias("_previous"),
        F.row_number().over(slice_window).alias("_position"),
    )
    candidates_df = lagged_df.where(
        ~F.col("_previous").eqNullSafe(F.col("_value"))
    ).withColumn(
        "_position",
        F.row_number().over(Window.partitionBy(_SLICE_KEY).orderBy("_position")),
    )

    boundaries_df = candidates_df.groupBy(_SLICE_KEY).agg(
        F.count("*").alias("_runs"),
        F.min_by("_value", "_position").alias("_first"),
        F.max_by("_value", "_position").alias("_last"),
    )
    previous_slice_value = F.lag("_last").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    boundaries_df = boundaries_df.withColumn(
        "_carried", previous_slice_value
    ).withColumn(
        "_continued", F.col("_carried").eqNullSafe(F.col("_first")).cast("int")
    )
    run_offset = _sum_preceding_slices(F.col("_runs") - F.col("_continued"))
    boundaries_df = boundaries_df.select(
        *_SLICE_KEY, "_carried", "_continued", run_offset.alias("_offset")
    )

    run_in_slice = F.col("_position") - F.col("_continued")
    return (
        candidates_df.join(boundaries_df, _SLICE_KEY)
        .where(run_in_slice > 0)
        .select(
            *df.columns,
            (F.col("_offset") + run_in_slice).alias("run"),
            F.coalesce("_previous", "_carried")["value"].alias("previous_value"),
        )
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign slice IDs and materialize the result, because sampled range bounds may differ on recomputation."""
    group_key = F.struct(F.lit(0).alias("_all"), *keys)
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned_df.withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )


def _sum_preceding_slices(amount: Column | str) -> Column:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return or_zero(F.sum(amount).over(preceding_window))
