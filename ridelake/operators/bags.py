"""Multiset operations on DataFrames, which count duplicate rows instead of processing them individually."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from ridelake.operators.task_sizes import aggregate_in_bounded_tasks

_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return df.where(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def count_row_occurrences(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(name))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. Copies are generated in chunks, so one row's can span many tasks."""
    total_copies = F.col("_copies")
    chunk_start = F.explode(
        F.sequence(F.lit(0), total_copies - 1, F.lit(_COPIES_PER_CHUNK))
    )
    chunk_size = F.least(total_copies - F.col("_chunk_start"), F.lit(_COPIES_PER_CHUNK))
    return (
        df.withColumn("_copies", num_copies)
        .where(total_copies > 0)
        .withColumn("_chunk_start", chunk_start)
        .hint("rebalance")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(df.columns)
    )


def diff_multisets(
    left_df: DataFrame, right_df: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames, with both counts.

    The comparison is null-safe. Duplicates are partially aggregated before the single shuffle.
    """
    combined_df = left_df.withColumn("_left", F.lit(True)).unionByName(
        right_df.withColumn("_left", F.lit(False))
    )
    counts_df = combined_df.groupBy(*left_df.columns).agg(
        F.count_if("_left").alias(left_count_col),
        F.count_if(~F.col("_left")).alias(right_count_col),
    )
    return aggregate_in_bounded_tasks(
        counts_df.where(F.col(left_count_col) != F.col(right_count_col)),
        left_df,
        right_df,
    )


def count_total_and_distinct_rows(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``distinct_rows``, treating nulls as equal."""
    counts_df = count_row_occurrences(_pack_columns(df), "_copies").agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )
    return aggregate_in_bounded_tasks(counts_df, df)


def _pack_columns(df: DataFrame) -> DataFrame:
    """Pack string, integer and date columns into one column, narrowing rows without changing which are equal.

    The packed value lists the string lengths and numbers (empty for nulls), followed by the concatenated strings.
    """
    df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    length_cols = []
    numeric_cols = []
    string_cols = []
    other_cols = []
    for field in df.schema:
        if field.dataType == StringType():
            length_cols.append(F.octet_length(field.name))
            string_cols.append(field.name)
        elif isinstance(field.dataType, DateType):
            numeric_cols.append(F.unix_date(field.name))
        elif isinstance(field.dataType, IntegralType):
            numeric_cols.append(F.col(field.name))
        else:
            other_cols.append(field.name)
    encoded_numbers = (
        F.coalesce(number.cast("string"), F.lit(""))
        for number in length_cols + numeric_cols
    )
    return df.select(
        F.concat_ws(",", *encoded_numbers, F.concat_ws("", *string_cols)).alias(
            "packed"
        ),
        *other_cols,
    )
