"""Approximate aggregations using sketches, whose size is bounded regardless of the input row count.

Each task builds one sketch per grouping key. A key's sketches are merged in two stages, first within a
merge group of partitions (the ``lane`` column), so no single task has to merge a sketch from every partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.months import month_key, month_start
from ridelake.operators.bags import drop_null_rows

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# KLL sketches are exact up to this many values, with a rank error of about 0.04% beyond that.
_QUANTILE_SKETCH_SIZE = 8_192
# Theta sketches with 2^14 entries are exact up to that cardinality, with a standard error of 0.8% beyond it.
_HLL_LG_CONFIG_K = 14
_PARTITIONS_PER_MERGE_GROUP = 512


def estimate_fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 fares per city and network-wide (null ``city_id``).

    Each quantile is an observed fare, not an interpolated value.
    """
    merge_aggs = [
        F.sum("trips").alias("trips"),
        F.kll_merge_agg_bigint("fares", _QUANTILE_SKETCH_SIZE).alias("fares"),
    ]
    quantiles = [
        F.kll_sketch_get_quantile_bigint("fares", F.lit(q)).alias(name)
        for name, q in FARE_QUANTILES.items()
    ]
    partial_sketches = (
        _with_merge_group(drop_null_rows(trips, "city_id", "fare_amount"))
        .groupBy("city_id", "lane")
        .agg(
            F.count("*").alias("trips"),
            F.kll_sketch_agg_bigint("fare_amount", _QUANTILE_SKETCH_SIZE).alias(
                "fares"
            ),
        )
    )
    with_network_rows = partial_sketches.withColumn(
        "city_id", F.explode(F.array("city_id", F.lit(None)))
    )
    return (
        _with_merge_group(with_network_rows)
        .groupBy("city_id", "lane")
        .agg(*merge_aggs)
        .groupBy("city_id")
        .agg(*merge_aggs)
        .select("city_id", "trips", *quantiles)
    )


def estimate_distinct_trips(trips: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct trip and city counts per month, per year and overall (``all``).

    Sketches are built once per month and merged for the longer periods. A merged theta sketch depends
    only on the set of distinct values, so duplicate rows do not affect the estimates.
    """
    alias_by_column = {"trip_id": "approx_trip_ids", "city_id": "approx_cities"}

    def build_sketch(name: str) -> Column:
        # Hash the values first because theta sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _HLL_LG_CONFIG_K
        ).alias(name)

    def estimate_cardinality(name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(name, _HLL_LG_CONFIG_K)).alias(
            alias_by_column[name]
        )

    monthly_groups = _with_merge_group(drop_null_rows(trips, "date")).groupBy(
        month_start("date").alias("month"), "lane"
    )
    periods = F.array(month_key("month"), F.date_format("month", "yyyy"), F.lit("all"))
    return (
        monthly_groups.agg(
            F.count("*").alias("row_count"), *map(build_sketch, alias_by_column)
        )
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *map(estimate_cardinality, alias_by_column),
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "lane", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP)
    )
