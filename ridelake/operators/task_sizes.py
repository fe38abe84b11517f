"""Bounded task sizes for high-cardinality aggregations, which have about as many groups as rows.

Spark sizes tasks by compressed bytes, but these aggregations hold one entry per row on both sides of the shuffle,
each at least ten times the row's size in Parquet. Default-sized tasks then need gigabytes of memory and spill.
"""

import math
import threading

from pyspark.sql import DataFrame

from ridelake.concurrency import map_concurrently
from ridelake.session import overrides, max_rows_per_task
from ridelake.sources.scratch import materialize

# Spark settings are session-wide, so large aggregations run one at a time. Each has a task for every core.
_AGGREGATION_LOCK = threading.Lock()


def aggregate_in_bounded_tasks(
    aggregated_df: DataFrame, *input_dfs: DataFrame
) -> DataFrame:
    """Return ``aggregated_df``, eagerly materialized in smaller tasks if ``input_dfs`` exceed one task's row limit.

    Partial aggregation still runs before the shuffle, so frequent rows cause no skew. A task can't read less
    than one Parquet row group. Jobs planned concurrently in the same session also get smaller tasks.
    """
    spark = aggregated_df.sparkSession
    tasks_per_input = [
        row_count / max_rows_per_task(spark)
        for row_count in map_concurrently(spark, lambda df: df.count(), input_dfs)
    ]
    if sum(tasks_per_input) <= 1:
        return aggregated_df
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark_conf = {
        "spark.sql.files.minPartitionNum": str(
            max(math.ceil(max(tasks_per_input)), cores)
        ),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(math.ceil(sum(tasks_per_input)), shuffle_partitions)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
    }
    with _AGGREGATION_LOCK, overrides(spark, spark_conf):
        return materialize(aggregated_df)
