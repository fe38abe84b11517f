"""Checkpoint intermediate results to truncate lineage, so that executor loss recomputes only the current step."""

from pyspark.sql import DataFrame

from ridelake.llm.housekeeping import MemoryReclaimer
from ridelake.session import defaults
from ridelake.sources.location import Location
from ridelake.sources.scratch import materialize

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Most columns are hashes, for which Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding a sort, when one side's partitions are within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task partitions its rows differently, retry all tasks that consume its output too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
    # The session would otherwise cache every step's file listing long after the files are deleted.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}
_MEMORY_RECLAIMER = MemoryReclaimer()


def store(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write rows below ``spark.checkpoint.dir`` and return a scan of them.

    They last as long as ``folder``, or without one until the application ends.
    """
    with defaults(rows.sparkSession, _STEP_SETTINGS):
        materialized = materialize(rows, folder)
    _MEMORY_RECLAIMER.release_memory(rows.sparkSession)
    return materialized
