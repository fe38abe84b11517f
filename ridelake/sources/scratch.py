"""Scratch space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there, so that they outlive any executor.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.location import Location, OwnFolder


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create a temporary directory that is deleted on application exit or at the end of a ``with`` block."""
    folder = OwnFolder(Location(spark, _scratch_root(spark)), f"ridelake-{uuid4().hex}")
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates lineage, freezes non-deterministic columns and gives the optimizer accurate size statistics.
    """
    target = (folder or create_scratch_folder(rows.sparkSession)) / uuid4().hex
    rows.write.parquet(target.path)
    return target.spark.read.schema(rows.schema).parquet(target.literal_glob)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
    return sc.getCheckpointDir()
