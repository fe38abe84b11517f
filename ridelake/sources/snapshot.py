"""Read warehouse snapshots: exported directories with one ``<table>.parquet`` per table.

Reports read a snapshot directly. Jobs that write tables run in a sandbox, a warehouse in scratch
space that mounts the snapshot's tables without copying them.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import AUDIT, BRONZE, SILVER, SNAPSHOT_SCHEMAS, mirror_table_name
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder
from ridelake.sources.warehouse import Warehouse

# Sandbox jobs use a fixed run timestamp so that their lineage and log columns are reproducible.
SANDBOX_RUN_TIME = datetime(2025, 4, 15, 2, 0, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    location = Location(spark, _table_path(data_dir, name))
    return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(location.literal_glob)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several snapshot tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several snapshot tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_sandbox(
    spark: SparkSession,
    data_dir: str,
    audit: Iterable[str] = (),
    bronze: Iterable[str] = (),
    silver: Iterable[str] = (),
) -> Warehouse:
    """Create a warehouse in scratch space, with the given snapshot tables mounted in its layers."""
    mounts = {(AUDIT, name): _table_path(data_dir, name) for name in audit}
    mounts |= {(BRONZE, name): _table_path(data_dir, name) for name in bronze}
    mounts |= {
        (SILVER, mirror_table_name(name)): _table_path(data_dir, name)
        for name in silver
    }
    return Warehouse(create_scratch_folder(spark), mounts)


def _table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
