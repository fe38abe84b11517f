from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ridelake.schemas import BRONZE, TRIPS
from ridelake.sources.location import Location, OwnFolder
from ridelake.sources.scratch import materialize, create_scratch_folder
from ridelake.sources.snapshot import create_sandbox
from ridelake.sources.table import Table
from tests.support import assert_same_rows, list_data_files, stopping

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(Location(spark, tmp_path / "odd [name]" / "table"))


def days(spark, *rows):
    return spark.createDataFrame(rows, "day date, value int")


def test_append_is_idempotent_per_batch_id(spark, table):
    for batch_id in ("a", "a", "b", None):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 6
    assert table.read_batch("a").count() == 2


def test_failed_append_adds_no_rows(spark, table):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(50).select(
                F.when(F.col("id") < 49, F.col("id")).otherwise(F.raise_error("broken"))
            )
        )
    assert table.read().count() == 2


def test_overwrite_months_leaves_other_partitions_unchanged(spark, table):
    table.overwrite(
        days(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)), by_month_of="day"
    )
    files_before = list_data_files(table)
    table.overwrite_months(days(spark, (FEBRUARY, 4)), "day")
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 4), (None, 3)])
    assert_same_rows(table.read_months(["2024-01", "none"]), [(JANUARY, 1), (None, 3)])
    assert {
        Path(file).parent.name for file in files_before ^ list_data_files(table)
    } == {"calendar_month=2024-02"}


def test_generation_is_unchanged_by_append_but_changes_on_direct_spark_overwrite(
    spark, table
):
    table.append(spark.range(1))
    generation = table.generation()
    table.append(spark.range(1))
    assert table.generation() == generation
    spark.range(1).write.parquet(table.location.path, mode="overwrite")
    assert table.generation() != generation


def test_rewrite_interrupted_between_renames_loses_no_data(spark, table):
    table.append(spark.range(10))
    with stopping(
        Location, "rename", lambda _, target: target.path == table.location.path
    ):
        table.rewrite(lambda: table.read().where("id < 4"))
    assert not table.location.exists()

    assert table.read().count() == 4
    table.append(spark.range(20, 21))
    table.rewrite(lambda: table.read().where("id > 0"))
    assert_same_rows(table.read(), [(1,), (2,), (3,), (20,)])


def test_interrupted_partition_rewrite_rejects_reads_until_recovered(spark, table):
    table.overwrite(
        days(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)), by_month_of="day"
    )
    with stopping(
        Location,
        "rename",
        lambda _, target: target.path.endswith("table/calendar_month=2024-02"),
    ):
        table.rewrite(
            lambda: days(spark, (JANUARY, 4), (FEBRUARY, 5)), by_month_of="day"
        )
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    table.begin_write()
    assert_same_rows(table.read(), [(JANUARY, 4), (FEBRUARY, 5), (None, 3)])


def test_rewrite_writes_once_and_preserves_batch_ids_while_replace_clears_them(
    spark, table
):
    table.append(spark.range(5), "seed")
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as mock_write:
        table.rewrite(lambda: table.read().where("id < 2"))
    assert mock_write.call_count == 1
    table.append(spark.range(5), "seed")
    assert table.read().count() == 2

    table.create(table.read().schema, replace=True)
    table.append(spark.range(5), "seed")
    assert table.read().count() == 5


def test_rewrite_with_failing_query_leaves_table_unchanged(spark, table):
    table.append(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.rewrite(lambda: table.read().where(F.raise_error("broken").isNull()))
    assert table.read().count() == 3


def test_mounted_tables_are_read_only(spark, tiny_snapshot):
    trips = create_sandbox(spark, tiny_snapshot, bronze=[TRIPS]).table(BRONZE, TRIPS)
    for write in (trips.overwrite, trips.append):
        with pytest.raises(PermissionError):
            write(trips.read())


@pytest.mark.parametrize(
    "layer, name",
    [("bronze", "../gold"), ("bronze", ""), ("..", "trips"), ("gold", "a/b")],
)
def test_rejects_path_traversal_and_invalid_table_names(warehouse, layer, name):
    with pytest.raises(ValueError):
        warehouse.table(layer, name)


def test_own_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        OwnFolder(Location(spark, tmp_path), "theirs")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
