"""Tests for FileLoader against real files. All file contents, including malformed ones, are synthetic."""

import gzip
import os
import re
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ridelake.ingest.feeds import add_feeds, register_unknown_folders
from ridelake.ingest.loader import FileLoader
from ridelake.ingest.repairs import reload_repaired, get_repair_outcomes
from ridelake.ingest.screening import copied_files, describe_staged_files, header_drift
from ridelake.run import Run
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BRONZE_SCHEMAS,
    CITIES,
    FEED_CONTROL,
    RECORD_REPAIRS,
    STAGED_FILES,
    TRIP_TARGETS,
    without_lineage,
)
from ridelake.sources.csv_formats import read_csv_by_header
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder
from ridelake.sources.stage import Stage
from ridelake.sources.table import Table
from ridelake.streaming.ingest import ingest_new_files
from tests.support import assert_same_rows, executed_plan, make_df, settings, stopping

RUN = Run("loader", datetime(2025, 4, 15, 2))
FEEDS = [
    (
        1,
        CITIES,
        "s",
        "cities/",
        None,
        "s/done/",
        "*.csv*",
        "CSV_FORMAT_WITH_HEADER",
        "Y",
    ),
    (2, TRIP_TARGETS, "s", "targets/", None, None, "*.csv*", "CSV_FORMAT", "Y"),
]
BATCH_AND_STREAM = pytest.mark.parametrize(
    "load", [FileLoader.load, ingest_new_files], ids=["batch", "stream"]
)


@pytest.fixture
def loader(spark, warehouse, tmp_path) -> FileLoader:
    warehouse.table(AUDIT, FEED_CONTROL).append(make_df(spark, FEED_CONTROL, FEEDS))
    return FileLoader(warehouse, Stage(Location(spark, tmp_path / "the stage")), RUN)


def write_staged_file(loader: FileLoader, path: str, content: bytes) -> Path:
    file = Path(loader.stage.root.path, "s", path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return file


def cities(loader: FileLoader):
    return loader.warehouse.read(BRONZE, CITIES).select(
        "city_id", "city_name", "file_row_num"
    )


def outcomes(loader: FileLoader) -> dict[str, str]:
    return dict(loader.outcomes().select("stage_path", "outcome").collect())


def writing_to(name: str):
    return stopping(
        Table, "prepare", lambda table, *_: table.location.path.endswith(name)
    )


def committing_to(name: str):
    return stopping(
        Table, "commit", lambda table, *_: table.location.path.endswith(name)
    )


def test_small_files_are_packed_into_few_tasks_with_default_config(spark, loader):
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        write_staged_file(
            loader, f"targets/{i}.csv", b"month,city,trips\n2025-01-01,C%d,7" % i
        )
    with (
        settings(spark, {"spark.sql.files.openCostInBytes": "4m"}),
        patch.object(
            FileLoader, "_store", autospec=True, side_effect=FileLoader._store
        ) as store_spy,
    ):
        spark.conf.unset("spark.sql.files.openCostInBytes")
        loader.load()
    *_, parsed_df, _ = store_spy.call_args.args
    assert len(parsed_df.inputFiles()) <= cores + 1
    assert (
        loader.warehouse.read(BRONZE, TRIP_TARGETS).select("city_id").distinct().count()
        == 100 * cores
    )


def test_columns_are_mapped_by_header_per_file(loader):
    write_staged_file(
        loader,
        "cities/a.csv",
        b'\xef\xbb\xbfcity_id,city_name\r\nA, "x, ""y"" " \r\n\r\nB,C\xf4te\r\nC\r\nD,""',
    )
    write_staged_file(
        loader, "cities/b.csv", b' "CITY_NAME" ,note,City_Id\n Elm ,n,E\n'
    )
    write_staged_file(loader, "cities/c.csv", b"city_id\nF")
    loader.load(["DIM_CITY"])
    expected = [
        ("A", 'x, "y" ', 1),
        ("B", "C�te", 2),
        ("D", None, 4),
        ("E", "Elm", 1),
        ("F", None, 1),
    ]
    assert_same_rows(cities(loader), expected)


def test_bad_records_are_logged_and_quarantined(loader):
    write_staged_file(
        loader,
        "targets/a.csv",
        b'h\n2024-01-31, "A" , 5 \n2024-02-30,B,x\n2024-01-01,C\n,,\n',
    )
    loader.load()
    assert_same_rows(
        loader.warehouse.read(BRONZE, TRIP_TARGETS),
        [
            (date(2024, 1, 31), ' "A" ', 5, "s/targets/a.csv", 1, RUN.time),
            (None, None, None, "s/targets/a.csv", 4, RUN.time),
        ],
    )
    assert_same_rows(
        loader.quarantine.read().select(
            "file_row_num", "reason", "column_name", "field_count", "raw_line"
        ),
        [
            (2, "BAD_VALUE", "month", 3, "2024-02-30,B,x"),
            (3, "FIELD_COUNT", None, 2, "2024-01-01,C"),
        ],
    )
    [entry] = loader.log.read().collect()
    assert (entry.status, entry.row_parsed, entry.row_count, entry.error_count) == (
        "PARTIALLY_LOADED",
        4,
        2,
        2,
    )
    assert (
        entry.first_error_line_number,
        entry.first_error_col_name,
        entry.created_by,
    ) == (2, "month", "loader")


@BATCH_AND_STREAM
def test_row_numbers_are_correct_across_file_splits(spark, loader, load):
    lines = [
        f"name,{row_num}\r\n" + "\r\n" * (row_num % 3) for row_num in range(1, 3001)
    ]
    write_staged_file(
        loader,
        "cities/big.csv",
        ("\n" * 5000 + "city_name,city_id\n" + "".join(lines)).encode(),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        blocks_df = loader.stage.lines_of(
            ["s/cities/big.csv"], create_scratch_folder(spark)
        ).select("block_start")
        assert blocks_df.distinct().count() > 10
        load(loader)
    assert_same_rows(
        cities(loader), [(str(row_num), "name", row_num) for row_num in range(1, 3001)]
    )
    assert loader.log.read().first().row_parsed == 3000


@pytest.mark.parametrize(
    "first, second, step, stop_at",
    [
        (FileLoader.load, FileLoader.load, committing_to, "rejected_records"),
        (FileLoader.load, ingest_new_files, writing_to, "load_claims"),
        (ingest_new_files, ingest_new_files, committing_to, "process_log"),
        (ingest_new_files, FileLoader.load, writing_to, CITIES),
    ],
)
def test_interrupted_load_completes_exactly_once_after_new_files_arrive(
    loader, first, second, step, stop_at
):
    first_file = write_staged_file(
        loader, "cities/a.csv", b"city_id,city_name\nA,Ash\nshort\n"
    )
    with step(stop_at):
        first(loader)
    assert first_file.exists()

    write_staged_file(loader, "cities/b.csv", b"city_id,city_name\nB,Birch\n")
    second(loader)
    first(loader)
    assert_same_rows(cities(loader), [("A", "Ash", 1), ("B", "Birch", 1)])
    assert (loader.log.read().count(), loader.quarantine.read().count()) == (2, 1)
    assert not first_file.exists()


def test_interrupted_load_completes_after_source_file_is_overwritten(loader):
    write_staged_file(loader, "cities/a.csv", b"city_id\nA\n")
    with committing_to(CITIES):
        loader.load()
    write_staged_file(loader, "cities/a.csv", b"city_id\nB\nC\n")
    loader.load()
    assert_same_rows(cities(loader), [("A", None, 1), ("B", None, 1), ("C", None, 2)])
    assert_same_rows(loader.log.read().select("row_count"), [(1,), (2,)])


@BATCH_AND_STREAM
def test_redelivered_file_is_loaded_only_if_changed(loader, load):
    first = {
        "cities/same.csv": b"city_id\nA\n",
        "cities/new.csv": b"city_id\nB\n",
        "cities/bad.csv": b"city_id\nC,\n",
    }
    second = first | {
        "cities/new.csv": b"city_id\nD\n",
        "cities/bad.csv": b"city_id\nEE\n",
    }
    for files in (first, second, {}):
        for path, content in files.items():
            write_staged_file(loader, path, content)
        load(loader)

    assert_same_rows(
        cities(loader).select("city_id"), [("A",), ("B",), ("D",), ("EE",)]
    )
    assert loader.log.read().count() == 5
    archived = [
        file.read_bytes()
        for file in Path(loader.stage.root.path, "s/done").rglob("*.csv")
    ]
    assert sorted(archived) == sorted(
        [first["cities/same.csv"], first["cities/new.csv"], *second.values()]
    )
    assert [row.outcome for row in loader.outcomes().collect()] == ["ARCHIVED"] * 5


def test_streaming_ingest_loads_regular_files_without_batch_fallback(loader):
    write_staged_file(loader, "cities/a.csv", b"city_id\nA\n")
    with patch("ridelake.streaming.ingest.for_each_delivery"):
        ingest_new_files(loader)
    assert outcomes(loader) == {"s/cities/a.csv": "PENDING"}

    with patch.object(FileLoader, "load_feeds"):
        ingest_new_files(loader)
    assert_same_rows(cities(loader), [("A", None, 1)])


def test_multi_split_file_is_parsed_in_parallel_with_auto_broadcast_disabled(
    spark, loader
):
    write_staged_file(
        loader, "cities/big.csv", b"city_name,city_id\n" + b"name,A\n" * 10_000
    )
    large_file_settings = {
        "spark.sql.files.maxPartitionBytes": "2001",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_file_settings):
        lines_df = loader.stage.lines_of(
            ["s/cities/big.csv"], create_scratch_folder(spark)
        )
        parsed_df = read_csv_by_header(
            lines_df, without_lineage(BRONZE_SCHEMAS[CITIES])
        )
        assert not re.search(
            r"hashpartitioning\(file_uri#\d+, \d", executed_plan(parsed_df)
        )
        assert parsed_df.select(F.spark_partition_id()).distinct().count() >= 6


def test_detects_header_drift_and_duplicates_in_staged_files(loader):
    for path in ("cities/a.csv", "cities/_copy.csv"):
        os.utime(
            write_staged_file(loader, path, b"\n CITY_NAME,note\nAsh,x\n"),
            (0, 86_400 * len(path)),
        )
    write_staged_file(loader, "targets/a.csv", b"h\n")
    files_df = describe_staged_files(loader.stage, loader.feeds)
    drift_df = header_drift(files_df, loader.feeds).select(
        "layout", "files", "first_seen", "missing_columns"
    )
    assert_same_rows(
        drift_df, [("city_name,note", 2, datetime(1970, 1, 13), "city_id")]
    )
    duplicates_df = copied_files(files_df, loader.feeds).select("stage_path", "copy_of")
    assert_same_rows(duplicates_df, [("s/cities/_copy.csv", "s/cities/a.csv")])


@pytest.mark.parametrize("stop_at", ["append", "commit", "rewrite"])
def test_interrupted_reload_moves_each_repaired_record_exactly_once(
    spark, loader, stop_at
):
    write_staged_file(
        loader, "cities/a.csv", b"city_name,city_id\nAsh\nBirch\nCedar\nElm,E\n"
    )
    loader.load()
    repair_run = Run("repairer", datetime(2025, 4, 22))
    lines = [
        (1, "too late", RUN.time),
        (1, '"Ash, old",A', repair_run.time),
        (2, "Birch", RUN.time),
        (4, "Oak,O", RUN.time),
    ]
    repairs_df = make_df(
        spark,
        RECORD_REPAIRS,
        [(9 - n, "s/cities/a.csv", *line) for n, line in enumerate(lines)],
    )

    with stopping(Table, stop_at):
        reload_repaired(loader.warehouse, repairs_df, repair_run)
    reload_repaired(loader.warehouse, repairs_df, repair_run)

    assert_same_rows(cities(loader), [("A", "Ash, old", 1), ("E", "Elm", 4)])
    assert_same_rows(
        loader.quarantine.read().select("raw_line"), [("Birch",), ("Cedar",)]
    )
    assert_same_rows(
        get_repair_outcomes(loader.warehouse, repairs_df).select(
            "file_row_num", "repair_id", "outcome", "stored_row"
        ),
        [
            (1, 8, "RELOADED", "A|Ash, old"),
            (2, 7, "STILL_REJECTED", None),
            (3, None, "UNREPAIRED", None),
        ],
    )


def test_interrupted_archiving_is_retried_without_reloading(loader):
    write_staged_file(loader, "cities/a.csv", b"city_id\nA\n")
    with stopping(Stage, "move"):
        loader.load()
    loader.load()
    assert cities(loader).count() == 1
    assert Path(loader.stage.root.path, "s/done/a.csv").read_bytes() == b"city_id\nA\n"


@BATCH_AND_STREAM
def test_failing_feed_does_not_block_other_feeds(loader, load):
    write_staged_file(loader, "cities/a.csv", b"city_id\nA\n")
    write_staged_file(loader, "targets/a.csv", b"h\n2024-01-01,A,5\n")
    with writing_to(TRIP_TARGETS):
        load(loader)
    assert outcomes(loader) == {
        "s/cities/a.csv": "ARCHIVED",
        "s/targets/a.csv": "PENDING",
    }


@BATCH_AND_STREAM
def test_unreadable_file_does_not_block_other_files_and_is_retried(loader, load):
    write_staged_file(loader, "cities/at 10:30.csv", b"city_id\nA\n")
    write_staged_file(loader, "cities/b (1).csv.gz", b"not compressed after all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(loader)
    assert_same_rows(cities(loader), [("A", None, 1)])

    write_staged_file(loader, "cities/b (1).csv.gz", gzip.compress(b"city_id\nB\n"))
    load(loader)
    assert_same_rows(cities(loader), [("A", None, 1), ("B", None, 1)])


def test_late_arriving_file_is_loaded_without_scanning_unmatched_or_loaded_files(
    loader,
):
    loaded_file = write_staged_file(
        loader, "targets/kept.csv.gz", gzip.compress(b"h\n2024-01-01,A,5\n")
    )
    loader.load()
    # Corrupt the file but preserve its size and mtime, so the load fails only if it reopens the file.
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(b"x" * original_stat.st_size)
    os.utime(loaded_file, ns=(0, original_stat.st_mtime_ns))
    write_staged_file(loader, "targets/stray.gz", b"would fail if opened")
    os.utime(
        write_staged_file(loader, "targets/late.csv", b"h\n2024-01-01,B,5\n"),
        (0, 1_000_000),
    )
    loader.load()
    assert loader.warehouse.read(BRONZE, TRIP_TARGETS).count() == 2


def test_backlog_is_fully_loaded_in_multiple_batches(loader):
    for i in range(9):
        write_staged_file(loader, f"targets/{i}.csv", b"h\n2024-01-01,A,%d\n" % i)
    with patch("ridelake.sources.stage._FILES_PER_SCAN", 4):
        loader.load()
    assert len(loader.log.batches()) == 3
    assert_same_rows(
        loader.warehouse.read(BRONZE, TRIP_TARGETS).select("total_target_trips"),
        zip(range(9)),
    )


@BATCH_AND_STREAM
def test_reports_expected_outcome_for_each_file(loader, load):
    expected = {
        "cities/empty.csv": (b"", "ARCHIVED"),
        "cities/blank.csv": (b" \n\n", "ARCHIVED"),
        "cities/bad.csv": (b"city_id\nA,B\n", "FAILED"),
        "cities/taken.csv": (b"city_id\nA\n", "KEPT"),
        "done/taken.csv": (b"an older file", "UNCLAIMED"),
        "cities/old/a.csv": (b"city_id\nB\n", "UNCLAIMED"),
        "cities/_b.csv": (b"city_id\nC\n", "ARCHIVED"),
        "cities/.c.csv.gz": (gzip.compress(b"city_id\nD\n"), "ARCHIVED"),
        "cities/.partial-d.csv": (b"city_id\nE\n", "ARCHIVED"),
        "cities/e.csv._COPYING_": (b"city_id\nF\n", "ARCHIVED"),
        "targets/a.csv": (b"h\n2024-01-01,A,5\n", "KEPT"),
    }
    for path, (content, _) in expected.items():
        write_staged_file(loader, path, content)
    for _ in range(2):
        load(loader)
        assert outcomes(loader) == {
            f"s/{path}": outcome for path, (_, outcome) in expected.items()
        }
    assert loader.log.read().count() == 9
    assert_same_rows(cities(loader).select("city_id"), zip("ACDEF"))
    assert (
        Path(loader.stage.root.path, "s/done/taken.csv").read_bytes()
        == b"an older file"
    )


def test_rejects_unknown_tables_and_path_traversal(spark, loader):
    with pytest.raises(ValueError, match="fact_refunds"):
        loader.load(["fact_refunds"])
    with pytest.raises(Exception, match="leads out of the stage"):
        loader.stage.unpack(
            make_df(spark, STAGED_FILES, [("s/../../a.csv", RUN.time, b"")])
        )


def test_unknown_folders_are_registered_once_with_new_ids(spark, warehouse, loader):
    control_table = warehouse.table(AUDIT, FEED_CONTROL)
    paths = [
        "top.csv",
        "s/a.csv",
        "s/cities/a.csv",
        "s/cities/old/a.csv",
        "s/cities/old/b.csv",
        "S/cities/a.csv",
    ]
    files_df = make_df(spark, STAGED_FILES, [(path,) for path in paths])

    added_df = register_unknown_folders(control_table, files_df, RUN)
    assert_same_rows(
        added_df.select(
            "stage_name",
            "file_path",
            "file_pattern",
            "is_active",
            "created_by",
            "updated_at",
        ),
        [
            (*folder, "*.csv", "N", "loader", RUN.time)
            for folder in [("s", "cities/old/"), ("S", "cities/")]
        ],
    )
    assert register_unknown_folders(control_table, files_df, RUN).isEmpty()
    register_unknown_folders(
        control_table, make_df(spark, STAGED_FILES, [("t/u/v",)]), RUN
    )
    ids = [row.metadata_id for row in control_table.read().collect()]
    assert len(set(ids)) == len(ids) == 5 and min(ids) > 0


def test_add_feeds_rejects_null_audit_values_and_preserves_explicit_ones(
    spark, warehouse, loader
):
    control_table = warehouse.table(AUDIT, FEED_CONTROL)
    with pytest.raises(Exception, match="created_by must not be null"):
        add_feeds(
            control_table,
            spark.createDataFrame([("ann",), (None,)], "created_by string"),
            RUN,
        )
    assert control_table.read().count() == len(FEEDS)
    added_df = add_feeds(
        control_table, spark.createDataFrame([("ann",)], "created_by string"), RUN
    )
    assert_same_rows(added_df.select("created_by", "updated_by"), [("ann", "loader")])
