from datetime import UTC, datetime
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from ridelake.ingest.replication import replicate_tables, build_replication_report
from ridelake.run import Run
from ridelake.schemas import AUDIT, BRONZE, TABLE_CONTROL, TRIPS
from ridelake.sources.databases import (
    CatalogDatabase,
    JdbcDatabase,
    build_sources_from_config,
    is_missing_table_error,
)
from ridelake.sources.location import Location
from ridelake.sources.snapshot import create_sandbox
from tests.support import assert_same_rows, settings
from tests.tiny import TINY_TABLES

RUN_TIME = datetime(2025, 4, 15, 2, tzinfo=UTC)


def test_replication_reports_status_per_control_row(spark, warehouse, tiny_snapshot):
    failing_source = MagicMock()
    failing_source.read.return_value = spark.range(9).where(
        F.raise_error("connection lost").isNull()
    )
    sources = {
        "FILES": {"ops": create_sandbox(spark, tiny_snapshot, bronze=[TRIPS])},
        "DATABASE": {"flaky": failing_source},
        "CATALOG": {"ops": CatalogDatabase(spark)},
    }
    cases = [
        (" files ", "ops", "FACT_TRIPS", TRIPS, True, "SUCCESS", None),
        ("FILES", "ops", "fact_refunds", "refunds", True, "FAILED", "SOURCE_NOT_FOUND"),
        ("CATALOG", "ops", TRIPS, "absent", True, "FAILED", "SOURCE_NOT_FOUND"),
        ("DATABASE", "flaky", "payments", "payments", True, "FAILED", "COPY_FAILED"),
        ("DATABASE", "ops", TRIPS, "live", True, "FAILED", "NO_CONNECTION"),
        (None, "ops", TRIPS, "untyped", True, "FAILED", "UNKNOWN_SOURCE_TYPE"),
        ("FILES", "ops", TRIPS, "../gold", True, "FAILED", "INVALID_TARGET"),
        ("FILES", "ops", "off", "off", False, "SKIPPED", None),
        ("FILES", "ops", "unset", "unset", None, "SKIPPED", None),
    ]
    control_table = warehouse.table(AUDIT, TABLE_CONTROL)
    targets = {"dwh": warehouse}
    rows = [
        (source_type, db, BRONZE, source, "dwh", BRONZE, target, active, *[None] * 4)
        for source_type, db, source, target, active, *_ in cases
    ]
    control_table.append(spark.createDataFrame(rows, control_table.schema))
    warehouse.table(BRONZE, "payments").append(spark.range(2))

    nulls = (None, None)
    expected = [
        (
            target,
            active,
            *(("copier", RUN_TIME) if active else nulls),
            error,
            status,
            *((7, 7) if status == "SUCCESS" else nulls),
        )
        for *_, target, active, status, error in cases
    ]
    for time_zone in ("UTC", "Asia/Kolkata"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            replicate_tables(warehouse, sources, targets, Run("copier", RUN_TIME))
        report_df = build_replication_report(warehouse, targets)
        assert_same_rows(report_df.select(report_df.columns[6:]), expected)
    assert_same_rows(warehouse.read(BRONZE, TRIPS), TINY_TABLES[TRIPS])
    assert warehouse.read(BRONZE, "payments").count() == 2
    assert warehouse.table_names(BRONZE) == [TRIPS, "payments"]


def test_jdbc_read_is_partitioned_when_partition_column_is_configured():
    mock_spark = MagicMock()
    mock_spark.read.load.return_value.first.return_value = (10, 99)
    database = JdbcDatabase(
        mock_spark, {"url": "jdbc:example"}, {"trips": "id"}, connections=4
    )

    database.read("ops", "trips")
    options = mock_spark.read.load.call_args.kwargs
    partition_options = [
        options[name]
        for name in (
            "dbtable",
            "partitionColumn",
            "lowerBound",
            "upperBound",
            "numPartitions",
        )
    ]
    assert partition_options == ["ops.trips", "id", "10", "99", "4"]

    database.read("ops", "calendar")
    assert "partitionColumn" not in mock_spark.read.load.call_args.kwargs
    with pytest.raises(ValueError):
        database.read("ops", "trips; DROP TABLE trips")


def test_database_source_uses_env_password_and_detects_missing_table(monkeypatch):
    # The JDBC URL and password are dummy values.
    monkeypatch.setenv("OPS_PASSWORD", "made-up")
    connection = {
        "options": {"url": "jdbc:example"},
        "password_variable": "OPS_PASSWORD",
    }
    mock_spark = MagicMock()
    build_sources_from_config(
        {"DATABASE": {"ops": connection}}, Location(mock_spark, "/")
    )["DATABASE"]["ops"].read("a", "b")
    assert mock_spark.read.load.call_args.kwargs.items() >= {
        ("url", "jdbc:example"),
        ("password", "made-up"),
    }

    def make_jdbc_error(sql_state: str) -> Exception:
        error = Exception()
        cause = SimpleNamespace(getSQLState=lambda: sql_state, getCause=lambda: None)
        error.java_exception = SimpleNamespace(getCause=lambda: cause)
        return error

    assert is_missing_table_error(
        make_jdbc_error("42P01")
    ) and not is_missing_table_error(make_jdbc_error("08001"))
    with pytest.raises(ValueError, match="QUEUE"):
        build_sources_from_config({"QUEUE": {}}, Location(mock_spark, "/"))
