"""End-to-end tests of the environment lifecycle through the CLI."""

import pytest

from ridelake.cli import main
from ridelake.environment import open_environment
from ridelake.plans.deployment import deploy
from ridelake.plans.promotion import promote
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    CALENDAR,
    CITIES,
    FEED_CONTROL,
    GOLD,
    PROCESS_LOG,
    SILVER,
    TABLE_CONTROL,
    TRIPS,
)
from ridelake.sources.location import Location
from ridelake.sources.table import Table
from ridelake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, stopping
from tests.tiny import TINY_TABLES


def test_deploy_load_refresh_check_and_serve(spark, tmp_path, capsys):
    def run(command: str, *options: str) -> int:
        return main(
            [command, "--root", str(tmp_path), "--environment", "prod", *options]
        )

    development, production = (
        open_environment(name, Location(spark, tmp_path)).warehouse
        for name in ("dev", "prod")
    )
    for name, rows in TINY_TABLES.items():
        development.table(BRONZE, name).append(make_df(spark, name, rows))

    def get_trips_per_city():
        return (
            production.read(GOLD, "executive_view")
            .groupBy("city_id")
            .sum("total_trips")
        )

    assert run("deploy") == run("deploy") == 0
    assert_same_rows(get_trips_per_city(), [("A", 4), ("B", 1)])

    feed_args = [
        "--table",
        CITIES,
        "--format",
        "CSV_FORMAT",
        "--stage-name",
        "s",
        "--folder",
        "in",
        "--archive",
        "done",
    ]
    assert run("add-feed", *feed_args) == 0
    for path in ("in/cities.csv", "stray/notes.csv"):
        file = tmp_path / "rides_prod/stage/s" / path
        file.parent.mkdir(parents=True)
        file.write_text("id,name\nZ,Zeta\n")
    assert (
        run("monthly", "--run-time", "2025-04-15T02:00")
        == run("monthly")
        == run("load")
        == 0
    )
    assert_same_rows(get_trips_per_city(), [("A", 4), ("B", 1), ("Z", 1)])
    assert production.read(AUDIT, "quality_report").count() == 2 * 18

    source_args = [
        "--source-type",
        "FILES",
        "--source-db",
        "rides_dev",
        "--source-schema",
        BRONZE,
        "--source-table",
        TRIPS,
    ]
    assert run("add-table", *source_args, "--target-table", "copy") == run(
        "add-table", *source_args, "--target-table", "copy"
    )
    assert (
        run("register-feeds")
        == run("replicate")
        == run("curate")
        == run("screen", "headers")
        == 0
    )
    assert (
        production.read(AUDIT, TABLE_CONTROL).count(),
        production.read(BRONZE, "copy").count(),
    ) == (1, 7)
    assert_same_rows(
        production.read(AUDIT, FEED_CONTROL).select("file_path"),
        [("in/",), ("stray/",)],
    )
    assert production.read(SILVER, "fact_trips_cleansed").count() == 6

    assert run("track") == 0
    assert production.read(GOLD, "target_progress").count() == 4
    assert run("compare", "--source", "dev", "--table", TRIPS) == 0
    assert (
        run(
            "compare",
            "--source",
            "dev",
            "--table",
            CITIES,
            "--output",
            str(tmp_path / "differences"),
        )
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "differences")).first().city_name == "Zeta"

    assert run("validate") == 1
    assert "unique check of fact_trips.city_id" in capsys.readouterr().err

    assert (
        run(
            "export",
            "--table",
            "gold.city_view",
            "--role",
            "BI",
            "--output",
            str(tmp_path / "out"),
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("total_revenue").distinct(),
        [(-1,)],
    )

    table_args = ["--table", "bronze.fact_trips"]
    assert (
        run("tag", *table_args, "--column", "fare_amount", "--value", "NUMERIC_INFO")
        == 0
    )
    assert (
        run(
            "export",
            *table_args,
            "--tag",
            "trip_id",
            "STRING_INFO",
            "--output",
            str(tmp_path / "trips")
        )
        == 0
    )
    exported_df = (
        spark.read.parquet(str(tmp_path / "trips"))
        .select("trip_id", "fare_amount")
        .distinct()
    )
    assert_same_rows(exported_df, [("**MASKED**", -1)])

    def get_revenue_totals(*databases: str) -> list[int]:
        query = "SELECT sum(total_revenue) FROM rides_prod_{}.executive_view"
        return [spark.sql(query.format(database)).first()[0] for database in databases]

    assert (
        run("publish") == run("publish", "--role", "BI", "--role", "ACCOUNTADMIN") == 0
    )
    assert get_revenue_totals("gold", "masked", "as_bi", "as_accountadmin") == [
        351,
        -4,
        -4,
        351,
    ]
    assert spark.table("rides_prod_silver.dim_city_dynamic").count() == 3

    with stopping(Table, "rewrite"):
        run("roll-back", "--day", "2025-04-15")
    assert run("roll-back", "--day", "2025-04-15") == 0
    assert_same_rows(
        production.read(AUDIT, "dim_city_withdrawn").select("city_name"), [("Zeta",)]
    )
    assert get_revenue_totals("as_bi", "as_accountadmin") == [-3, 350]

    assert run("deploy", "--replace") == 0
    assert_same_rows(get_trips_per_city(), [("A", 4), ("B", 1)])
    assert production.read(AUDIT, PROCESS_LOG).isEmpty()


def test_deploy_with_missing_seed_data_preserves_existing_tables(spark, tmp_path):
    trips = open_environment("prod", Location(spark, tmp_path)).warehouse.table(
        BRONZE, TRIPS
    )
    trips.append(make_df(spark, TRIPS, TINY_TABLES[TRIPS]))
    with pytest.raises(FileNotFoundError):
        deploy("prod", Location(spark, tmp_path), replace=True)
    assert trips.read().count() == 7


def test_promotion_maps_columns_by_position_and_rejects_column_count_mismatch(
    spark, warehouse, tmp_path
):
    source = Warehouse(Location(spark, tmp_path / "source"))
    calendar_df = make_df(spark, CALENDAR, TINY_TABLES[CALENDAR])
    source.table(BRONZE, CALENDAR).append(
        calendar_df.toDF("start_of_month", "date", "x", "y")
    )
    source.table(BRONZE, TRIPS).append(
        make_df(spark, TRIPS, TINY_TABLES[TRIPS]).drop("driver_rating")
    )
    for name in (CALENDAR, TRIPS):
        warehouse.table(BRONZE, name).create()

    with pytest.raises(ValueError, match="7 columns in the source and 8"):
        promote(source, warehouse, [CALENDAR, TRIPS])
    assert warehouse.read(BRONZE, CALENDAR).isEmpty()
    promote(source, warehouse, [CALENDAR])
    assert_same_rows(warehouse.read(BRONZE, CALENDAR), calendar_df)


def test_query_writes_full_result(spark, tiny_snapshot, tmp_path):
    assert (
        main(
            [
                "query",
                "monthly_revenue_growth",
                "--data",
                tiny_snapshot,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


@pytest.mark.parametrize(
    "text",
    [
        "environment: test",
        "{environment: other, database: d, stage: s, quality_rules: q}",
    ],
)
def test_invalid_config_is_rejected(spark, tmp_path, text):
    (tmp_path / "test.yml").write_text(text)
    with pytest.raises(ValueError):
        open_environment("test", Location(spark, tmp_path), tmp_path)
