"""Verify that incremental jobs match a full recomputation after every append, crash or overwrite."""

from datetime import date
from pathlib import Path

import pytest

from ridelake.marts.gold import (
    CITY_MART,
    EXECUTIVE_MART,
    PASSENGER_MART,
    STANDARD_MARTS,
)
from ridelake.quality.checks import check_table
from ridelake.quality.rules import COUNT, NULL, UNIQUE, Check
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    BUCKETS,
    CALENDAR,
    CITIES,
    DAILY_TOTALS,
    GOLD,
    RATING_TARGETS,
    SUMMARY,
    TARGET_PROGRESS,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.session import MAX_BYTES_PER_TRIGGER
from ridelake.sources.table import Table
from ridelake.streaming.gold import refresh_executive_view, refresh_gold
from ridelake.streaming.quality import refresh_quality_report, report_table_name
from ridelake.streaming.silver import refresh_mirror
from ridelake.streaming.trip_totals import (
    refresh_distinct_totals,
    refresh_target_progress,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    sorted_rows,
    settings,
    stopping,
)
from tests.tiny import FEBRUARY, JANUARY, TINY_TABLES

MARCH = date(2024, 3, 1)
LATE_TRIP = ("t8", JANUARY, "A", "new", 4, 44, 1, 1)


def append_to_mirror(warehouse, name, rows):
    warehouse.mirror(name).append(make_df(warehouse.spark, name, rows))


def assert_gold_is_current(warehouse):
    for mart in STANDARD_MARTS:
        gold_dfs = [warehouse.read(GOLD, name) for name in mart.gold_inputs]
        actual_df = mart.table(warehouse).read()
        assert_same_rows(
            actual_df,
            mart.compute(
                *gold_dfs, *(warehouse.mirror(name).read() for name in mart.inputs)
            ),
        )
        assert actual_df.schema == mart.tagged_schema


def refresh_and_get_rewritten_months(warehouse) -> dict[str, set[str]]:
    """Refresh the gold layer and return the month partitions whose files changed, keyed by mart name."""
    files_before = {
        mart.name: list_data_files(mart.table(warehouse)) for mart in STANDARD_MARTS
    }
    refresh_gold(warehouse)
    changed_files = {
        mart.name: files_before[mart.name] ^ list_data_files(mart.table(warehouse))
        for mart in STANDARD_MARTS
    }
    return {
        name: {Path(file).parent.name[-7:] for file in files}
        for name, files in changed_files.items()
        if files
    }


@pytest.fixture
def refreshed(warehouse):
    for name, rows in TINY_TABLES.items():
        append_to_mirror(warehouse, name, rows)
    refresh_gold(warehouse)
    return warehouse


def test_only_partitions_with_new_input_are_rewritten(refreshed):
    assert refresh_and_get_rewritten_months(refreshed) == {}

    append_to_mirror(refreshed, TRIPS, [LATE_TRIP])
    assert refresh_and_get_rewritten_months(refreshed) == {
        mart.name: {"2024-01"} for mart in STANDARD_MARTS
    }

    append_to_mirror(refreshed, BUCKETS, [("2024-02-29", "B", "2-Trips", "5")])
    append_to_mirror(refreshed, RATING_TARGETS, [("A", "9"), ("B", "7")])
    assert refresh_and_get_rewritten_months(refreshed) == {
        CITY_MART.name: {"2024-02"},
        PASSENGER_MART.name: {"2024-01", "2024-02"},
    }
    assert_gold_is_current(refreshed)


def test_late_arriving_dimensions_backfill_unmatched_trips(refreshed):
    append_to_mirror(refreshed, CITIES, [("Z", "Zeta"), ("A", "Alpha")])
    refresh_gold(refreshed)
    assert_gold_is_current(refreshed)

    append_to_mirror(refreshed, CALENDAR, [(MARCH, MARCH, "March", "Weekday")])
    assert refresh_and_get_rewritten_months(refreshed) == {
        EXECUTIVE_MART.name: {"2024-03"},
        CITY_MART.name: {"2024-03"},
    }
    assert_gold_is_current(refreshed)
    assert (
        EXECUTIVE_MART.table(refreshed)
        .read()
        .where("city_id = 'Z' OR month = '2024-03'")
        .count()
        == 2
    )


def test_trips_are_counted_once_across_calendar_appends_and_crashes(refreshed):
    for method_name, table_name in (
        ("append", "subtotals"),
        ("overwrite_months", EXECUTIVE_MART.name),
    ):
        append_to_mirror(
            refreshed,
            CALENDAR,
            [
                (MARCH, MARCH, "March", "Weekday"),
                (JANUARY, FEBRUARY, "February", "Weekend"),
            ],
        )
        with stopping(
            Table,
            method_name,
            lambda table, *_, name=table_name: table.location.path.endswith(name),
        ):
            refresh_executive_view(refreshed)
    append_to_mirror(refreshed, CALENDAR, [(MARCH, MARCH, "March", "Weekday")])
    append_to_mirror(
        refreshed, TRIPS, [LATE_TRIP, ("t9", MARCH, "B", "new", 1, 2, 3, 4)]
    )
    refresh_gold(refreshed)
    assert_gold_is_current(refreshed)


def test_backlog_is_fully_processed_in_bounded_micro_batches(spark, warehouse):
    for name, rows in TINY_TABLES.items():
        warehouse.mirror(name).append(make_df(spark, name, rows).coalesce(1))
    with settings(spark, {MAX_BYTES_PER_TRIGGER: "1"}):
        refresh_executive_view(warehouse)
    mart = EXECUTIVE_MART.table(warehouse)
    assert (
        len(
            list(
                Path(mart.location.path).glob(
                    "_state-*/subtotals/append_batch=[012]/calendar_month=*"
                )
            )
        )
        >= 3
    )
    assert_same_rows(
        mart.read(),
        EXECUTIVE_MART.compute(
            *(warehouse.mirror(name).read() for name in EXECUTIVE_MART.inputs)
        ),
    )


def test_crashes_within_and_between_marts_do_not_double_count(refreshed):
    for mart in (EXECUTIVE_MART, CITY_MART):
        append_to_mirror(refreshed, TRIPS, [LATE_TRIP])
        with stopping(
            Table,
            "overwrite_months",
            lambda table, *_, name=mart.name: table.location.path.endswith(name),
        ):
            refresh_gold(refreshed)
    append_to_mirror(refreshed, SUMMARY, [("2024-01-01", "A", "5", "5", "10")])
    refresh_gold(refreshed)
    assert_gold_is_current(refreshed)


def test_source_overwrite_drops_stale_partitions_only_after_rebuild_completes(
    spark, refreshed
):
    refreshed.table(BRONZE, TRIPS).overwrite(make_df(spark, TRIPS, [LATE_TRIP]))
    refresh_mirror(refreshed, TRIPS)
    rows_before = [sorted_rows(mart.table(refreshed).read()) for mart in STANDARD_MARTS]
    with stopping(Table, "overwrite_months"):
        refresh_gold(refreshed)
    assert [
        sorted_rows(mart.table(refreshed).read()) for mart in STANDARD_MARTS
    ] == rows_before
    refresh_gold(refreshed)
    assert_gold_is_current(refreshed)
    assert_same_rows(
        EXECUTIVE_MART.table(refreshed).read().select("month", "total_trips"),
        [("2024-01", 1)],
    )


def test_mirror_replicates_appends_and_overwrites(spark, warehouse):
    bronze = warehouse.table(BRONZE, TRIPS)
    silver = warehouse.mirror(TRIPS)
    bronze.create()
    files = set()
    for batch in ([], TINY_TABLES[TRIPS], [LATE_TRIP, LATE_TRIP]):
        bronze.append(make_df(spark, TRIPS, batch))
        refresh_mirror(warehouse, TRIPS)
        assert_same_rows(silver.read(), bronze.read())
        assert files <= (files := list_data_files(silver))
    refresh_mirror(warehouse, TRIPS)
    assert list_data_files(silver) == files

    make_df(spark, TRIPS, [LATE_TRIP]).write.parquet(
        bronze.location.path, mode="overwrite"
    )
    refresh_mirror(warehouse, TRIPS)
    assert_same_rows(silver.read(), [LATE_TRIP])


def test_deduplication_state_persists_across_restarts(spark, warehouse):
    trips = warehouse.table(BRONZE, TRIPS)
    totals = warehouse.table(GOLD, DAILY_TOTALS)
    null_row = (None,) * 8
    other_fare_row = (*LATE_TRIP[:5], -4, 1, 1)
    trips.append(make_df(spark, TRIPS, [LATE_TRIP, LATE_TRIP, null_row]))
    refresh_distinct_totals(warehouse)
    trips.append(make_df(spark, TRIPS, [LATE_TRIP, null_row, other_fare_row]))
    with stopping(Table, "overwrite_months"):
        refresh_distinct_totals(warehouse)
    trips.append(make_df(spark, TRIPS, [other_fare_row, ("t9", FEBRUARY, "B")]))
    refresh_distinct_totals(warehouse)
    assert_same_rows(
        totals.read(),
        [("A", JANUARY, 2, 40, 8), (None, None, 1, 0, 0), ("B", FEBRUARY, 1, 0, 0)],
    )


def test_streaming_quality_report_matches_batch_report(spark, warehouse):
    trips = warehouse.table(BRONZE, TRIPS)
    results = warehouse.table(AUDIT, report_table_name(TRIPS))
    checks = [
        Check(check_type, TRIPS, column)
        for check_type in (NULL, UNIQUE)
        for column in ("trip_id", "date", "passenger_type")
    ]
    checks.append(Check(COUNT, TRIPS, threshold=8))
    for batch in ([], TINY_TABLES[TRIPS], [TINY_TABLES[TRIPS][0], (None,)]):
        trips.append(make_df(spark, TRIPS, batch))
        refresh_quality_report(warehouse, checks)
        assert_same_rows(results.read(), check_table(trips.read(), checks))


def test_late_trip_or_target_updates_target_reached_date(spark, warehouse):
    trips = warehouse.table(BRONZE, TRIPS)
    targets = warehouse.table(BRONZE, TRIP_TARGETS)
    progress = warehouse.table(GOLD, TARGET_PROGRESS)

    def append_and_refresh(days: list[int], new_targets: list[tuple]):
        trips.append(
            make_df(spark, TRIPS, [("t", date(2024, 1, day), "A") for day in days])
        )
        targets.append(make_df(spark, TRIP_TARGETS, new_targets))
        refresh_target_progress(warehouse)
        return progress.read().drop("city_id", "month")

    assert_same_rows(
        append_and_refresh([10, 20], [(JANUARY, "A", 2)]),
        [(2, 2, 1.0, date(2024, 1, 20))],
    )
    assert_same_rows(append_and_refresh([5], []), [(3, 2, 1.5, date(2024, 1, 10))])
    assert_same_rows(append_and_refresh([], [(JANUARY, "A", 6)]), [(3, 6, 0.5, None)])
