from datetime import datetime

from ridelake.curation.city_history import merge_city_loads
from ridelake.curation.cleansing import split_trips
from ridelake.curation.repair import remove_repeated_loads
from ridelake.curation.summaries import merge_summaries
from ridelake.schemas import (
    BRONZE,
    CALENDAR,
    CITIES,
    CURRENT_SUMMARIES,
    NAME_HISTORY,
    NAME_SIGHTINGS,
    SILVER,
    SUMMARY,
    TRIPS,
)
from ridelake.sources.snapshot import read_tables
from ridelake.sources.table import Table
from tests.support import assert_same_rows, list_data_files, make_df, stopping
from tests.tiny import FEBRUARY, JANUARY

FIRST, SECOND, THIRD = (datetime(2024, month, 15) for month in (3, 4, 5))


def test_every_trip_is_valid_or_quarantined_unmodified(spark, messy_snapshot):
    trips_df, calendar_df, cities_df = read_tables(
        spark, messy_snapshot, TRIPS, CALENDAR, CITIES
    )
    valid_df, quarantined_df = split_trips(trips_df, calendar_df, cities_df)
    counts_by_reason = dict(quarantined_df.groupBy("reason").count().collect())
    assert valid_df.count() + sum(counts_by_reason.values()) == trips_df.count()
    assert set(counts_by_reason) == {
        "NO_TRIP_ID",
        "UNKNOWN_DATE",
        "UNKNOWN_CITY",
        "NEGATIVE_FARE",
        "NEGATIVE_DISTANCE",
        "SUPERSEDED",
    }
    assert quarantined_df.drop("reason").exceptAll(trips_df).isEmpty()


def test_late_arriving_summary_does_not_overwrite_newer_record(spark, warehouse):
    correction_df = make_df(
        spark, SUMMARY, [("2024-01-31", "A", "N/A", "2", "3", "b", 1, SECOND)]
    )
    original_df = make_df(
        spark,
        SUMMARY,
        [("2024-01-01", "A", "9", "9", "18", "a", 7, FIRST), ("2024-02-01", "A", "1")],
    )
    merge_summaries(warehouse, correction_df)
    with stopping(Table, "_write"):
        merge_summaries(warehouse, original_df)
    merge_summaries(warehouse, original_df)
    assert_same_rows(
        warehouse.read(SILVER, CURRENT_SUMMARIES),
        [("A", JANUARY, None, 2, 3, "b", 1, SECOND), ("A", FEBRUARY, 1, *[None] * 5)],
    )


def test_late_load_splits_scd2_version_and_merge_is_idempotent(spark, warehouse):
    initial_batch = [
        ("A", "Ash", "f", 1, FIRST),
        ("A", "Ash", "f", 1, THIRD),
        ("B", None, "f", 2, FIRST),
    ]
    late_batch = [("A", "Elm", "f", 1, SECOND)]
    for batch in (initial_batch, late_batch, late_batch):
        merge_city_loads(warehouse, make_df(spark, CITIES, batch))
    assert_same_rows(
        warehouse.read(SILVER, NAME_HISTORY),
        [
            ("A", 1, "Ash", FIRST, SECOND, False),
            ("A", 2, "Elm", SECOND, THIRD, False),
            ("A", 3, "Ash", THIRD, None, True),
            ("B", 1, None, FIRST, None, True),
        ],
    )
    assert warehouse.read(SILVER, NAME_SIGHTINGS).count() == 4


def test_load_deduplication_recovers_from_crash_and_is_idempotent(spark, warehouse):
    latest_row = ("A", "Ash", "f", 1, SECOND)
    manual_row = ("C", "Cedar", None, None, None)
    table = warehouse.table(BRONZE, CITIES)
    table.append(
        make_df(
            spark,
            CITIES,
            [
                ("B", "Birch", "f", 2, FIRST),
                latest_row,
                latest_row,
                manual_row,
                manual_row,
            ],
        )
    )
    with stopping(Table, "_write"):
        remove_repeated_loads(table)
    remove_repeated_loads(table)
    assert_same_rows(table.read(), [latest_row, manual_row, manual_row])

    files = list_data_files(table)
    generation = table.generation()
    remove_repeated_loads(table)
    assert (list_data_files(table), table.generation()) == (files, generation)
