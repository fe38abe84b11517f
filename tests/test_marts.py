"""Tests for the gold marts against hand-calculated expected values."""

import pytest

from ridelake.marts.city import city_view
from ridelake.marts.gold import (
    CITY_MART,
    EXECUTIVE_MART,
    PASSENGER_MART,
    CORRECTED_PASSENGER_MART,
    build_mart,
)
from ridelake.schemas import BUCKETS, CITIES, TRIP_TARGETS, TRIPS
from ridelake.sources.snapshot import create_sandbox
from tests.support import assert_same_rows, make_df, write_snapshot
from tests.tiny import FEBRUARY, JANUARY, TINY_TABLES

ALPHA = ("A", "Alpha", "2024-01", "January", JANUARY)
BETA = ("B", "Beta", "2024-02", "February", FEBRUARY)


def compute(spark, mart, **overrides):
    tables = TINY_TABLES | overrides
    return mart.compute(*(make_df(spark, name, tables[name]) for name in mart.inputs))


def test_executive_view(spark):
    assert_same_rows(
        compute(spark, EXECUTIVE_MART),
        [
            (
                *ALPHA,
                3,
                290,
                35,
                7.0,
                7.0,
                10,
                20,
                100,
                150,
                1,
                1,
                290,
                0,
                3,
                0,
                "Weekday",
                2,
                1,
                3,
                5,
                4,
                10.0,
                7.5,
            ),
            (
                *ALPHA,
                1,
                50,
                0,
                9.0,
                None,
                0,
                0,
                50,
                0,
                1,
                0,
                0,
                50,
                0,
                1,
                "Weekend",
                2,
                1,
                3,
                5,
                4,
                None,
                None,
            ),
            (
                *BETA,
                1,
                10,
                3,
                7.0,
                7.0,
                0,
                3,
                0,
                10,
                0,
                1,
                10,
                0,
                1,
                0,
                "Weekday",
                0,
                0,
                0,
                2,
                None,
                None,
                10 / 3,
            ),
        ],
    )


def test_city_view_shares_are_monthly_and_repeat_per_day_type(spark):
    mart_df = city_view(
        compute(spark, EXECUTIVE_MART), make_df(spark, BUCKETS, TINY_TABLES[BUCKETS])
    )
    buckets = [("2-Trips", "3", 0.75), ("3-Trips", "1", 0.25)]
    assert_same_rows(
        mart_df.select(
            "city_id",
            "day_type",
            "trips_bucket",
            "repeat_passenger_count",
            "bucket_share",
        ),
        [
            ("A", day_type, *bucket)
            for day_type in ("Weekday", "Weekend")
            for bucket in buckets
        ]
        + [("B", "Weekday", None, None, None)],
    )


@pytest.mark.parametrize(
    "mart, alpha, beta_ratings",
    [
        (PASSENGER_MART, (9, 6, 3, 1 / 3, 8.0, 9.0, "8.5", "4", 2, 1.5), (None, None)),
        (
            CORRECTED_PASSENGER_MART,
            (3, 2, 1, 1 / 3, 23 / 3, 7.0, "8.5", "4", -2, 0.5),
            (7.0, 7.0),
        ),
    ],
    ids=["established", "corrected"],
)
def test_passenger_view(spark, mart, alpha, beta_ratings):
    assert_same_rows(
        compute(spark, mart),
        [
            ("A", "Alpha", "2024-01-01", "January", JANUARY, *alpha),
            (
                "B",
                "Beta",
                "2024-02-01",
                "February",
                FEBRUARY,
                0,
                0,
                0,
                None,
                *beta_ratings,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_duplicate_trip_target_inflates_both_targets_and_adds_passenger_rows(spark):
    overrides = {TRIP_TARGETS: [*TINY_TABLES[TRIP_TARGETS], (JANUARY, "A", 5)]}
    executive_df = compute(spark, EXECUTIVE_MART, **overrides).where("city_id = 'A'")
    assert_same_rows(
        executive_df.select("total_target_trips", "target_new_passengers"),
        [(10, 8)] * 2,
    )
    assert (
        compute(spark, PASSENGER_MART, **overrides).where("city_id = 'A'").count() == 2
    )


def test_duplicate_city_inflates_sums_but_not_averages(spark):
    mart_df = compute(spark, EXECUTIVE_MART, **{CITIES: [("B", "Beta")] * 3})
    assert_same_rows(
        mart_df.select("total_trips", "total_revenue", "avg_passenger_rating"),
        [(3, 30, 7.0)],
    )


def test_conditional_sum_is_null_only_if_all_trips_match_and_all_values_are_null(spark):
    mart_df = compute(spark, EXECUTIVE_MART, **{TRIPS: [("t", JANUARY, "A", "new")]})
    columns = [
        "total_revenue",
        "revenue_new",
        "revenue_repeated",
        "revenue_weekday",
        "revenue_weekend",
    ]
    assert_same_rows(mart_df.select(columns), [(None, None, 0, None, 0)])


def test_empty_marts_are_written_with_declared_schema_and_tags(spark, tmp_path):
    warehouse = create_sandbox(spark, write_snapshot(tmp_path, {}), silver=TINY_TABLES)
    for mart in (EXECUTIVE_MART, CITY_MART, PASSENGER_MART):
        stored_df = build_mart(warehouse, mart).read()
        assert stored_df.schema == mart.tagged_schema
        assert stored_df.isEmpty()
