"""Sketches and models, against exact figures, planted structure and held-out data."""

import math
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake.analytics.queries import explain_target_misses
from ridelake.analytics.sketches import (
    FARE_QUANTILES,
    estimate_distinct_trips,
    estimate_fare_quantiles,
)
from ridelake.analytics.target_misses import CAUSES
from ridelake.models import queries as models
from ridelake.models import segments
from ridelake.models.forecast import backtest_trip_forecast, forecast_quarter
from ridelake.models.low_ratings import score_holdout_trips
from ridelake.models.queries import HOLDOUT_START
from ridelake.models.segments import FEATURES, segment_cities
from ridelake.schemas import (
    BUCKETS,
    CALENDAR,
    PASSENGER_TARGETS,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.sources.snapshot import read_table
from tests.support import assert_same_rows, make_df, write_snapshot

MONDAY = date(2024, 1, 1)
SATURDAY = date(2024, 1, 6)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), TRIPS)


@pytest.fixture(params=["sample", "messy"])
def trips(request, spark, sample, messy_snapshot):
    return (
        sample
        if request.param == "sample"
        else read_table(spark, messy_snapshot, TRIPS)
    )


def test_quantiles_are_fares_close_to_their_rank(trips):
    fares = trips.select("city_id", "fare_amount").dropna().toPandas()
    rows = estimate_fare_quantiles(trips).collect()
    assert len(rows) == fares.city_id.nunique() + 1
    for row in rows:
        group = np.sort(
            (
                fares if row.city_id is None else fares[fares.city_id == row.city_id]
            ).fare_amount
        )
        assert row.trips == len(group)
        for name, quantile in FARE_QUANTILES.items():
            positions = np.flatnonzero(group == row[name]) + 1
            assert (
                np.abs(positions - quantile * len(group)).min()
                <= 0.002 * len(group) + 1
            )


def test_distinct_counts_are_close_and_unmoved_by_repeats(trips):
    rows = (
        trips.dropna(subset="date")
        .select("trip_id", "city_id", F.col("date").cast("string"))
        .toPandas()
    )
    estimates = estimate_distinct_trips(trips)
    found = {row.period: row for row in estimates.collect()}
    assert set(found) == {*rows.date.str[:7], *rows.date.str[:4], "all"}
    for period, row in found.items():
        group = rows if period == "all" else rows[rows.date.str.startswith(period)]
        assert row.row_count == len(group)
        assert row.approx_trip_ids == pytest.approx(group.trip_id.nunique(), rel=0.05)
        assert row.approx_cities == group.city_id.nunique()
    assert_same_rows(
        estimate_distinct_trips(trips.union(trips).repartition(7)).drop("row_count"),
        estimates.drop("row_count"),
    )


def test_low_ratings_are_predicted_far_better_than_by_their_share(sample):
    scored = score_holdout_trips(sample, HOLDOUT_START).toPandas()
    rated = sample.where("passenger_rating BETWEEN 1 AND 10")
    share = (
        rated.where(F.col("date") < HOLDOUT_START)
        .selectExpr("avg(int(passenger_rating <= 6))")
        .first()[0]
    )

    def log_loss(chance) -> float:
        return -np.log(np.where(scored.is_low, chance, 1 - chance)).mean()

    assert len(scored) == rated.where(F.col("date") >= HOLDOUT_START).count()
    assert log_loss(scored.probability) < 0.85 * log_loss(share)


@pytest.mark.parametrize(
    "ratings",
    [[], [9, 9], [2], [2, 9]],
    ids=["none", "only high", "only low", "separable"],
)
def test_probabilities_are_proper_whatever_there_was_to_learn_from(spark, ratings):
    earlier = [("t", MONDAY, "A", "new", 1, 1, rating, rating) for rating in ratings]
    later = [
        (None, HOLDOUT_START, city, None, None, None, rating)
        for city in ("unseen", None)
        for rating in (1, 10)
    ]
    scored = score_holdout_trips(
        make_df(spark, TRIPS, earlier + later), HOLDOUT_START
    ).collect()
    [probability] = {row.probability for row in scored}
    assert len(scored) == 4 and 0 < probability < 1


def test_segments_are_stable_and_no_worse_than_a_plain_split(trips):
    cities = (
        segment_cities(trips)
        .toPandas()
        .sort_values(["avg_distance_km", "city_id"], ignore_index=True)
    )
    points = cities[list(FEATURES)] / cities[list(FEATURES)].std(ddof=0)
    plain = np.concatenate(
        [np.full(len(run), i) for i, run in enumerate(np.array_split(cities.index, 3))]
    )

    def spread(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    means = points.groupby(cities.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((points - mean) ** 2).sum(axis=1)
            for segment, mean in means.iterrows()
        }
    )
    assert (distances.idxmin(axis=1) == cities.segment).all()
    assert spread(cities.segment) <= spread(plain) + 1e-9


def test_planted_segments_are_found(spark):
    habits = {
        "work": (MONDAY, "rep", 5),
        "fair": (MONDAY, "new", 6),
        "beach": (SATURDAY, "new", 40),
    }
    cities = [
        (kind, i)
        for kind, count in (("work", 4), ("fair", 3), ("beach", 2))
        for i in range(count)
    ]
    rows = [
        ("t", habits[kind][0], f"{kind}{i}", habits[kind][1], habits[kind][2] + i)
        for kind, i in cities
    ] * 30
    found = {
        (row.city_id[:-1], row.segment)
        for row in segment_cities(make_df(spark, TRIPS, rows)).collect()
    }
    assert len(found) == len({segment for _, segment in found}) == 3


def test_segments_that_do_not_settle_are_an_error(sample):
    with patch.multiple(segments, _MOST_PASSES=2, _SETTLED=-1), pytest.raises(
        RuntimeError, match="haven't settled"
    ):
        segment_cities(sample)


@pytest.mark.parametrize("cities", ["", "A", "ABCD"])
def test_segments_of_no_or_identical_cities(spark, cities):
    rows = [("t", MONDAY, city, "new", 3) for city in cities] * 30
    found = [
        row.segment for row in segment_cities(make_df(spark, TRIPS, rows)).collect()
    ]
    assert len(found) == len(cities) and set(found) <= {1, 2, 3}


def test_forecasts_beat_the_plain_mean_and_ignore_the_future(sample):
    forecast = backtest_trip_forecast(sample, HOLDOUT_START)
    rows = forecast.toPandas()
    errors = {
        name: (rows[name] - rows.actual_trips).abs().sum()
        for name in ("forecast_trips", "baseline_trips")
    }
    assert errors["forecast_trips"] < 0.75 * errors["baseline_trips"]
    blind = backtest_trip_forecast(
        sample.where(F.col("date") < HOLDOUT_START), HOLDOUT_START
    )
    assert_same_rows(blind.drop("actual_trips"), forecast.drop("actual_trips"))


def test_a_strong_season_is_followed_and_a_month_of_lost_data_is_not(spark):
    months = [
        date(2023 + (6 + step) // 12, (6 + step) % 12 + 1, 1) for step in range(15)
    ]
    odd = {date(2023, 8, 1): 300, date(2023, 11, 1): 40_000}
    monthly = [("A", month, odd.get(month, 10_000)) for month in months]
    rows = spark.createDataFrame(
        monthly, "city_id string, start_of_month date, trips long"
    )
    forecast = [
        row.forecast for row in forecast_quarter(rows, "trips", HOLDOUT_START).collect()
    ]
    assert forecast == pytest.approx([10_000, 40_000, 10_000], rel=0.01)


def test_forecasts_from_scraps_of_history_are_finite(spark):
    days = {
        "too old": date(2023, 9, 30),
        "once": date(2023, 10, 1),
        "new": date(2024, 9, 30),
        "later": HOLDOUT_START,
    }
    rows = [("t", day, city) for city, day in days.items()] + [
        ("t", HOLDOUT_START, "new"),
        ("t", MONDAY),
        ("t",),
    ]
    forecast = backtest_trip_forecast(make_df(spark, TRIPS, rows), HOLDOUT_START)
    assert_same_rows(
        forecast.drop("forecast_trips"),
        [
            (city, f"2024-{m}", 1 / 12, int((city, m) == ("new", 10)))
            for city in ("once", "new")
            for m in (10, 11, 12)
        ],
    )
    assert all(
        math.isfinite(row.forecast_trips) and row.forecast_trips >= 0
        for row in forecast.collect()
    )


def test_cities_that_beat_their_targets_are_stretched(spark, tmp_path):
    months = [date(2024, month, 1) for month in range(1, 13)]
    past_targets = {"ahead": 50, "behind": 200}
    tables = {
        TRIPS: [("t", month, city) for month in months for city in past_targets] * 100
        + [
            ("t", date(2099, 12, 31), "ahead"),
            ("t", date(2025, 1, 2), "ahead"),
            ("t", None, None),
        ],
        TRIP_TARGETS: [
            (month, city, target)
            for month in months
            for city, target in past_targets.items()
        ],
        SUMMARY: [(str(month), "ahead", "40") for month in months],
    }
    proposed = models.recommend_monthly_targets(spark, write_snapshot(tmp_path, tables))
    assert_same_rows(
        proposed.select(
            "month",
            "city_id",
            "past_attainment_trips",
            "recommended_trips",
            "recommended_new_passengers",
        ),
        [
            (f"2025-0{m}", *city)
            for m in (1, 2, 3)
            for city in [("ahead", 2.0, 105, 41), ("behind", 0.5, 100, None)]
        ],
    )


def test_a_small_new_city_is_flagged_and_a_month_of_collapse_counts(spark, tmp_path):
    trips = [("t", date(2024, month, 15), "large") for month in range(1, 12)] * 100
    trips += [("t", date(2024, 12, 31), city) for city in ("large", "small")]
    proposed = models.recommend_monthly_targets(
        spark, write_snapshot(tmp_path, {TRIPS: trips})
    )
    expected = [
        (f"2025-0{month}", city, city == "small")
        for month in (1, 2, 3)
        for city in ("large", "small")
    ]
    assert_same_rows(
        proposed.select("month", "city_id", "thin_history_trips"), expected
    )


def test_planted_fare_rating_and_calendar_effects_are_measured(spark, tmp_path):
    months = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    # April has a tenth fewer days. Twice the fare, or half the rating, halves what is left.
    usual = (500, 50, 8)
    april = {
        "day_mix": (450, 50, 8),
        "higher_fares": (225, 100, 8),
        "lower_ratings": (225, 50, 4),
    }
    tables = {
        TRIPS: [],
        TRIP_TARGETS: [(months[-1], city, 500) for city in april],
        CALENDAR: [],
    }
    for month, days in zip(months, (20, 20, 20, 18)):
        tables[CALENDAR] += [
            (month + timedelta(day), month, "", "Weekday") for day in range(days)
        ]
    for city, changed in april.items():
        for month, (trips, fare, rating) in zip(months, [usual, usual, usual, changed]):
            tables[TRIPS] += [("t", month, city, "new", 5, fare, rating)] * trips

    misses = explain_target_misses(spark, write_snapshot(tmp_path, tables)).collect()

    assert sorted((row.city_id, row.main_cause) for row in misses) == [
        (cause, cause) for cause in april
    ]
    for row in misses:
        assert (row.fare_response, row.rating_response) == pytest.approx(
            (-1, 1), abs=0.05
        )
        planted = [
            50,
            225 * (row.city_id == "higher_fares"),
            225 * (row.city_id == "lower_ratings"),
        ]
        assert [row[cause] for cause in april] == pytest.approx(planted, abs=8)


def test_planted_causes_of_misses_are_named(spark, tmp_path):
    months = [date(2024, month, 1) for month in (1, 2, 3, 4)]
    usual = (20, 40, "4-Trips", 60)
    april = {
        "fewer_new_passengers": (5, 40, "4-Trips", 60),
        "fewer_repeat_passengers": (20, 20, "4-Trips", 60),
        "less_repeat_riding": (20, 20, "2-Trips", 60),
        "ambitious_target": (20, 40, "4-Trips", 90),
    }
    tables = {
        TRIPS: [],
        BUCKETS: [],
        TRIP_TARGETS: [(months[0], "unexplained", 9)],
        PASSENGER_TARGETS: [],
    }
    tables[CALENDAR] = [
        (month + timedelta(day), month, "", "Weekday")
        for month in months
        for day in range(20)
    ]
    for city, changed in april.items():
        for month, (new, repeated, bucket, target) in zip(
            months, [usual, usual, usual, changed]
        ):
            tables[TRIPS] += [
                ("t", month, city, kind, 5, 50, 8)
                for kind in ["new"] * new + ["rep"] * repeated
            ]
            tables[BUCKETS].append((str(month), city, bucket, "10"))
            tables[TRIP_TARGETS].append((month, city, target))
    misses = explain_target_misses(spark, write_snapshot(tmp_path, tables)).collect()
    assert sorted(row.city_id for row in misses) == sorted([*april, "unexplained"])
    for row in misses:
        assert (row.main_cause, row[row.main_cause]) == (
            row.city_id,
            pytest.approx(row.shortfall),
        )


def test_the_parts_of_a_miss_add_up_on_messy_rows(spark, messy_snapshot):
    misses = explain_target_misses(spark, messy_snapshot).collect()
    assert {row.target_kind for row in misses} == {"trips", "new_passengers"}
    for row in misses:
        assert sum(row[cause] for cause in CAUSES) == pytest.approx(
            row.target - row.actual
        )
        assert row[row.main_cause] == max(row[cause] for cause in CAUSES) > 0
