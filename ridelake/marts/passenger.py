"""Passenger mart: passenger counts, repeat rate, ratings and target attainment per city and month.

It has two variants, established (legacy) and corrected, which differ only in how they use the calendar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import target_variance, weighted_mean
from ridelake.functions.text import iso_date, whole_number
from ridelake.marts.monthly_feeds import (
    CITY_MONTH_KEY,
    PASSENGER_COUNT_COLUMNS,
    parse_summary,
)
from ridelake.operators.bags import count_row_occurrences, repeat_rows
from ridelake.operators.joins import skew_aware_join
from ridelake.schemas import PASSENGER_SCHEMA


def passenger_view(
    trips: DataFrame,
    calendar: DataFrame,
    cities: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
    rating_targets: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Return one row per city, reported month and combination of that city's target rows.

    The established variant, which existing reports depend on, has two known issues: a month's counts are
    multiplied by its number of calendar rows, and its ratings cover only the first day of the month. With
    ``corrected``, counts are not multiplied by calendar rows and ratings cover all of the month's trips.
    """
    months = calendar.select("start_of_month", "month_name")
    distinct_rating_targets = count_row_occurrences(
        rating_targets.select("city_id", "target_avg_passenger_rating"), "goal_copies"
    )
    trips_for_ratings = (
        trips if corrected else filter_month_start_trips(trips, calendar)
    )
    df = (
        _aggregate_passenger_counts(
            summary, cities, months.distinct() if corrected else months
        )
        .join(
            _aggregate_monthly_ratings(
                trips_for_ratings, _get_rating_dates(calendar, corrected)
            ),
            CITY_MONTH_KEY,
            "left",
        )
        .join(
            _aggregate_monthly_targets(trip_targets, passenger_targets),
            ["city_id", "month_key"],
            "left",
        )
        .join(distinct_rating_targets, "city_id", "left")
    )
    delta, attainment = target_variance(
        F.col("new_passengers"), whole_number("target_new_passengers")
    )
    df = df.withColumns(
        {
            "repeat_passenger_rate": F.try_divide(
                "repeat_passengers", "total_passengers"
            ),
            "new_pax_target_delta": delta,
            "new_pax_target_attainment": attainment,
        }
    )
    fanout = F.coalesce("target_copies", F.lit(1)) * F.coalesce("goal_copies", F.lit(1))
    return repeat_rows(df, fanout).select(PASSENGER_SCHEMA.names)


def filter_month_start_trips(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trips on the first day of a month. The few dates are collected as literals to allow predicate pushdown."""
    month_starts = [
        day
        for (day,) in calendar.select("start_of_month").dropna().distinct().collect()
    ]
    return trips.where(F.col("date").isin(sorted(month_starts)))


def _get_rating_dates(calendar: DataFrame, corrected: bool) -> DataFrame:
    """Map each trip ``date`` to the ``start_of_month`` whose ratings include it. Duplicate rows act as weights."""
    if corrected:
        return calendar.select("date", "start_of_month")
    return calendar.select(
        F.col("start_of_month").alias("date"), "start_of_month"
    ).distinct()


def _aggregate_passenger_counts(
    summary: DataFrame, cities: DataFrame, months: DataFrame
) -> DataFrame:
    """Sum passenger counts per city and raw month string, weighted by the number of matching city and month rows."""
    monthly_counts = (
        parse_summary(summary, F.col("month").alias("month_key"))
        .groupBy("city_id", "month_key", F.col("date").alias("start_of_month"))
        .agg(*(F.sum(name).alias(name) for name in PASSENGER_COUNT_COLUMNS))
    )
    enriched = skew_aware_join(
        monthly_counts, count_row_occurrences(months, "month_copies"), "start_of_month"
    )
    enriched = skew_aware_join(
        enriched,
        count_row_occurrences(cities.select("city_id", "city_name"), "city_copies"),
        "city_id",
    )
    weight = F.col("month_copies") * F.col("city_copies")
    return enriched.withColumns(
        {name: F.col(name) * weight for name in PASSENGER_COUNT_COLUMNS}
    )


def _aggregate_monthly_ratings(trips: DataFrame, rating_dates: DataFrame) -> DataFrame:
    """Compute mean ratings per city and month over the trips on that month's ``rating_dates``."""
    rating_cols = ("passenger_rating", "driver_rating")
    means = [
        weighted_mean(F.col(name), F.col("copies")).alias(f"avg_{name}")
        for name in rating_cols
    ]
    return (
        skew_aware_join(trips, count_row_occurrences(rating_dates), "date")
        .groupBy(CITY_MONTH_KEY)
        .agg(*means)
    )


def _aggregate_monthly_targets(
    trip_targets: DataFrame, passenger_targets: DataFrame
) -> DataFrame:
    """Return the distinct new-passenger targets with their row counts after a left join to the trip targets."""
    targets = count_row_occurrences(
        passenger_targets.select("city_id", "month", "target_new_passengers")
    )
    trip_target_counts = count_row_occurrences(
        trip_targets.select("city_id", F.col("month").alias("date")), "partners"
    )
    return skew_aware_join(
        targets.withColumn("date", iso_date("month")),
        trip_target_counts,
        ["city_id", "date"],
        "left",
    ).select(
        "city_id",
        F.col("month").alias("month_key"),
        "target_new_passengers",
        (F.col("copies") * F.coalesce("partners", F.lit(1))).alias("target_copies"),
    )
