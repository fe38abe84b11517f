"""Target attainment reports by city. If a metric was reported more than once, the latest value is used."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero, sum_or_zero
from ridelake.functions.months import month_index, month_key
from ridelake.functions.text import decimal_number
from ridelake.marts.monthly_feeds import (
    CITY_MONTH_KEY,
    parse_passenger_targets,
    parse_summary,
    parse_trip_targets,
)
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.operators.bags import union_all, drop_null_rows
from ridelake.operators.latest import get_latest_values, latest_non_null_value

MIN_STREAK_MONTHS = 3


def get_reported_metrics(
    summary: DataFrame, trip_targets: DataFrame, passenger_targets: DataFrame
) -> DataFrame:
    """Return the latest passenger counts and targets per city and month, flagging whether a target row exists."""
    targets = union_all(
        [parse_trip_targets(trip_targets), parse_passenger_targets(passenger_targets)]
    )
    combined = union_all(
        [targets.withColumn("is_target", F.lit(True)), parse_summary(summary)]
    )
    metric_columns = (
        "new_passengers",
        "repeat_passengers",
        "target_trips",
        "target_new_passengers",
    )
    return (
        drop_null_rows(combined, *CITY_MONTH_KEY)
        .groupBy(CITY_MONTH_KEY)
        .agg(
            *(latest_non_null_value(name).alias(name) for name in metric_columns),
            (F.count("is_target") > 0).alias("has_target_row"),
        )
    )


def target_scorecard(
    trips: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
    rating_targets: DataFrame,
) -> DataFrame:
    """Compute trip, new-passenger and rating attainment for each city and month that has trips or a target."""
    actuals = aggregate_by_city_month(
        trips, trips=F.count("*"), avg_passenger_rating=F.avg("passenger_rating")
    )
    parsed_rating_targets = rating_targets.withColumn(
        "target_rating", decimal_number("target_avg_passenger_rating")
    )
    metrics = (
        actuals.join(
            get_reported_metrics(summary, trip_targets, passenger_targets),
            CITY_MONTH_KEY,
            "full",
        )
        .where(F.isnotnull("trips") | F.col("has_target_row"))
        .withColumn("trips", or_zero("trips"))
        .join(
            get_latest_values(parsed_rating_targets, ["city_id"], "target_rating"),
            "city_id",
            "left",
        )
    )
    attainment_columns = {
        "trip_attainment": ("trips", "target_trips"),
        "new_passenger_attainment": ("new_passengers", "target_new_passengers"),
        "rating_attainment": ("avg_passenger_rating", "target_rating"),
    }
    scorecard = metrics.select(
        "city_id",
        month_key("start_of_month").alias("month"),
        *(
            column
            for name, pair in attainment_columns.items()
            for column in (*pair, F.try_divide(*pair).alias(name))
        ),
    )
    return scorecard.withColumn(
        "targets_met",
        sum(F.when(F.col(name) >= 1, 1).otherwise(0) for name in attainment_columns),
    )


def find_missed_target_streaks(trips: DataFrame, trip_targets: DataFrame) -> DataFrame:
    """Find streaks of at least three consecutive months in which a city missed its trip target."""
    month = F.col("start_of_month")
    missed_months = (
        get_latest_values(
            parse_trip_targets(trip_targets), CITY_MONTH_KEY, "target_trips"
        )
        .join(
            aggregate_by_city_month(trips, trips=F.count("*")), CITY_MONTH_KEY, "left"
        )
        .where(or_zero("trips") < F.col("target_trips"))
    )
    # Gaps and islands: the month index minus the row number is constant within a streak.
    streak_id = month_index(month) - F.row_number().over(
        Window.partitionBy("city_id").orderBy(month)
    )
    return (
        missed_months.withColumn("streak", streak_id)
        .groupBy("city_id", "streak")
        .agg(
            month_key(F.min(month)).alias("first_month"),
            month_key(F.max(month)).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            sum_or_zero("trips").alias("trips"),
            F.sum("target_trips").alias("target_trips"),
        )
        .where(F.col("months") >= MIN_STREAK_MONTHS)
        .withColumn("shortfall", F.col("target_trips") - F.col("trips"))
        .drop("streak")
    )
