"""When trips happen: by day type, by month, and on unusual days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero, sum_if
from ridelake.functions.months import month_index, month_key, month_start
from ridelake.functions.trips import WEEKDAY, WEEKEND
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.operators.bags import count_row_occurrences, drop_null_rows
from ridelake.operators.joins import skew_aware_join

BASELINE_WEEKS = 4
ANOMALY_Z_THRESHOLD = 4


def get_day_types(calendar: DataFrame) -> DataFrame:
    """Each date once, with whether some calendar row calls it a weekday or a weekend day."""
    return (
        calendar.where(F.col("day_type").isin(WEEKDAY, WEEKEND))
        .groupBy("date")
        .agg(
            F.bool_or(F.col("day_type") == WEEKDAY).alias("is_weekday"),
            F.bool_or(F.col("day_type") == WEEKEND).alias("is_weekend"),
        )
    )


def count_days_per_month(calendar: DataFrame) -> DataFrame:
    """Each ``start_of_month`` with its number of ``weekday_days`` and ``weekend_days``."""
    counts = [
        F.count_if(f"is_{kind}").cast("int").alias(f"{kind}_days")
        for kind in ("weekday", "weekend")
    ]
    return (
        get_day_types(calendar)
        .groupBy(month_start("date").alias("start_of_month"))
        .agg(*counts)
    )


def compute_weekday_weekend_demand(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Weekday and weekend trips and revenue per city and month. ``weekend_lift`` compares trips per day."""
    monthly = aggregate_by_city_month(
        skew_aware_join(trips, get_day_types(calendar), "date"),
        weekday_trips=F.count_if("is_weekday"),
        weekend_trips=F.count_if("is_weekend"),
        weekday_revenue=sum_if(F.col("is_weekday"), or_zero("fare_amount")),
        weekend_revenue=sum_if(F.col("is_weekend"), or_zero("fare_amount")),
    )
    lift = F.try_divide(
        F.try_divide("weekend_trips", "weekend_days"),
        F.try_divide("weekday_trips", "weekday_days"),
    )
    return skew_aware_join(
        monthly, count_days_per_month(calendar), "start_of_month"
    ).select(
        "city_id",
        month_key("start_of_month").alias("month"),
        *(
            f"{kind}_{measure}"
            for measure in ("trips", "revenue", "days")
            for kind in ("weekday", "weekend")
        ),
        lift.alias("weekend_lift"),
    )


def find_peak_and_low_months(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each city's busiest and quietest month between its first and its last; a pause counts as 0 trips."""
    month = F.col("start_of_month")
    count = F.col("trips")
    following = F.add_months(month, 1)
    pause = F.when(
        F.lead(month).over(Window.partitionBy("city_id").orderBy(month)) > following,
        following,
    )
    spans = (
        aggregate_by_city_month(
            _filter_to_calendar_dates(trips, calendar), trips=F.count("*")
        )
        .withColumn("pause", pause)
        .groupBy("city_id")
        .agg(
            (month_index(F.max(month)) - month_index(F.min(month)) + 1).alias("months"),
            F.min(F.struct(-count, month, count)).alias("peak"),
            F.min(F.struct(count, month)).alias("low"),
            F.min("pause").alias("first_pause"),
            F.sum(count).alias("all_trips"),
        )
    )
    return spans.select(
        "city_id",
        "months",
        month_key("peak.start_of_month").alias("peak_month"),
        F.col("peak.trips").alias("peak_trips"),
        month_key(F.coalesce("first_pause", "low.start_of_month")).alias("low_month"),
        F.when(F.isnull("first_pause"), F.col("low.trips"))
        .otherwise(0)
        .alias("low_trips"),
        (F.col("peak.trips") / (F.col("all_trips") / F.col("months"))).alias(
            "peak_to_mean"
        ),
    )


def detect_daily_anomalies(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """The days on which a city's trips are far from its mean on that weekday in the four weeks before.

    A day is tested if it and those four days had trips in some city. A city without trips on any of
    the five scores 0, so no grid of cities and days is needed: each count is passed on to the days
    that it is a baseline for.
    """
    daily = count_row_occurrences(
        _filter_to_calendar_dates(trips, calendar).select("city_id", "date"), "trips"
    )
    # Grouping the sum, not just the dates, lets this share its scan and shuffle with the cities' counts.
    observed = (
        daily.groupBy("date")
        .agg(F.sum("trips").alias("trips"))
        .where(F.col("trips") > 0)
    )
    tested = count_row_occurrences(
        _shift_to_following_weeks(observed).select("date")
    ).where(F.col("copies") == BASELINE_WEEKS + 1)

    is_own_day = F.col("weeks_later") == 0
    counts = (
        _shift_to_following_weeks(daily)
        .groupBy("city_id", "date")
        .agg(
            sum_if(is_own_day, F.col("trips")).alias("trips"),
            (sum_if(~is_own_day, F.col("trips")) / BASELINE_WEEKS).alias("baseline"),
        )
    )
    scored = counts.withColumn(
        "score", _poisson_z_score(F.col("trips"), F.col("baseline"))
    )
    anomalies = scored.where(F.abs("score") >= ANOMALY_Z_THRESHOLD)
    return skew_aware_join(anomalies, tested, "date", "left_semi").select(
        scored.columns
    )


def _poisson_z_score(count: Column, expected: Column) -> Column:
    """Standard deviations from the expected count, were counts Poisson; the 1 allows for an expected 0."""
    return (count - expected) / F.sqrt(expected + 1)


def _shift_to_following_weeks(daily: DataFrame) -> DataFrame:
    weeks = daily.withColumn(
        "weeks_later", F.explode(F.lit(list(range(BASELINE_WEEKS + 1))))
    )
    return weeks.withColumn("date", F.date_add("date", 7 * F.col("weeks_later")))


def _filter_to_calendar_dates(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    return drop_null_rows(trips, "city_id", "date").join(calendar, "date", "left_semi")
