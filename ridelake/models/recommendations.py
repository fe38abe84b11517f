"""Target recommendations for the next quarter.

A target is the forecast plus an uplift based on the city's target attainment over the last year. The uplift
is zero at an attainment of 90% or less, and grows linearly to a maximum of 5% at 110%.
"""

from datetime import date, timedelta
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.analytics.targets import get_reported_metrics
from ridelake.functions.measures import clamp
from ridelake.functions.months import month_index, month_key
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.models.forecast import forecast_quarter, months_since
from ridelake.sources.scratch import materialize

MAX_TARGET_UPLIFT = 0.05
NO_STRETCH_AT, FULL_STRETCH_AT = 0.9, 1.1
# Flag cities with no past targets and a monthly mean below this threshold. Many of them are mistyped city IDs.
SHORT_HISTORY_THRESHOLD = 10


def recommend_targets(
    trips: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
    first_month: date | None = None,
) -> DataFrame:
    """Recommend three months of trip and new-passenger targets per city, by default after the last complete month.

    Each recommendation includes the forecast, the city's last target and its attainment over the last year.
    Every city with history is included; ``thin_history_*`` flags recommendations based on little data.
    """
    reported_df = get_reported_metrics(summary, trip_targets, passenger_targets)
    demand_df = aggregate_by_city_month(
        trips, trips=F.count("*"), last_day=F.max("date")
    )
    monthly_df = materialize(demand_df.join(reported_df, CITY_MONTH_KEY, "full"))
    first_month = first_month or _find_first_incomplete_month(monthly_df)
    targets_df = _recommend_metric_targets(monthly_df, "trips", first_month).join(
        _recommend_metric_targets(monthly_df, "new_passengers", first_month),
        CITY_MONTH_KEY,
        "full",
    )
    return targets_df.withColumn(
        "start_of_month", month_key("start_of_month")
    ).withColumnRenamed("start_of_month", "month")


def _find_first_incomplete_month(monthly_df: DataFrame) -> date:
    """Return the month of the day after the last trip, using the longest run of consecutive months to skip outliers."""
    last_days = dict(
        monthly_df.where("trips > 0")
        .groupBy(month_index("start_of_month"))
        .agg(F.max("last_day"))
        .collect()
    )
    if not last_days:
        return date.today().replace(day=1)
    run_starts = sorted(
        (month for month in last_days if month - 1 not in last_days), reverse=True
    )
    longest_run = max(
        (list(takewhile(last_days.__contains__, count(start))) for start in run_starts),
        key=len,
    )
    return (last_days[longest_run[-1]] + timedelta(1)).replace(day=1)


def _recommend_metric_targets(
    monthly_df: DataFrame, metric: str, first_month: date
) -> DataFrame:
    actual = F.col(metric)
    target = F.col(f"target_{metric}")
    attainment_df = (
        monthly_df.where(months_since(first_month).between(-12, -1) & (target > 0))
        .groupBy("city_id")
        .agg(
            F.max_by(target, "start_of_month").alias("last_target"),
            F.try_divide(
                F.sum(F.when(actual >= 0, actual)), F.sum(F.when(actual >= 0, target))
            ).alias("attainment"),
        )
    )
    uplift_ratio = (F.coalesce("attainment", F.lit(1.0)) - NO_STRETCH_AT) / (
        FULL_STRETCH_AT - NO_STRETCH_AT
    )
    adjusted_forecast = F.col("forecast") * (
        1 + MAX_TARGET_UPLIFT * clamp(uplift_ratio, 0.0, 1.0)
    )
    return (
        forecast_quarter(monthly_df, metric, first_month)
        .join(attainment_df, "city_id", "left")
        .select(
            *CITY_MONTH_KEY,
            F.col("forecast").alias(f"forecast_{metric}"),
            F.col("last_target").alias(f"last_target_{metric}"),
            F.col("attainment").alias(f"past_attainment_{metric}"),
            F.greatest(F.rint(adjusted_forecast).cast("bigint"), F.lit(1)).alias(
                f"recommended_{metric}"
            ),
            (
                F.isnull("last_target") & (F.col("baseline") < SHORT_HISTORY_THRESHOLD)
            ).alias(f"thin_history_{metric}"),
        )
    )
