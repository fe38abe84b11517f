"""Top-down forecasting of a monthly metric per city.

Most cities have too little data to estimate their own seasonality, so the network total is forecast first:
its recent level, scaled by the previous year's seasonal pattern. That total is then allocated to cities by
share. Each share follows the city's trend over the last year, damped more strongly for cities with less data.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import or_zero
from ridelake.functions.months import month_index, month_key
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.sources.scratch import materialize

MONTHS_PER_QUARTER = 3

# Month offsets are relative to the first forecast month, so -1 is the last observed month.
_LAST_YEAR = range(-12, 0)
_LAST_QUARTER = range(-MONTHS_PER_QUARTER, 0)
# Typical relative change in a city's share per month, and monthly variation in excess of sampling noise.
_TREND_SPREAD, _MONTHLY_NOISE = 0.012, 0.06
# Pseudocount added to the numerator and denominator of a seasonal ratio to shrink it towards 1 when data is sparse.
_SEASONALITY_PRIOR = 25


def months_since(first_month: date) -> Column:
    """Return the number of months from ``first_month`` to ``start_of_month``."""
    return month_index("start_of_month") - month_index(F.lit(first_month))


def forecast_quarter(
    monthly: DataFrame, metric_col: str, first_month: date
) -> DataFrame:
    """Return a three-month ``forecast`` for each city with a positive value in the year before ``first_month``.

    ``monthly`` has one row per city and month, and is scanned twice. Rows from ``first_month`` onwards are
    ignored. ``baseline`` is the city's monthly mean over that year.
    """
    month_offset = months_since(first_month)
    value = F.col(metric_col)
    history = monthly.where(
        month_offset.between(-12 - MONTHS_PER_QUARTER, -1) & (value > 0)
    )
    network_totals = dict(history.groupBy(month_offset).agg(F.sum(value)).collect())
    weights = [network_totals.get(month, 0) for month in _LAST_YEAR]
    mean_offset = fmean(_LAST_YEAR, weights) if any(weights) else 0.0
    offset_variance = (
        fmean([(month - mean_offset) ** 2 for month in _LAST_YEAR], weights)
        if any(weights)
        else 0.0
    )

    # Least-squares slope of the city's share, relative to that share, with a ridge penalty scaled to its noise.
    ridge_penalty = (
        1 / F.sum(value) + _MONTHLY_NOISE**2 / len(_LAST_YEAR)
    ) / _TREND_SPREAD**2
    trend = (F.sum(value * month_offset) / F.sum(value) - mean_offset) / (
        offset_variance + ridge_penalty
    )
    city_trends = (
        history.where(month_offset >= -12)
        .groupBy("city_id")
        .agg(F.sum(value).alias("total"), trend.alias("trend"))
    )

    annual_fractions = [
        total / (sum(weights) or 1)
        for total in _forecast_network_totals(network_totals)
    ]
    forecast_steps = city_trends.select(
        "*", F.posexplode(F.lit(annual_fractions)).alias("step", "part_of_year")
    )
    trend_factor = F.greatest(
        1 + F.col("trend") * (F.col("step") - mean_offset), F.lit(0.0)
    )
    return forecast_steps.select(
        "city_id",
        F.add_months(F.lit(first_month.replace(day=1)), "step").alias("start_of_month"),
        (F.col("total") / len(_LAST_YEAR)).alias("baseline"),
        (F.col("total") * F.col("part_of_year") * trend_factor).alias("forecast"),
    )


def backtest_trip_forecast(trips: DataFrame, first_month: date) -> DataFrame:
    """Forecast a quarter's trips per city from earlier trips only, alongside the mean baseline and the actuals."""
    monthly = materialize(aggregate_by_city_month(trips, trips=F.count("*")))
    return (
        forecast_quarter(monthly, "trips", first_month)
        .join(monthly, CITY_MONTH_KEY, "left")
        .select(
            "city_id",
            month_key("start_of_month").alias("month"),
            F.col("baseline").alias("baseline_trips"),
            or_zero("trips").alias("actual_trips"),
            F.col("forecast").alias("forecast_trips"),
        )
    )


def _forecast_network_totals(totals: Mapping[int, int]) -> list[float]:
    """Project each month of the last quarter by last year's seasonal ratio, taking the median to resist outliers.

    Falls back to the last quarter's mean where prior-year data is missing.
    """
    recent_months = [month for month in _LAST_QUARTER if month in totals]
    comparable_months = [month for month in recent_months if month - 12 in totals]

    def forecast_month(step: int) -> float:
        if len(comparable_months) < MONTHS_PER_QUARTER or step - 12 not in totals:
            return fmean([totals[month] for month in recent_months] or [0])
        prior_year_total = totals[step - 12] + _SEASONALITY_PRIOR
        return median(
            totals[month] * prior_year_total / (totals[month - 12] + _SEASONALITY_PRIOR)
            for month in comparable_months
        )

    return [forecast_month(step) for step in range(MONTHS_PER_QUARTER)]
