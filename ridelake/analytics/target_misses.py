"""Shortfall attribution for missed targets.

Each month is compared with the city's baseline, the mean of the previous three months. The shortfall (target
minus actual) is decomposed into contributions that sum to it exactly. A negative contribution reduced the shortfall.

``ambitious_target``
    The target minus the baseline: the shortfall had performance stayed unchanged.
``day_mix``
    The effect of the month's weekday and weekend day counts, at the city's baseline trips per day of each type.
``higher_fares``, ``lower_ratings``
    The city's change in fare per km and in rating, scaled by the network-wide demand elasticities. The
    elasticities, reported as ``fare_response`` and ``rating_response``, are fitted to the data, so they
    indicate correlation rather than causation.
``fewer_new_passengers``, ``fewer_repeat_passengers``, ``less_repeat_riding``
    The remainder, split by passenger segment. The repeat-trip buckets are used to separate the last two.
``unexplained``
    Trips without a passenger type, or the entire shortfall if there is no baseline.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.analytics.demand import get_day_types, count_days_per_month
from ridelake.analytics.passengers import parse_bucket_trip_count
from ridelake.analytics.targets import get_reported_metrics
from ridelake.functions.measures import growth_rate, or_zero, sum_or_zero, weighted_mean
from ridelake.functions.months import month_index, month_key
from ridelake.functions.trips import (
    NEW,
    REPEATED,
    passenger_class,
    valid_rating_or_null,
)
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY, parse_buckets
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.scratch import materialize

BASELINE_MONTHS = 3
CAUSES = (
    "ambitious_target",
    "day_mix",
    "higher_fares",
    "lower_ratings",
    "fewer_new_passengers",
    "fewer_repeat_passengers",
    "less_repeat_riding",
    "unexplained",
)

# Standard deviations of monthly log demand (beyond Poisson noise) and of the prior on the elasticities.
_MONTHLY_NOISE, _RESPONSE_SPREAD = 0.06, 1.0
# A month with a residual of this many standard deviations gets half its weight in the next iteration.
_OUTLIER_DEVIATIONS, _ROBUST_PASSES = 2.4, 4


def explain_misses(
    trips: DataFrame,
    calendar: DataFrame,
    summary: DataFrame,
    buckets: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
) -> DataFrame:
    """Return one row per missed trip or new-passenger target, with its shortfall breakdown and main cause."""
    metrics = (
        _aggregate_trip_metrics(trips, calendar)
        .join(
            get_reported_metrics(summary, trip_targets, passenger_targets),
            CITY_MONTH_KEY,
            "full",
        )
        .join(_compute_ride_frequency(buckets), CITY_MONTH_KEY, "left")
    )
    monthly = materialize(
        _compare_to_baseline(
            skew_aware_join(
                metrics, count_days_per_month(calendar), "start_of_month", "left"
            )
        )
    )
    fare_elasticity, rating_elasticity = _fit_demand_elasticities(monthly)
    monthly = monthly.withColumns(
        {
            "fare_response": F.lit(fare_elasticity),
            "rating_response": F.lit(rating_elasticity),
            "fare_factor": F.exp(fare_elasticity * F.col("fare_change")),
            "rating_factor": F.exp(rating_elasticity * F.col("rating_change")),
        }
    )

    # Multiplier that adjusts the baseline for calendar, fare and rating effects.
    adjustment_factor = (
        F.col("calendar_factor") * F.col("fare_factor") * F.col("rating_factor")
    )

    def gap_to_expected(name: str) -> Column:
        return adjustment_factor * F.col(f"usual_{name}") - or_zero(name)

    frequency_effect = or_zero(
        F.col("repeat_trips")
        * growth_rate(F.col("usual_frequency"), F.col("frequency"))
    )
    trip_misses = _attribute_shortfall(
        monthly.withColumn("trips", or_zero("trips")),
        "trips",
        fewer_new_passengers=gap_to_expected("new_trips"),
        fewer_repeat_passengers=gap_to_expected("repeat_trips") - frequency_effect,
        less_repeat_riding=frequency_effect,
    )
    return trip_misses.unionByName(
        _attribute_shortfall(
            monthly,
            "new_passengers",
            fewer_new_passengers=gap_to_expected("new_passengers"),
        )
    )


def _aggregate_trip_metrics(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    segment = passenger_class(F.col("passenger_type"))
    return aggregate_by_city_month(
        skew_aware_join(trips, get_day_types(calendar), "date", "left"),
        trips=F.count("*"),
        new_trips=F.count_if(segment == NEW),
        repeat_trips=F.count_if(segment == REPEATED),
        weekday_trips=F.count_if("is_weekday"),
        weekend_trips=F.count_if("is_weekend"),
        log_fare_per_km=F.avg(F.log("fare_amount") - F.log("distance_travelled_km")),
        rating=F.avg(valid_rating_or_null(F.col("passenger_rating"))),
    )


def _compute_ride_frequency(buckets: DataFrame) -> DataFrame:
    frequency = weighted_mean(
        parse_bucket_trip_count("trip_count"), F.col("passengers")
    ).alias("frequency")
    return (
        parse_buckets(buckets)
        .where(F.col("passengers") > 0)
        .groupBy(CITY_MONTH_KEY)
        .agg(frequency)
    )


def _compare_to_baseline(metrics: DataFrame) -> DataFrame:
    baseline_window = (
        Window.partitionBy("city_id")
        .orderBy(month_index("start_of_month"))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )

    def baseline_avg(column: Column | str) -> Column:
        return F.avg(column).over(baseline_window)

    trips_at_baseline_rate = sum(
        or_zero(baseline_avg(F.try_divide(f"{day_type}_trips", f"{day_type}_days")))
        * F.col(f"{day_type}_days")
        for day_type in ("weekday", "weekend")
    )
    calendar_factor = F.try_divide(
        trips_at_baseline_rate,
        baseline_avg(F.col("weekday_trips") + F.col("weekend_trips")),
    )
    metric_columns = (
        "trips",
        "new_trips",
        "repeat_trips",
        "new_passengers",
        "frequency",
    )
    return metrics.withColumns(
        {
            **{f"usual_{name}": baseline_avg(name) for name in metric_columns},
            "calendar_factor": F.coalesce(calendar_factor, F.lit(1.0)),
            "fare_change": or_zero(
                F.col("log_fare_per_km") - baseline_avg("log_fare_per_km")
            ),
            "rating_change": or_zero(F.log("rating") - baseline_avg(F.log("rating"))),
        }
    )


def _fit_demand_elasticities(monthly: DataFrame) -> list[float]:
    """Fit the fare and rating elasticities of demand with one regression pooled over all cities and months.

    Iteratively reweighted least squares downweights months with low volume or a large residual in the previous
    iteration, limiting the influence of data entry errors and data loss. A ridge prior shrinks the elasticities
    towards 0 when the data is uninformative.
    """
    expected_trips = F.col("usual_trips") * F.col("calendar_factor")
    demand_change = F.log(F.try_divide("trips", expected_trips))
    features = [F.lit(1.0), F.col("fare_change"), F.col("rating_change")]
    observations = monthly.where(demand_change.isNotNull())
    variance = F.try_divide(F.lit(1), expected_trips) + _MONTHLY_NOISE**2
    weight = 1 / variance
    for _ in range(_ROBUST_PASSES):
        moment_aggs = [
            F.array([sum_or_zero(weight * a * b) for b in [*features, demand_change]])
            for a in features
        ]
        moments = np.array(observations.agg(*moment_aggs).first())
        coefficients = np.linalg.solve(
            moments[:, :-1] + np.eye(len(features)) / _RESPONSE_SPREAD**2,
            moments[:, -1],
        )
        residual = demand_change - sum(
            coef * feature for coef, feature in zip(coefficients.tolist(), features)
        )
        weight = 1 / (variance + (residual / _OUTLIER_DEVIATIONS) ** 2)
    return coefficients[1:].tolist()


def _attribute_shortfall(
    monthly: DataFrame, metric: str, **passenger_contributions: Column
) -> DataFrame:
    actual = F.col(metric)
    target = F.col(f"target_{metric}")
    baseline = F.col(f"usual_{metric}")
    expected = baseline * F.col("calendar_factor")
    contributions = {
        "ambitious_target": target - baseline,
        "day_mix": baseline - expected,
        "higher_fares": expected * (1 - F.col("fare_factor")),
        "lower_ratings": expected * F.col("fare_factor") * (1 - F.col("rating_factor")),
        **passenger_contributions,
    }
    *explained_causes, residual_cause = CAUSES
    misses = monthly.where(actual < target).select(
        "city_id",
        month_key("start_of_month").alias("month"),
        F.lit(metric).alias("target_kind"),
        target.alias("target"),
        actual.alias("actual"),
        (target - actual).alias("shortfall"),
        "fare_response",
        "rating_response",
        *(
            F.when(baseline.isNotNull(), contributions.get(cause, 0) + 0.0)
            .otherwise(0.0)
            .alias(cause)
            for cause in explained_causes
        ),
    )
    misses = misses.withColumn(
        residual_cause, F.col("shortfall") - sum(map(F.col, explained_causes))
    )
    largest_contribution = F.greatest(
        *(
            F.struct(F.col(cause).alias("part"), F.lit(cause).alias("cause"))
            for cause in CAUSES
        )
    )
    return misses.withColumn("main_cause", largest_contribution["cause"])
