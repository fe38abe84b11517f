"""Predict which trips get a low passenger rating.

The model is a logistic regression on the target-encoded city, the passenger class and ``driver_rating``. These
have low cardinality, so trips are aggregated once and the solver iterates only over the weighted groups.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import clamp, or_zero, sum_if, sum_or_zero
from ridelake.functions.trips import (
    NEW,
    REPEATED,
    passenger_class,
    valid_rating_or_null,
)
from ridelake.operators.bags import count_row_occurrences
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.scratch import materialize

MAX_LOW_RATING = 6

# Pseudocount of trips used to smooth each city's share of low ratings towards the network-wide share.
_PRIOR_TRIPS = 20
# The value driver_rating is centered on, and the log-odds bound that keeps probabilities away from 0 and 1.
_BASELINE_RATING = 7
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class LowRatingModel:
    """A fitted model. ``city_records`` holds trip and low-rating counts per known city and is never collected."""

    low_share: float
    city_records: DataFrame
    intercept: float
    weights: tuple[float, ...]

    def score(self, trips: DataFrame) -> DataFrame:
        """Add the ``probability`` of a low rating. An unknown city or a null predictor is treated as average."""
        features = _build_features(
            _city_effect(or_zero("city_lows"), or_zero("city_trips"), self.low_share)
        )
        log_odds = sum(
            (weight * feature for weight, feature in zip(self.weights, features)),
            F.lit(self.intercept),
        )
        scored = skew_aware_join(
            _add_predictors(trips), self.city_records, "city_id", "left"
        ).withColumn("log_odds", log_odds)
        clamped_log_odds = clamp(F.col("log_odds"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return scored.select(
            *trips.columns, (1 / (1 + F.exp(-clamped_log_odds))).alias("probability")
        )


def label_rated_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a valid passenger rating and add the ``is_low`` label."""
    rating = F.col("passenger_rating")
    return trips.where(valid_rating_or_null(rating).isNotNull()).withColumn(
        "is_low", rating <= MAX_LOW_RATING
    )


def fit_low_rating_model(labeled_trips: DataFrame) -> LowRatingModel:
    """Fit a model to the output of :func:`label_rated_trips`. If either class is missing, it is intercept-only."""
    predictors = _add_predictors(labeled_trips).select(
        "city_id", "passenger_class", "driver_score", "is_low"
    )
    group_counts = materialize(count_row_occurrences(predictors, "trips"))
    trip_count = F.sum("trips")
    low_count = sum_if(F.col("is_low"), F.col("trips"))
    city_records = group_counts.groupBy("city_id").agg(
        trip_count.alias("city_trips"), low_count.alias("city_lows")
    )
    total_trips, total_low_ratings = group_counts.agg(
        sum_or_zero("trips"), or_zero(low_count)
    ).first()
    low_share = (total_low_ratings + 1) / (total_trips + 2)
    if total_low_ratings in (0, total_trips):
        return LowRatingModel(low_share, city_records, _log_odds(low_share), ())

    # Leave-one-out encoding avoids target leakage: as at scoring time, city counts exclude the trip's own rating.
    city_window = Window.partitionBy("city_id")
    label = F.col("is_low").cast("double")
    city_effect = _city_effect(
        low_count.over(city_window) - label, trip_count.over(city_window) - 1, low_share
    )
    training_df = (
        group_counts.withColumn(
            "city_effect",
            F.when(F.isnull("city_id"), 0.0).otherwise(F.round(city_effect, 1)),
        )
        .groupBy("city_effect", "passenger_class", "driver_score", label.alias("label"))
        .agg(trip_count.alias("weight"))
        .withColumn(
            "features", array_to_vector(F.array(*_build_features(F.col("city_effect"))))
        )
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1 / total_trips, tol=1e-4
    ).fit(training_df)
    return LowRatingModel(
        low_share, city_records, model.intercept, tuple(map(float, model.coefficients))
    )


def score_holdout_trips(trips: DataFrame, holdout_start: date) -> DataFrame:
    """Train on the rated trips before ``holdout_start`` and score those on or after it."""
    labeled = label_rated_trips(trips)
    scored = fit_low_rating_model(labeled.where(F.col("date") < holdout_start)).score(
        labeled.where(F.col("date") >= holdout_start)
    )
    return scored.select("trip_id", "date", "city_id", "is_low", "probability")


def _add_predictors(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "passenger_class": passenger_class(F.trim("passenger_type")),
            "driver_score": valid_rating_or_null(F.col("driver_rating"))
            - _BASELINE_RATING,
        }
    )


def _build_features(city_effect: Column) -> list[Column]:
    pax_class = F.col("passenger_class")
    score = or_zero("driver_score")
    features = [
        city_effect,
        pax_class == NEW,
        pax_class == REPEATED,
        score,
        score * score,
        F.isnull("driver_score"),
    ]
    return [feature.cast("double") for feature in features]


def _city_effect(low_count: Column, trip_count: Column, low_share: float) -> Column:
    """Return a city's smoothed log odds of a low rating minus the network-wide log odds."""
    smoothed_share = (low_count + _PRIOR_TRIPS * low_share) / (
        trip_count + _PRIOR_TRIPS
    )
    return F.log(smoothed_share / (1 - smoothed_share)) - _log_odds(low_share)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
