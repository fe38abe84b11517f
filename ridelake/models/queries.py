"""Queries that fit models to a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelake.models import segments
from ridelake.models.forecast import backtest_trip_forecast
from ridelake.models.low_ratings import score_holdout_trips
from ridelake.models.recommendations import recommend_targets
from ridelake.schemas import PASSENGER_TARGETS, SUMMARY, TRIP_TARGETS, TRIPS
from ridelake.sources.snapshot import read_table, read_tables

# Predictive models are trained on trips before this date and evaluated on trips from this date onwards.
HOLDOUT_START = date(2024, 10, 1)


def predict_low_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's predicted probability of a low passenger rating, with the actual label."""
    return score_holdout_trips(read_table(spark, data_dir, TRIPS), HOLDOUT_START)


def segment_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into three segments by weekend share, share of new passengers and trip length."""
    return segments.segment_cities(read_table(spark, data_dir, TRIPS))


def forecast_city_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trips per city for the holdout quarter."""
    return backtest_trip_forecast(read_table(spark, data_dir, TRIPS), HOLDOUT_START)


def recommend_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend trip and new-passenger targets per city for the quarter after the snapshot's last month."""
    return recommend_targets(
        *read_tables(spark, data_dir, TRIPS, SUMMARY, TRIP_TARGETS, PASSENGER_TARGETS)
    )
