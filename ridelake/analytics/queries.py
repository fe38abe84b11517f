"""Entry points that run the business reports against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import demand, passengers, revenue, sketches, targets
from ridelake.analytics.target_misses import explain_misses
from ridelake.schemas import (
    BUCKETS,
    CALENDAR,
    CITIES,
    PASSENGER_TARGETS,
    RATING_TARGETS,
    SUMMARY,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.sources.snapshot import read_table, read_tables


def target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city and month against its targets for trips, new passengers and passenger rating."""
    tables = read_tables(
        spark, data_dir, TRIPS, SUMMARY, TRIP_TARGETS, PASSENGER_TARGETS, RATING_TARGETS
    )
    return targets.target_scorecard(*tables)


def missed_target_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that missed their trip target for at least three consecutive months."""
    return targets.find_missed_target_streaks(
        *read_tables(spark, data_dir, TRIPS, TRIP_TARGETS)
    )


def explain_target_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the shortfall of each missed monthly target to its likely causes."""
    tables = read_tables(
        spark,
        data_dir,
        TRIPS,
        CALENDAR,
        SUMMARY,
        BUCKETS,
        TRIP_TARGETS,
        PASSENGER_TARGETS,
    )
    return explain_misses(*tables)


def city_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by revenue, with trip share, average fare, fare per km and ratings."""
    return revenue.compute_city_performance(
        *read_tables(spark, data_dir, TRIPS, CITIES)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip, revenue and rating subtotals for every combination of city, month and day type."""
    return revenue.revenue_rollup(
        *read_tables(spark, data_dir, TRIPS, CALENDAR, CITIES)
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's month-over-month and year-over-year revenue growth and its network share."""
    return revenue.monthly_revenue_growth(read_table(spark, data_dir, TRIPS))


def new_versus_repeat_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fares and ratings of new and repeat passengers per city and distance band."""
    return revenue.compare_new_and_repeat_fares(read_table(spark, data_dir, TRIPS))


def weekday_weekend_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend demand per city and month, normalized by the number of days of each type."""
    return demand.compute_weekday_weekend_demand(
        *read_tables(spark, data_dir, TRIPS, CALENDAR)
    )


def peak_and_low_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's highest- and lowest-volume month, including gap months with no trips."""
    return demand.find_peak_and_low_months(
        *read_tables(spark, data_dir, TRIPS, CALENDAR)
    )


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in a city's daily trip count, which may indicate events or data loss."""
    return demand.detect_daily_anomalies(*read_tables(spark, data_dir, TRIPS, CALENDAR))


def repeat_frequency_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip frequency distribution of each city's repeat passengers."""
    return passengers.compute_repeat_frequency(read_table(spark, data_dir, BUCKETS))


def repeat_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly repeat passenger rate, with rolling and network-wide rates for comparison."""
    return passengers.compute_repeat_rate_trend(read_table(spark, data_dir, SUMMARY))


def top_and_bottom_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three cities by new passengers for each month."""
    return passengers.top_and_bottom_cities(read_table(spark, data_dir, SUMMARY))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares, which are more robust than means to refunds and data entry errors."""
    return sketches.estimate_fare_quantiles(read_table(spark, data_dir, TRIPS))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and active cities per period, as a cheap check for duplicate loads."""
    return sketches.estimate_distinct_trips(read_table(spark, data_dir, TRIPS))
