"""Executive mart: volume, revenue, ratings, passengers and targets per city, month and day type.

Trips are pre-aggregated into additive subtotals in a single scan. All later steps use the subtotals,
which also lets an incremental refresh add new trips without rescanning the old ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.measures import sum_if
from ridelake.functions.months import month_key
from ridelake.functions.trips import NEW, REPEATED, WEEKDAY, WEEKEND, passenger_class
from ridelake.marts.monthly_feeds import (
    PASSENGER_COUNT_COLUMNS,
    parse_passenger_targets,
    parse_summary,
    parse_trip_targets,
)
from ridelake.operators.bags import count_row_occurrences, union_all
from ridelake.operators.joins import skew_aware_join
from ridelake.schemas import EXECUTIVE_SCHEMA


def executive_view(
    trips: DataFrame,
    calendar: DataFrame,
    cities: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
) -> DataFrame:
    """Return one row per city, month and day type with trips. Trips with an unknown city or date are dropped.

    Passenger counts and targets are monthly and repeat on each day type's row, so don't sum them.
    """
    subtotals = aggregate_trip_subtotals(join_calendar(trips, calendar))
    return build_executive_view_from_subtotals(
        subtotals, cities, summary, trip_targets, passenger_targets
    )


def join_calendar(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join trips to the distinct calendar rows on date, adding each row's occurrence count as ``calendar_copies``."""
    days = count_row_occurrences(
        calendar.select("date", "start_of_month", "month_name", "day_type"),
        "calendar_copies",
    )
    return skew_aware_join(trips, days, "date")


def aggregate_trip_subtotals(dated_trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trips into counts and sums that are additive across any partitioning of the input."""
    return dated_trips.groupBy(
        *extra_keys,
        "city_id",
        "start_of_month",
        "month_name",
        "day_type",
        "calendar_copies",
        passenger_class(F.col("passenger_type")).alias("passenger_class"),
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("revenue"),
        F.sum("distance_travelled_km").alias("distance_km"),
        F.sum("passenger_rating").alias("passenger_rating_sum"),
        F.count("passenger_rating").alias("passenger_rating_count"),
        F.sum("driver_rating").alias("driver_rating_sum"),
        F.count("driver_rating").alias("driver_rating_count"),
    )


def build_executive_view_from_subtotals(
    subtotals: DataFrame,
    cities: DataFrame,
    summary: DataFrame,
    trip_targets: DataFrame,
    passenger_targets: DataFrame,
) -> DataFrame:
    """Build the mart from the output of :func:`aggregate_trip_subtotals`."""
    monthly_totals = _aggregate_passengers_and_targets(
        summary, trip_targets, passenger_targets
    )
    return (
        _compute_trip_kpis(subtotals, cities)
        .withColumns(
            {
                "month": month_key("start_of_month"),
                "avg_fare_per_km_new": F.try_divide("revenue_new", "distance_km_new"),
                "avg_fare_per_km_repeat": F.try_divide(
                    "revenue_repeated", "distance_km_repeated"
                ),
            }
        )
        .join(monthly_totals, ["city_id", "month"], "left")
        .select(EXECUTIVE_SCHEMA.names)
    )


def aggregate_joined_targets(
    trip_targets: DataFrame, passenger_targets: DataFrame
) -> DataFrame:
    """Sum both targets per city and date, as if over a full outer join of the two tables.

    That join would pair every trip target with every passenger target for the same city and date. To
    avoid the fan-out, each side's sum is multiplied by the other side's row count instead.
    """
    all_targets = union_all(
        [
            parse_trip_targets(trip_targets).withColumn("is_trip_target", F.lit(True)),
            parse_passenger_targets(passenger_targets).withColumn(
                "is_trip_target", F.lit(False)
            ),
        ]
    )

    def sum_with_fanout(target_col: str, is_other_side: Column) -> Column:
        return F.sum(target_col) * F.greatest(F.count_if(is_other_side), F.lit(1))

    return all_targets.groupBy("city_id", "date").agg(
        sum_with_fanout("target_trips", ~F.col("is_trip_target")).alias(
            "total_target_trips"
        ),
        sum_with_fanout("target_new_passengers", F.col("is_trip_target")).alias(
            "target_new_passengers"
        ),
    )


def _aggregate_passengers_and_targets(
    summary: DataFrame, trip_targets: DataFrame, passenger_targets: DataFrame
) -> DataFrame:
    measure_cols = [
        *PASSENGER_COUNT_COLUMNS,
        "total_target_trips",
        "target_new_passengers",
    ]
    return (
        union_all(
            [
                parse_summary(summary),
                aggregate_joined_targets(trip_targets, passenger_targets),
            ]
        )
        .groupBy("city_id", month_key("date").alias("month"))
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )


def _compute_trip_kpis(subtotals: DataFrame, cities: DataFrame) -> DataFrame:
    weight = F.col("calendar_copies") * F.col("city_copies")
    measures = {
        name: F.col(name) * weight for name in ("trips", "revenue", "distance_km")
    }

    kpis = [F.sum(measure).alias(f"total_{name}") for name, measure in measures.items()]
    for rating in ("passenger_rating", "driver_rating"):
        total, count = (
            F.sum(F.col(f"{rating}_{suffix}") * weight) for suffix in ("sum", "count")
        )
        kpis.append(F.try_divide(total, count).alias(f"avg_{rating}"))
    for pax_class in (NEW, REPEATED):
        is_pax_class = F.col("passenger_class") == pax_class
        kpis += [
            sum_if(is_pax_class, measure).alias(f"{name}_{pax_class}")
            for name, measure in measures.items()
        ]
    for day_type in (WEEKDAY, WEEKEND):
        is_day_type = F.col("day_type") == day_type
        kpis += [
            sum_if(is_day_type, measures[name]).alias(f"{name}_{day_type.lower()}")
            for name in ("trips", "revenue")
        ]

    city_names = count_row_occurrences(
        cities.select("city_id", "city_name"), "city_copies"
    )
    grain = ["city_id", "city_name", "start_of_month", "month_name", "day_type"]
    return skew_aware_join(subtotals, city_names, "city_id").groupBy(grain).agg(*kpis)
