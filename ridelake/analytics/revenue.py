"""Revenue breakdowns and growth reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import growth_rate, sum_or_zero
from ridelake.functions.months import month_index, month_key
from ridelake.functions.trips import passenger_class
from ridelake.marts.executive import join_calendar
from ridelake.marts.monthly_trips import aggregate_by_city_month
from ridelake.operators.bags import count_row_occurrences, drop_null_rows
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.latest import latest_loaded_value
from ridelake.operators.ordered import with_rank
from ridelake.operators.shares import with_share_of_total
from ridelake.sources.scratch import materialize

DISTANCE_BAND_KM = 10


def compute_city_performance(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest name, trip count, revenue, averages and revenue rank of every city in ``cities``."""
    fare = F.col("fare_amount")
    distance = F.col("distance_travelled_km")
    has_fare_and_distance = fare.isNotNull() & distance.isNotNull()
    totals = trips.groupBy("city_id").agg(
        F.count("*").alias("trips"),
        F.sum(fare).alias("revenue"),
        F.avg(fare).alias("avg_fare"),
        F.avg(distance).alias("avg_distance_km"),
        F.try_divide(
            F.sum(F.when(has_fare_and_distance, fare)),
            F.sum(F.when(has_fare_and_distance, distance)),
        ).alias("fare_per_km"),
        F.avg("passenger_rating").alias("avg_passenger_rating"),
        F.avg("driver_rating").alias("avg_driver_rating"),
    )
    city_names = (
        drop_null_rows(cities, "city_id")
        .groupBy("city_id")
        .agg(latest_loaded_value("city_name").alias("city_name"))
    )
    city_metrics = materialize(
        city_names.join(totals, "city_id", "left").fillna(0, ["trips", "revenue"])
    )
    with_trip_share = city_metrics.withColumn(
        "trip_share", F.try_divide("trips", city_metrics.agg(F.sum("trips")).scalar())
    )
    return with_rank(with_trip_share, "revenue", "revenue_rank")


def revenue_rollup(
    trips: DataFrame, calendar: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute subtotals for all combinations of city, month and day type, counting trips as the executive mart does.

    ``rollup_level`` is a bitmask: 4 for all cities, 2 for all months and 1 for all day types. Trips are
    pre-aggregated to the finest grain, so the cube's 8x row expansion applies to aggregates, not raw trips.
    """
    pre_aggregated = (
        join_calendar(trips, calendar)
        .groupBy("city_id", "start_of_month", "day_type", "calendar_copies")
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("revenue"),
            F.sum("distance_travelled_km").alias("distance_km"),
            F.sum("passenger_rating").alias("rating_sum"),
            F.count("passenger_rating").alias("rating_count"),
        )
    )

    def weighted_sum(name: str) -> Column:
        return F.sum(F.col(name) * F.col("calendar_copies") * F.col("city_copies"))

    cube = (
        skew_aware_join(
            pre_aggregated,
            count_row_occurrences(cities.select("city_id"), "city_copies"),
            "city_id",
        )
        .withColumns({"month": month_key("start_of_month"), "city": F.col("city_id")})
        .cube("city_id", "month", "day_type")
    )
    subtotals = cube.agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        *(
            weighted_sum(name).alias(name)
            for name in ("trips", "revenue", "distance_km")
        ),
        F.try_divide(weighted_sum("rating_sum"), weighted_sum("rating_count")).alias(
            "avg_passenger_rating"
        ),
        F.count_distinct("city").alias("cities"),
    )
    return subtotals.select(
        "rollup_level", *(name for name in subtotals.columns if name != "rollup_level")
    )


def monthly_revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute each city's monthly revenue with MoM and YoY growth, year-to-date total and network share."""
    revenue = F.col("revenue")
    month_window = Window.partitionBy("city_id").orderBy(month_index("start_of_month"))
    ytd_window = Window.partitionBy("city_id", F.year("start_of_month")).orderBy(
        "start_of_month"
    )
    previous_revenue, year_ago_revenue = (
        F.max(revenue).over(month_window.rangeBetween(-lag, -lag)) for lag in (1, 12)
    )
    monthly = aggregate_by_city_month(trips, revenue=sum_or_zero("fare_amount"))
    return with_share_of_total(
        monthly, "revenue", ["start_of_month"], "network_share"
    ).select(
        "city_id",
        month_key("start_of_month").alias("month"),
        revenue,
        previous_revenue.alias("previous_revenue"),
        year_ago_revenue.alias("year_ago_revenue"),
        growth_rate(revenue, previous_revenue).alias("mom_growth"),
        growth_rate(revenue, year_ago_revenue).alias("yoy_growth"),
        F.sum(revenue).over(ytd_window).alias("ytd_revenue"),
        "network_share",
    )


def compare_new_and_repeat_fares(trips: DataFrame) -> DataFrame:
    """Aggregate fares and ratings per city, distance band and passenger class.

    ``fare_index`` is the ratio of a class's fare per km to the overall fare per km in the same city and band.
    """
    distance = F.col("distance_travelled_km")
    band_window = Window.partitionBy("city_id", "band_km")
    band_fare_per_km = F.sum("revenue").over(band_window) / F.sum("distance_km").over(
        band_window
    )
    return (
        drop_null_rows(trips, "city_id", "fare_amount")
        .where(distance > 0)
        .groupBy(
            "city_id",
            (distance - distance % DISTANCE_BAND_KM).alias("band_km"),
            passenger_class(F.col("passenger_type")).alias("passenger_class"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("revenue"),
            F.sum(distance).alias("distance_km"),
            (F.sum("fare_amount") / F.sum(distance)).alias("fare_per_km"),
            F.avg("passenger_rating").alias("avg_passenger_rating"),
            F.avg("driver_rating").alias("avg_driver_rating"),
        )
        .withColumn("fare_index", F.try_divide("fare_per_km", band_fare_per_km))
        .drop("distance_km")
    )
