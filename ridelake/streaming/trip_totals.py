"""Gold tables built incrementally from bronze trips: deduplicated daily totals and progress towards targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.measures import sum_or_zero
from ridelake.functions.months import month_key, month_start
from ridelake.marts.monthly_feeds import CITY_MONTH_KEY, parse_trip_targets
from ridelake.operators.bags import count_row_occurrences, drop_null_rows
from ridelake.operators.latest import get_latest_values
from ridelake.schemas import (
    BRONZE,
    DAILY_TOTALS,
    DAILY_TOTALS_SCHEMA,
    GOLD,
    TARGET_PROGRESS,
    TARGET_PROGRESS_SCHEMA,
    TRIP_TARGETS,
    TRIPS,
)
from ridelake.session import defaults
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.incremental import (
    LARGE_STATE_SETTINGS,
    add_daily_subtotals,
    deduplicate_stream,
    for_each_delivery,
    maintained,
)

_CITY_DAY_KEY = ["city_id", "date"]


def refresh_distinct_totals(warehouse: Warehouse) -> None:
    """Refresh trips, revenue and distance per city and day, dropping duplicate rows however late they arrive.

    Every distinct row stays in the state store, whose partition count is fixed on the first
    run, so set ``spark.sql.shuffle.partitions`` for the table's eventual size.
    """
    trips = warehouse.table(BRONZE, TRIPS)
    with maintained(
        warehouse.table(GOLD, DAILY_TOTALS), DAILY_TOTALS_SCHEMA, [trips]
    ) as (totals, state_dir):

        def process_batch(new_trips: DataFrame, batch_id: int) -> None:
            if (
                subtotals := add_daily_subtotals(
                    state_dir, _aggregate_daily_totals(new_trips), batch_id
                )
            ) is not None:
                sums = [
                    F.sum(name).alias(name)
                    for name in ("trips", "revenue", "distance_km")
                ]
                totals.overwrite_months(
                    subtotals.groupBy(_CITY_DAY_KEY).agg(*sums), "date"
                )

        with defaults(state_dir.spark, LARGE_STATE_SETTINGS):
            for_each_delivery(
                deduplicate_stream(trips.stream()), state_dir, process_batch
            )


def refresh_target_progress(warehouse: Warehouse) -> None:
    """Refresh :func:`target_progress` from new trips, and from new targets unless their table is mounted read-only."""
    trips = warehouse.table(BRONZE, TRIPS)
    trip_targets = warehouse.table(BRONZE, TRIP_TARGETS)
    output_table = warehouse.table(GOLD, TARGET_PROGRESS)
    with maintained(output_table, TARGET_PROGRESS_SCHEMA, [trips, trip_targets]) as (
        progress,
        state_dir,
    ):

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (
                subtotals := add_daily_subtotals(
                    state_dir, _count_daily_trips(batch_df), batch_id
                )
            ) is not None:
                progress.overwrite_months(
                    target_progress(subtotals, trip_targets.read()),
                    F.col("month").cast("date"),
                )

        changes = trips.stream().select(_CITY_DAY_KEY)
        if not trip_targets.read_only:
            # Target rows get a null city, so they add no trips and only mark their month as affected.
            changes = changes.unionByName(
                trip_targets.stream().selectExpr("month AS date"),
                allowMissingColumns=True,
            )
        for_each_delivery(changes, state_dir, process_batch)


def target_progress(daily_counts: DataFrame, trip_targets: DataFrame) -> DataFrame:
    """Return the trip count, the latest target and the date it was reached, for each city and month with trips."""
    daily_trips = (
        drop_null_rows(daily_counts, *_CITY_DAY_KEY)
        .groupBy(_CITY_DAY_KEY)
        .agg(F.sum("trips").alias("trips"))
    )
    targets = get_latest_values(
        parse_trip_targets(trip_targets), CITY_MONTH_KEY, "target_trips"
    )
    reached_date = F.when(F.col("so_far") >= F.col("target_trips"), F.col("date"))
    return (
        daily_trips.withColumn("start_of_month", month_start("date"))
        .withColumn(
            "so_far",
            F.sum("trips").over(Window.partitionBy(CITY_MONTH_KEY).orderBy("date")),
        )
        .join(targets, CITY_MONTH_KEY, "left")
        .groupBy(*CITY_MONTH_KEY, "target_trips")
        .agg(F.sum("trips").alias("trips"), F.min(reached_date).alias("reached_on"))
        .select(
            "city_id",
            month_key("start_of_month").alias("month"),
            "trips",
            "target_trips",
            F.try_divide("trips", "target_trips").alias("attainment"),
            "reached_on",
        )
    )


def _count_daily_trips(trips: DataFrame) -> DataFrame:
    return count_row_occurrences(
        drop_null_rows(trips, "date").select(_CITY_DAY_KEY), "trips"
    )


def _aggregate_daily_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_CITY_DAY_KEY).agg(
        F.count("*").alias("trips"),
        sum_or_zero("fare_amount").alias("revenue"),
        sum_or_zero("distance_travelled_km").alias("distance_km"),
    )
