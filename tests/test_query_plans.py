"""Tests for the physical plan properties that the jobs rely on to perform at scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ridelake.cli import discover_snapshot_queries
from ridelake.curation.repair import get_latest_loads
from ridelake.functions.months import NULL_MONTH_PARTITION
from ridelake.governance.masking import apply_masking
from ridelake.marts.gold import CITY_MART, EXECUTIVE_MART, PASSENGER_MART
from ridelake.operators.joins import skew_aware_join
from ridelake.operators.month_filters import filter_by_months
from ridelake.schemas import TRIPS
from ridelake.sources.scratch import materialize
from ridelake.sources.snapshot import read_tables
from ridelake.sources.table import Table
from ridelake.streaming.gold import refresh_passenger_view
from tests.support import executed_plan, make_df, settings
from tests.tiny import TINY_TABLES

QUERIES = discover_snapshot_queries()

# Simulate large inputs: disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(30_000, numPartitions=6).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def find_trip_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if re.search("FileScan.*fact_trips", line)
    ]


@pytest.mark.parametrize(
    "mart", [EXECUTIVE_MART, PASSENGER_MART], ids=lambda mart: mart.name
)
def test_marts_scan_trips_once_with_column_pruning(spark, messy_snapshot, mart):
    plan = executed_plan(
        mart.compute(*read_tables(spark, messy_snapshot, *mart.inputs))
    )
    [scan] = find_trip_scans(plan)
    assert "trip_id" not in scan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


@pytest.mark.parametrize(
    "name",
    [
        "validate_data_quality",
        "profile_bronze_columns",
        "reconcile_trips_to_gold",
        "feed_coverage_gaps",
        "target_scorecard",
        "revenue_rollup",
        "monthly_revenue_growth",
        "daily_demand_anomalies",
        "approx_distinct_trips",
    ],
)
def test_reports_scan_trips_once(spark, data_root, name):
    plan = executed_plan(QUERIES[name](spark, str(data_root / "sf0.01")))
    assert len(set(find_trip_scans(plan))) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_cities_limit_is_applied_before_shuffle(spark, messy_snapshot):
    plan = executed_plan(QUERIES["top_and_bottom_cities"](spark, messy_snapshot))
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


def test_month_filters_are_pushed_down_to_parquet_scan(spark, tiny_snapshot):
    [trips_df] = read_tables(spark, tiny_snapshot, TRIPS)
    filtered_df = filter_by_months(trips_df, F.col("date"), ["2024-03", "2024-02"])
    assert (
        "GreaterThanOrEqual(date,2024-02-01), LessThanOrEqual(date,2024-03-31)"
        in executed_plan(filtered_df)
    )
    assert filtered_df.count() == 2
    assert filter_by_months(trips_df, F.col("date"), [NULL_MONTH_PARTITION]).isEmpty()


def test_masked_columns_are_pruned_from_scan(spark, tiny_snapshot):
    plan = executed_plan(
        apply_masking(QUERIES["executive_view"](spark, tiny_snapshot), "ANALYST")
    )
    assert "revenue" not in plan.partition("ReadSchema")[2]


def test_skew_aware_join_splits_hot_key_when_joining_to_own_aggregate(spark, skewed):
    with settings(spark, LARGE_DATA_SETTINGS):
        totals_df = skewed.groupBy("key").count()
        assert "skew=true" not in executed_plan(skewed.join(totals_df, "key", "left"))
        assert "skew=true" in executed_plan(
            skew_aware_join(skewed, totals_df, "key", "left")
        )


def test_city_mart_uses_skew_join_for_hot_city_month(spark, skewed):
    buckets_df = skewed.select(
        F.lit(str(date(2024, 1, 1))).alias("month"),
        F.col("key").cast("string").alias("city_id"),
        F.col("value").cast("string").alias("trip_count"),
        F.lit("1").alias("repeat_passenger_count"),
    )
    executive_df = materialize(
        spark.range(600).selectExpr("string(id) AS city_id", "'2024-01' AS month")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" in executed_plan(
            CITY_MART.compute(executive_df.to(EXECUTIVE_MART.schema), buckets_df)
        )


def test_city_mart_scans_raw_buckets_once(spark, messy_snapshot):
    executive_df = EXECUTIVE_MART.compute(
        *read_tables(spark, messy_snapshot, *EXECUTIVE_MART.inputs)
    )
    with patch("ridelake.marts.city.materialize", wraps=materialize) as materialize_spy:
        mart_df = CITY_MART.compute(
            materialize(executive_df),
            *read_tables(spark, messy_snapshot, *CITY_MART.inputs),
        )
    plans = "\n".join(
        map(
            executed_plan,
            [mart_df, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )
    assert len(re.findall("FileScan.*dim_repeat_trip_distribution", plans)) == 1


def test_passenger_mart_pushes_down_first_of_month_filter(spark, tiny_snapshot):
    [scan] = find_trip_scans(
        executed_plan(
            PASSENGER_MART.compute(
                *read_tables(spark, tiny_snapshot, *PASSENGER_MART.inputs)
            )
        )
    )
    assert "In(date, [2024-01-01,2024-02-01])" in scan


def test_passenger_refresh_prunes_trip_partitions_to_overwritten_months(
    spark, warehouse
):
    for name, rows in TINY_TABLES.items():
        warehouse.mirror(name).append(make_df(spark, name, rows))
    refresh_passenger_view(warehouse)
    warehouse.mirror(TRIPS).append(make_df(spark, TRIPS, TINY_TABLES[TRIPS][:1]))
    with patch.object(Table, "overwrite_months") as mock_overwrite:
        refresh_passenger_view(warehouse)
    [scan] = find_trip_scans(executed_plan(mock_overwrite.call_args.args[0]))
    assert re.search(r"PartitionFilters: \[[^\]]*calendar_month#\d+ = 2024-01", scan)


def test_get_latest_loads_uses_skew_join_without_forced_optimization(spark, skewed):
    df = skewed.selectExpr(
        "value",
        "string(key) AS source_file",
        "timestamp_seconds(key) AS load_timestamp",
    )
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        assert "skew=true" in executed_plan(get_latest_loads(df))
