"""Null, uniqueness and row-count checks. All checks on a table share a single scan."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.months import month_key, month_start
from ridelake.operators.bags import union_all
from ridelake.operators.task_sizes import aggregate_in_bounded_tasks
from ridelake.quality.rules import COUNT, NULL, UNIQUE, Check, RuleError
from ridelake.schemas import LAYERS
from ridelake.sources.warehouse import Warehouse

REPORT_SCHEMA = "check_type string, table_name string, column_name string, observed bigint, threshold bigint, passed boolean"


class QualityError(Exception):
    """Raised when one or more quality checks fail. The message lists every failure."""


def null_count(column: str) -> Column:
    """Return an aggregate that counts the nulls in a column. Empty strings are not counted."""
    return F.count_if(F.isnull(column))


def duplicate_count(column: str) -> Column:
    """Return an aggregate of the row count minus the exact distinct count. Every null counts as a duplicate."""
    return F.count("*") - F.count_distinct(column)


def check_table(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks for a single table and return one report row per check."""
    require_columns(df, checks)
    metric_builders = {
        NULL: null_count,
        UNIQUE: duplicate_count,
        COUNT: lambda _: F.count("*"),
    }
    report_df = report(
        df, {check: metric_builders[check.kind](check.column) for check in checks}
    )
    return (
        aggregate_in_bounded_tasks(report_df, df)
        if any(check.kind == UNIQUE for check in checks)
        else report_df
    )


def report(df: DataFrame, metrics: Mapping[Check, Column]) -> DataFrame:
    """Evaluate each check's aggregate metric over ``df`` and return one report row per check."""

    def build_result_struct(check: Check, metric: Column) -> Column:
        return F.struct(
            F.lit(check.kind).alias("check_type"),
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).cast("string").alias("column_name"),
            metric.alias("observed"),
            F.lit(check.threshold).cast("bigint").alias("threshold"),
            (
                metric >= check.threshold
                if check.kind == COUNT
                else metric <= check.threshold
            ).alias("passed"),
        )

    results_df = df.agg(
        F.array(
            *(build_result_struct(check, metric) for check, metric in metrics.items())
        ).alias("entries")
    )
    return results_df.select(F.inline("entries"))


def validate(warehouse: Warehouse, checks: Iterable[Check]) -> DataFrame:
    """Return one pass/fail report row per check. Fails fast if a check references an unknown table or column."""
    checks_by_table = defaultdict(list)
    for check in checks:
        checks_by_table[check.layer, check.table].append(check)
    for layer, name in checks_by_table:
        if layer not in LAYERS or name not in warehouse.table_names(layer):
            raise RuleError(f"there is no table {layer}.{name}")
    report_dfs = [
        check_table(warehouse.read(*table), table_checks)
        for table, table_checks in checks_by_table.items()
    ]
    return (
        union_all(report_dfs)
        if report_dfs
        else warehouse.spark.createDataFrame([], REPORT_SCHEMA)
    )


def enforce_checks(report_df: DataFrame) -> None:
    """Raise :class:`QualityError` if the report contains any failed checks."""
    failures = [
        f"{row.check_type} check of {'.'.join(filter(None, (row.table_name, row.column_name)))}: "
        f"observed {row.observed}, threshold {row.threshold}"
        for row in report_df.where(~F.col("passed")).collect()
    ]
    if failures:
        raise QualityError(
            "\n".join([f"{len(failures)} quality checks failed:", *sorted(failures)])
        )


def require_columns(df: DataFrame, checks: Iterable[Check]) -> None:
    """Raise :class:`RuleError` if a check references a column that is missing from ``df``."""
    columns = {name.lower() for name in df.columns}
    for check in checks:
        if check.column is not None and check.column not in columns:
            raise RuleError(f"{check.layer}.{check.table} has no column {check.column}")


def summarize_trip_quality_by_month(trips_df: DataFrame) -> DataFrame:
    """Count null and uniqueness violations per city and month to help locate the source of a failed check."""
    violation_counts = {
        "null_trip_ids": null_count("trip_id"),
        "null_passenger_types": null_count("passenger_type"),
        "null_distances": null_count("distance_travelled_km"),
        "null_fares": null_count("fare_amount"),
        "null_passenger_ratings": null_count("passenger_rating"),
        "null_driver_ratings": null_count("driver_rating"),
        "duplicate_trip_ids": duplicate_count("trip_id"),
    }
    return (
        trips_df.groupBy("city_id", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(count.alias(name) for name, count in violation_counts.items()),
        )
        .withColumns(
            {"month": month_key("month"), "passed": F.greatest(*violation_counts) == 0}
        )
    )
