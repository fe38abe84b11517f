"""Incremental refresh of a table's data quality report, without rescanning processed rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake.functions.measures import sum_or_zero
from ridelake.operators.bags import union_all
from ridelake.quality.checks import report, require_columns
from ridelake.quality.rules import COUNT, NULL, UNIQUE, Check, RuleError
from ridelake.schemas import AUDIT
from ridelake.session import defaults
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.incremental import (
    LARGE_STATE_SETTINGS,
    append_batch_idempotently,
    deduplicate_stream,
    for_each_delivery,
    maintained,
)

# Rules file in the config directory that defines the checks for the trips stream.
TRIP_STREAM_RULES_FILE = "trip_stream_rules.yml"


def report_table_name(table: str) -> str:
    """Return the name of the audit table that holds a table's cumulative quality report."""
    return f"{table}_quality"


def refresh_quality_report(warehouse: Warehouse, checks: Sequence[Check]) -> None:
    """Write the cumulative check results for one table to the audit table named by :func:`report_table_name`.

    Each micro-batch appends one row of metrics: its row count, null counts and counts of previously unseen
    values. All three are additive across batches.
    """
    if len({(check.layer, check.table) for check in checks}) != 1:
        raise RuleError("the checks of a stream must all be of one table")
    source = warehouse.table(checks[0].layer, checks[0].table)
    name = report_table_name(checks[0].table)
    report_table = warehouse.table(AUDIT, name)
    metrics_table = warehouse.table(AUDIT, f"{name}_tallies")
    flags = _build_metric_flags(source.stream(), checks)
    metrics_table = replace(
        metrics_table,
        schema=StructType([StructField(name, LongType()) for name in flags.columns]),
    )

    def count_flags(batch_df: DataFrame) -> DataFrame:
        return batch_df.agg(
            *(F.count_if(name).alias(name) for name in batch_df.columns)
        )

    def observed_value(check: Check) -> Column:
        if check.kind == NULL:
            return sum_or_zero(f"null_{check.column}")
        return sum_or_zero("rows") - (
            0 if check.kind == COUNT else sum_or_zero(f"new_{check.column}")
        )

    with (
        maintained(metrics_table, metrics_table.schema, [source], *flags.columns) as (
            table,
            state_dir,
        ),
        defaults(warehouse.spark, LARGE_STATE_SETTINGS),
    ):
        for_each_delivery(
            flags,
            state_dir,
            lambda batch_df, batch_id: append_batch_idempotently(
                table, count_flags(batch_df), batch_id
            ),
        )
    report_table.overwrite(
        report(metrics_table.read(), {check: observed_value(check) for check in checks})
    )


def _build_metric_flags(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build a stream of flags: ``rows`` and ``null_<column>`` per row, and ``new_<column>`` per new distinct value."""
    require_columns(df, checks)
    null_columns, unique_columns = (
        sorted({check.column for check in checks if check.kind == kind})
        for kind in (NULL, UNIQUE)
    )
    flags = [
        df.select(
            F.lit(True).alias("rows"),
            *(F.isnull(name).alias(f"null_{name}") for name in null_columns),
        )
    ]
    if unique_columns:
        unpivoted_df = df.select(
            [F.col(name).cast("string") for name in unique_columns]
        ).unpivot([], unique_columns, "column", "value")
        new_values = deduplicate_stream(unpivoted_df.where(F.isnotnull("value")))
        flags.append(
            new_values.select(
                [
                    (F.col("column") == name).alias(f"new_{name}")
                    for name in unique_columns
                ]
            )
        )
    return union_all(flags)
