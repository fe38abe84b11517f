"""Full-refresh replication of source tables into the warehouse, driven by the control table."""

import logging
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.operators.bags import count_total_and_distinct_rows, union_all
from ridelake.run import Run
from ridelake.schemas import AUDIT, TABLE_CONTROL
from ridelake.sources.databases import SOURCE_TYPES, Sources, is_missing_table_error
from ridelake.sources.table import Table
from ridelake.sources.warehouse import Warehouse

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
UNKNOWN_SOURCE_TYPE = "UNKNOWN_SOURCE_TYPE"
NO_CONNECTION = "NO_CONNECTION"
SOURCE_NOT_FOUND = "SOURCE_NOT_FOUND"
INVALID_TARGET = "INVALID_TARGET"
COPY_FAILED = "COPY_FAILED"

_SOURCE_COLUMNS = ["source_type", "source_db", "source_schema", "source_table"]
_TARGET_COLUMNS = ["target_db", "target_schema", "target_table"]

logger = logging.getLogger(__name__)


def register_tables(warehouse: Warehouse, copy_specs: DataFrame) -> None:
    """Add an active control row for each source-target pair that isn't registered yet."""
    control = warehouse.table(AUDIT, TABLE_CONTROL)
    control.reserve()
    new_specs = copy_specs.select(*_SOURCE_COLUMNS, *_TARGET_COLUMNS).subtract(
        control.read().select(*_SOURCE_COLUMNS, *_TARGET_COLUMNS)
    )
    control.append(new_specs.withColumn("is_active", F.lit(True)).to(control.schema))


def replicate_tables(
    warehouse: Warehouse, sources: Sources, targets: Mapping[str, Warehouse], run: Run
) -> None:
    """Overwrite the target of each active control row with its source, and record the outcome on the row.

    A table is looked up only in its ``source_type`` and ``source_db``, and is written to its ``target_db``.
    A failed copy leaves its target unchanged and doesn't stop the other copies.
    """
    control = warehouse.table(AUDIT, TABLE_CONTROL)

    def copy_sequentially(specs: list[Row]) -> list[tuple]:
        return [(*spec, _copy(spec, sources, targets)) for spec in specs]

    def copy_and_record_outcomes() -> DataFrame:
        control_df = control.read()
        specs_by_target = defaultdict(list)
        for spec in (
            control_df.where("is_active")
            .select(*_SOURCE_COLUMNS, *_TARGET_COLUMNS)
            .distinct()
            .orderBy(_SOURCE_COLUMNS)
            .collect()
        ):
            specs_by_target[
                tuple(str(spec[name]).lower() for name in _TARGET_COLUMNS)
            ].append(spec)
        outcomes = map_concurrently(
            warehouse.spark, copy_sequentially, specs_by_target.values()
        )
        return _with_outcomes(
            control_df, [outcome for group in outcomes for outcome in group], run
        )

    control.rewrite(copy_and_record_outcomes)


def build_replication_report(
    warehouse: Warehouse, targets: Mapping[str, Warehouse]
) -> DataFrame:
    """Return each control row's latest outcome, with the target's total and distinct row counts if it succeeded."""
    control = warehouse.read(AUDIT, TABLE_CONTROL)
    join_keys = [*_TARGET_COLUMNS, "status"]
    succeeded = control.where(F.col("status") == SUCCESS).select(join_keys).distinct()
    row_counts = [
        count_total_and_distinct_rows(
            _resolve_target_table(row, targets).read_as_stored()
        ).withColumns({name: F.lit(row[name]) for name in join_keys})
        for row in succeeded.collect()
    ]
    null_count = F.lit(None).cast("bigint")
    row_counts = union_all(
        row_counts
        or [
            succeeded.withColumns(
                {"row_count": null_count, "distinct_rows": null_count}
            )
        ]
    )
    return control.join(row_counts, join_keys, "left").select(
        *control.columns,
        F.col("row_count").alias("target_rows"),
        F.col("distinct_rows").alias("target_distinct_rows"),
    )


def _copy(spec: Row, sources: Sources, targets: Mapping[str, Warehouse]) -> str | None:
    """Copy the table specified by one control row. Return an error code, or None on success."""
    source_type = (spec.source_type or "").strip().upper()
    if source_type not in SOURCE_TYPES:
        return UNKNOWN_SOURCE_TYPE
    if (source := sources.get(source_type, {}).get(spec.source_db)) is None:
        return NO_CONNECTION
    try:
        target = _resolve_target_table(spec, targets)
    except ValueError:
        return INVALID_TARGET
    if not spec.source_schema or not spec.source_table:
        return SOURCE_NOT_FOUND
    try:
        target.rewrite(lambda: source.read(spec.source_schema, spec.source_table))
    except Exception as error:
        if is_missing_table_error(error):
            return SOURCE_NOT_FOUND
        logger.exception("could not replicate %s", spec.source_table)
        return COPY_FAILED
    return None


def _resolve_target_table(row: Row, targets: Mapping[str, Warehouse]) -> Table:
    if row.target_db not in targets:
        raise ValueError(f"{row.target_db} isn't a warehouse")
    return targets[row.target_db].table(row.target_schema or "", row.target_table or "")


def _with_outcomes(control: DataFrame, outcomes: list[tuple], run: Run) -> DataFrame:
    join_key = F.struct(*_SOURCE_COLUMNS, *_TARGET_COLUMNS).alias("copy")
    outcomes_df = control.sparkSession.createDataFrame(
        outcomes,
        control.select(*_SOURCE_COLUMNS, *_TARGET_COLUMNS, "error_code").schema,
    )
    is_active = F.col("is_active")
    error_code = F.col("new_error")
    return (
        control.select("*", join_key)
        .join(
            outcomes_df.select(join_key, F.col("error_code").alias("new_error")),
            "copy",
            "left",
        )
        .withColumns(
            {
                "status": F.when(is_active & error_code.isNull(), SUCCESS)
                .when(is_active, FAILED)
                .otherwise(SKIPPED),
                "error_code": F.when(is_active, error_code),
                "current_username": F.when(is_active, run.user),
                "last_updated_timestamp": F.when(is_active, run.instant),
            }
        )
        .select(control.columns)
    )
