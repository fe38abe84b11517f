"""Reload quarantined records from their repaired lines, preserving the original file and record number.

A reload prepares its bronze rows, logs the records in ``audit.reloaded_records``, and only then commits
the rows and removes the records from quarantine. A run interrupted after that log write is completed by
the next run, so each record ends up in either bronze or quarantine, exactly once.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.operators.bags import union_all
from ridelake.operators.latest import get_top_row_per_key
from ridelake.run import Run
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    LINEAGE_SCHEMA,
    REJECTED_RECORDS,
    RELOADED_RECORDS,
    without_lineage,
)
from ridelake.sources.csv_formats import NO_FAULT, parse_single_lines
from ridelake.sources.scratch import materialize, create_scratch_folder
from ridelake.sources.warehouse import Warehouse

RELOADED = "RELOADED"
STILL_REJECTED = "STILL_REJECTED"
UNREPAIRED = "UNREPAIRED"

_RECORD_KEY = ["source_file", "file_row_num"]


def reload_repaired(warehouse: Warehouse, repairs: DataFrame, run: Run) -> None:
    """Move each quarantined record whose latest repair is a valid line into its bronze table.

    ``repairs`` has ``repair_id``, ``source_file``, ``file_row_num``, ``repaired_line`` and ``repaired_at``. Each line
    is parsed with its source file's format and header. Repairs for records not in quarantine are ignored. If a record
    was rejected in several file versions, the repair uses the latest format and header and resolves all of them.
    """
    reload_log = warehouse.table(AUDIT, RELOADED_RECORDS)
    reload_log.reserve()
    _complete_reloads(warehouse)
    batch_id = uuid4().hex
    with create_scratch_folder(warehouse.spark) as scratch:
        pending_repairs = _get_latest_repairs(repairs).join(
            reload_log.read(), [*_RECORD_KEY, "repair_id"], "left_anti"
        )
        repaired = materialize(
            _get_quarantined_records(warehouse).join(pending_repairs, _RECORD_KEY),
            scratch,
        )
        formats_by_table = dict(
            repaired.groupBy("target_table_name")
            .agg(F.collect_set("file_format"))
            .collect()
        )

        def prepare_table(name: str) -> DataFrame:
            bronze = warehouse.table(BRONZE, name)
            lines = repaired.where(
                F.col("target_table_name") == name
            ).withColumnRenamed("repaired_line", "line")
            parsed = union_all(
                parse_single_lines(
                    lines.where(F.col("file_format") == fmt),
                    without_lineage(bronze.schema),
                    fmt,
                )
                for fmt in formats_by_table[name]
            )
            records = materialize(
                parsed.withColumn("load_timestamp", run.local_time), scratch
            )
            valid_records = records.where(F.col("fault") == NO_FAULT)
            bronze.prepare(valid_records.select(bronze.schema.names), batch_id)
            return valid_records.select(reload_log.schema.names)

        if formats_by_table:
            reload_log.append(
                union_all(
                    map_concurrently(warehouse.spark, prepare_table, formats_by_table)
                ),
                batch_id,
            )
    _complete_reloads(warehouse)


def get_repair_outcomes(warehouse: Warehouse, repairs: DataFrame) -> DataFrame:
    """Return the repair, ``outcome`` and stored bronze row of every record that was ever quarantined.

    ``stored_row`` is the row's values joined with "|". It is null for tables without lineage, whose rows can't be traced.
    """
    reloaded = warehouse.read(AUDIT, RELOADED_RECORDS).withColumn(
        "outcome", F.lit(RELOADED)
    )
    lineage_tables = [
        name
        for name, schema in warehouse.bronze_schemas.items()
        if "source_file" in schema.names
    ]
    bronze_rows = union_all(
        _serialize_bronze_rows(warehouse, name).join(
            reloaded, LINEAGE_SCHEMA.names, "left_semi"
        )
        for name in lineage_tables
    )
    outcome = F.when(F.isnull("repair_id"), UNREPAIRED).otherwise(STILL_REJECTED)
    unresolved = (
        _get_quarantined_records(warehouse)
        .join(_get_latest_repairs(repairs), _RECORD_KEY, "left")
        .withColumn("outcome", outcome)
    )
    outcomes = union_all(
        [
            reloaded.join(
                bronze_rows, ["target_table_name", *LINEAGE_SCHEMA.names], "left"
            ),
            unresolved,
        ]
    )
    return outcomes.select(
        *_RECORD_KEY,
        "target_table_name",
        "repair_id",
        "outcome",
        "stored_row",
        "load_timestamp",
    )


def _serialize_bronze_rows(warehouse: Warehouse, name: str) -> DataFrame:
    df = warehouse.read(BRONZE, name)
    values = F.array(
        [F.col(column).cast("string") for column in without_lineage(df.schema).names]
    )
    stored_row = F.array_join(values, "|", null_replacement="").alias("stored_row")
    return df.select(
        F.lit(name).alias("target_table_name"), *LINEAGE_SCHEMA.names, stored_row
    )


def _get_quarantined_records(warehouse: Warehouse) -> DataFrame:
    rejected = warehouse.read(AUDIT, REJECTED_RECORDS).withColumnRenamed(
        "load_timestamp", "rejected_at"
    )
    versions = rejected.select(
        *_RECORD_KEY, "rejected_at", "target_table_name", "file_format", "header"
    )
    return get_top_row_per_key(versions, _RECORD_KEY, ["rejected_at"])


def _get_latest_repairs(repairs: DataFrame) -> DataFrame:
    order_by = ["repaired_at", "repair_id"]
    return get_top_row_per_key(
        repairs.select(*_RECORD_KEY, *order_by, "repaired_line"), _RECORD_KEY, order_by
    )


def _complete_reloads(warehouse: Warehouse) -> None:
    quarantine, reload_log = (
        warehouse.table(AUDIT, name) for name in (REJECTED_RECORDS, RELOADED_RECORDS)
    )
    quarantine.begin_write()
    if not (batch_ids := reload_log.batches()):
        return
    for batch_id in batch_ids:
        for name in warehouse.bronze_schemas:
            warehouse.table(BRONZE, name).commit(batch_id)
    rejected = quarantine.read()
    reloaded = reload_log.read()
    key_conditions = [rejected[name] == reloaded[name] for name in _RECORD_KEY]
    is_resolved = [
        *key_conditions,
        rejected["load_timestamp"] <= reloaded["rejected_at"],
    ]
    if not rejected.join(reloaded, is_resolved, "left_semi").isEmpty():
        quarantine.rewrite(lambda: rejected.join(reloaded, is_resolved, "left_anti"))
