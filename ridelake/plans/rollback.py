"""Rollback of a faulty load."""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import functions as F

from ridelake.concurrency import map_concurrently
from ridelake.environment import Environment
from ridelake.plans.monthly_cycle import refresh
from ridelake.schemas import AUDIT, BRONZE
from ridelake.sources.table import Table


def withdrawn_table_name(table_name: str) -> str:
    """Return the name of the audit table for a bronze table's rolled-back rows. Append them to bronze to restore."""
    return f"{table_name}_withdrawn"


def roll_back(environment: Environment, load_date: date) -> None:
    """Remove rows loaded on ``load_date`` from all bronze tables with lineage columns, then refresh silver and gold.

    Tables with no matching rows are left unchanged. Rows are backed up before deletion, so an interrupted rollback
    is safe to retry. Source files stay in the load log and are only reloaded if they are resent with changes.
    """
    warehouse = environment.warehouse

    def roll_back_table(name: str) -> None:
        _withdraw_load(
            warehouse.table(BRONZE, name),
            warehouse.table(AUDIT, withdrawn_table_name(name)),
            load_date,
        )

    table_names = [
        name
        for name, schema in warehouse.bronze_schemas.items()
        if "load_timestamp" in schema.names
    ]
    map_concurrently(warehouse.spark, roll_back_table, table_names)
    refresh(warehouse)


def _withdraw_load(bronze_table: Table, backup_table: Table, load_date: date) -> None:
    start, end = (
        F.lit(str(bound)).cast("timestamp_ntz")
        for bound in (load_date, load_date + timedelta(1))
    )
    loaded_on_date = (F.col("load_timestamp") >= start) & (
        F.col("load_timestamp") < end
    )
    bronze_table.begin_write()
    generation = bronze_table.generation()
    faulty_df = bronze_table.read().where(loaded_on_date)
    if faulty_df.isEmpty():
        return
    # Backup batches for the table's current generation come from attempts interrupted before the delete.
    for batch in backup_table.batches(f"{load_date}{generation}-*"):
        faulty_df = faulty_df.exceptAll(backup_table.read_batch(batch))
    backup_table.append(faulty_df, f"{load_date}{generation}-{uuid4().hex}")
    bronze_table.rewrite(
        lambda: bronze_table.read().where(~loaded_on_date | F.isnull("load_timestamp"))
    )
