"""Incremental replication of bronze tables to their silver mirrors."""

from collections.abc import Iterable

from ridelake.concurrency import map_concurrently
from ridelake.schemas import BRONZE, BRONZE_SCHEMAS
from ridelake.sources.warehouse import Warehouse
from ridelake.streaming.incremental import for_each_delivery, maintained


def refresh_mirror(warehouse: Warehouse, name: str) -> None:
    """Append a bronze table's new rows to its mirror exactly once, or do a full reload if the table was replaced."""
    bronze = warehouse.table(BRONZE, name)
    mirror = warehouse.mirror(name)
    with maintained(mirror, mirror.schema, [bronze]) as (silver, state_dir):
        for_each_delivery(
            bronze.stream(),
            state_dir,
            lambda batch_df, batch_id: silver.append(batch_df, str(batch_id)),
        )


def refresh_silver(
    warehouse: Warehouse, tables: Iterable[str] = tuple(BRONZE_SCHEMAS)
) -> None:
    """Refresh the mirrors of the given tables (all by default) concurrently."""
    map_concurrently(
        warehouse.spark, lambda name: refresh_mirror(warehouse, name), tables
    )
