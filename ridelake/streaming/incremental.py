"""Shared helpers for the incremental jobs.

A job stores its checkpoint and subtotals in a hidden directory inside its target table, so they are
dropped together with the table. A micro-batch may be replayed after a restart. This is safe because the
writes are idempotent: jobs only append subtotals keyed by batch ID and overwrite months from those subtotals.
"""

import hashlib
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.months import month_partition
from ridelake.operators.month_filters import collect_distinct_months
from ridelake.sources.location import Location
from ridelake.sources.table import Table

# Use RocksDB to keep unbounded state on disk instead of on the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# PySpark initializes its callbacks on the first foreachBatch call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


@contextmanager
def maintained(
    target: Table, schema: StructType, sources: Iterable[Table], *state_keys: str
) -> Iterator[tuple[Table, Location]]:
    """Yield the output table and state directory for the job that derives ``target`` from ``sources``.

    State is valid only while the sources are append-only and the additional ``state_keys`` are unchanged.
    Otherwise, and on the first run, the job does a full rebuild in a staging table that replaces the target
    when the block exits. Until then readers see the old rows. An interrupted rebuild resumes on restart.
    """
    target.begin_write()
    state_signature = "\n".join(
        [*(source.generation() for source in sources), *state_keys]
    )
    state_id = hashlib.sha256(state_signature.encode()).hexdigest()[:16]
    table = (
        target
        if (target.location / f"_state-{state_id}").exists()
        else target.draft(state_id)
    )
    state_dir = table.location / f"_state-{state_id}"
    if not state_dir.exists():
        table.create(schema, replace=True)
        state_dir.make_folder()
    yield table, state_dir
    if table is not target:
        target.swap_in(table)


def for_each_delivery(
    stream: DataFrame,
    state_dir: Location,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its ID, until the stream has caught up."""
    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=(state_dir / "checkpoint").path
    ).awaitTermination()


def append_batch_idempotently(
    table: Table, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a micro-batch unless an earlier attempt already wrote it, and return the stored rows."""
    if table.batches(str(batch_id)):
        # Spark commits streaming state only when the rows are computed, so a replay must compute them too.
        batch_df.write.format("noop").mode("append").save()
    return table.read_batch(table.append(batch_df, str(batch_id)))


def add_daily_subtotals(
    state_dir: Location, subtotals: DataFrame, batch_id: int
) -> DataFrame | None:
    """Idempotently append a micro-batch's subtotals, partitioned by the month of their ``date``.

    Returns the subtotals of all batches so far for the affected months, or ``None`` if no month is affected.
    """
    table = Table(
        state_dir / "subtotals", subtotals.schema, appended_by_month_of="date"
    )
    months = collect_distinct_months(
        append_batch_idempotently(table, subtotals, batch_id), month_partition("date")
    )
    return table.read_months(months) if months else None


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every duplicate of a row to the same task, whereas an aggregation combines
    them before the shuffle. A row is new if it was first and last seen in the same micro-batch.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    distinct_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return distinct_df.where("_is_new").drop("_is_new")
