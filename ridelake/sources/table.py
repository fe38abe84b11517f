"""Parquet-backed tables, written so that every job can be safely rerun.

New rows are staged in ``<table>.aside`` and then renamed into place, so like Spark's streaming
checkpoints a table relies on atomic renames. Data replaced by a swap is retained in
``<table>.aside/replaced``. Only one writer may overwrite a table at a time; appends may run concurrently.
"""

import threading
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.months import month_partition
from ridelake.session import file_stream_options, max_rows_per_task
from ridelake.sources.location import Location, OwnFolder

_PARTITION = "calendar_month"
_BATCH = "append_batch"
_GENERATION_PREFIX = "_generation-"
_NEXT, _NEXT_MONTHS = "next", "next-months"
# Jobs run in concurrent threads, which must not race to complete a swap or create a generation marker.
_FOLDER_LOCK = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``location``. Declaring a ``schema`` avoids schema inference on read.

    If ``appended_by_month_of`` names a date column, each appended batch is partitioned by its month.
    """

    location: Location
    schema: StructType | None = None
    read_only: bool = False
    appended_by_month_of: str | None = None

    def exists(self) -> bool:
        return self.location.exists() or (self._aside / _NEXT).exists()

    def read(self) -> DataFrame:
        """Read the table, using the declared schema if there is one."""
        return self._scan(self.schema, recursive=True)

    def read_as_stored(self) -> DataFrame:
        """Read the table with its stored columns, types and tags, or the declared schema if it has no files yet."""
        try:
            return self._scan(None, recursive=True)
        except AnalysisException as error:
            if self.schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read()

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the given partitions of a table that is partitioned by month."""
        df = self._scan(self.schema, recursive=False)
        if _PARTITION in df.columns:
            return df.where(F.col(_PARTITION).isin(*months)).drop(_PARTITION, _BATCH)
        if self.appended_by_month_of:
            return self.read().where(
                month_partition(self.appended_by_month_of).isin(*months)
            )
        return df.where(F.lit(False))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows appended under ``batch_id`` since the table was last rewritten."""
        return Table(self._batch(batch_id), self.schema, read_only=True).read()

    def stream(self, **options) -> DataFrame:
        """Return a streaming DataFrame over the files added to the table."""
        spark = self.location.spark
        reader = spark.readStream.schema(self.schema or self.read_as_stored().schema)
        reader = reader.options(
            recursiveFileLookup=True, **file_stream_options(spark), **options
        )
        return reader.parquet(self.location.literal_glob)

    def generation(self) -> str:
        """Return a version token that is stable across appends and changes when any writer replaces the table.

        The token is the name of a hidden marker in the table directory, which a Spark overwrite deletes.
        """
        if self.read_only:
            return f"{self.location.path}@{self.location.modified_at()}"
        if self._aside.names(f"{_NEXT}*"):
            raise self._unfinished()
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location.path}")
        with _FOLDER_LOCK:
            if not self.location.names(f"{_GENERATION_PREFIX}*"):
                (self.location / f"{_GENERATION_PREFIX}{uuid4().hex}").make_folder()
        return self.location.names(f"{_GENERATION_PREFIX}*")[0]

    def batches(self, pattern: str = "*") -> set[str]:
        """Return the IDs of the appended batches that match a glob."""
        return {
            name.removeprefix(f"{_BATCH}=")
            for name in self.location.names(f"{_BATCH}={pattern}")
        }

    def reserve(self) -> None:
        """Create the table directory, so that a table with a declared schema reads as empty until it has rows."""
        if not self.location.exists():
            self.begin_write()
            self.location.make_folder()

    def create(self, schema: StructType | None = None, replace: bool = False) -> None:
        """Create an empty table. An existing table is left unchanged unless ``replace`` is set."""
        self.begin_write()
        if replace or not self.exists():
            self._write(self._no_rows(schema or self.schema))

    def overwrite(self, df: DataFrame, by_month_of: Column | str | None = None) -> None:
        """Overwrite the table in place and discard its batch IDs. Use only for data that can be recomputed."""
        self.begin_write()
        if self.appended_by_month_of:
            self._write(
                df.withColumn(_BATCH, F.lit("whole")), self.appended_by_month_of
            )
        else:
            self._write(df, by_month_of)
        if not self.location.names("[!_.]*"):
            self._write(self._no_rows(df.schema))

    def overwrite_months(self, df: DataFrame, by_month_of: Column | str) -> None:
        """Overwrite only the month partitions present in ``df`` (dynamic partition overwrite)."""
        self.begin_write()
        self._write(df, by_month_of, keep_other_months=True)

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Append ``df`` atomically and return the batch ID. Appending an existing batch ID is a no-op."""
        self.begin_write()
        attempt_id = uuid4().hex
        batch_id = batch_id or attempt_id
        if not self._batch(batch_id).exists():
            self.prepare(df, attempt_id).location.rename(self._batch(batch_id))
        return batch_id

    def prepare(self, df: DataFrame, batch_id: str) -> "Table":
        """Stage a batch under a new ID without committing it, so that several tables can commit together."""
        self.begin_write()
        draft = self.draft(batch_id)
        draft._write(df, self.appended_by_month_of, mode="errorifexists")
        return draft

    def commit(self, batch_id: str) -> None:
        """Commit the batch prepared under ``batch_id``, if there is one."""
        if (prepared_dir := self.draft(batch_id).location).exists():
            self.begin_write()
            prepared_dir.rename(self._batch(batch_id))

    def draft(self, name: str) -> "Table":
        """Return a staging table with the same settings that is not visible to readers of this table."""
        return replace(self, location=self._aside / "drafts" / name)

    def swap_in(self, draft: "Table") -> None:
        """Replace the table with a completed draft. Readers see the old rows until the swap."""
        self.begin_write()
        draft.location.rename(self._aside / _NEXT)
        self.begin_write()

    def rewrite(
        self, compute: Callable[[], DataFrame], by_month_of: Column | str | None = None
    ) -> None:
        """Safely replace data that can't be recomputed: the whole table, or only the month partitions returned.

        ``compute`` may read the table itself. Its result is written once to a staging directory and then
        swapped in, so a failed write changes nothing. Batch IDs are preserved, so appends stay idempotent.
        """
        self.begin_write()
        df = compute()
        draft_dir = OwnFolder(self._aside / "drafts", uuid4().hex)
        draft = replace(self, location=draft_dir)
        try:
            draft.overwrite(df, by_month_of)
        except Exception:
            draft_dir.remove()
            raise
        for batch_id in self.batches():
            draft._batch(batch_id).make_folder()
        draft_dir.rename(self._aside / (_NEXT if by_month_of is None else _NEXT_MONTHS))
        self.begin_write()

    def begin_write(self) -> None:
        """Check that the table is writable and complete any pending or interrupted swap."""
        if self.read_only:
            raise PermissionError(f"{self.location.path} is mounted read-only")
        with _FOLDER_LOCK:
            for name in self._aside.names(f"{_NEXT}*"):
                self._swap(self._aside / name, by_month=name == _NEXT_MONTHS)

    def _swap(self, staged_dir: Location, by_month: bool) -> None:
        backup_dir = (
            self._aside
            / "replaced"
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        for partition in staged_dir.names(f"{_PARTITION}=*") if by_month else [""]:
            if (self.location / partition).exists():
                (self.location / partition).rename(backup_dir / partition)
            (staged_dir / partition).rename(self.location / partition)
        if by_month:
            staged_dir.rename(backup_dir / "_applied")

    def _unfinished(self) -> RuntimeError:
        return RuntimeError(
            f"a rewrite of {self.location.path} is unfinished; run its job again"
        )

    @property
    def _aside(self) -> Location:
        return Location(self.location.spark, f"{self.location.path}.aside")

    def _batch(self, name: str) -> Location:
        return self.location / f"{_BATCH}={name}"

    def _write(
        self,
        df: DataFrame,
        by_month_of: Column | str | None = None,
        keep_other_months: bool = False,
        mode: str = "overwrite",
    ) -> None:
        writer = df.write
        if by_month_of is not None:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            monthly_df = df.withColumn(_PARTITION, month_partition(by_month_of)).hint(
                "rebalance", _PARTITION
            )
            writer = monthly_df.write.partitionBy(
                [name for name in (_BATCH, _PARTITION) if name in monthly_df.columns]
            )
            writer = writer.option(
                "partitionOverwriteMode", "dynamic" if keep_other_months else "static"
            )
        # Readers can't split a Parquet row group, so keep row groups well below the per-task row limit.
        writer = writer.option(
            "parquet.block.row.count.limit",
            max(max_rows_per_task(df.sparkSession) // 2, 1),
        )
        writer.parquet(self.location.path, mode=mode)

    def _scan(self, schema: StructType | None, recursive: bool) -> DataFrame:
        pending_swaps = [] if self.read_only else self._aside.names(f"{_NEXT}*")
        if _NEXT_MONTHS in pending_swaps:
            raise self._unfinished()
        path = (self._aside / _NEXT if pending_swaps else self.location).literal_glob
        reader = self.location.spark.read.option("recursiveFileLookup", recursive)
        return (reader.schema(schema) if schema else reader).parquet(path)

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.location.spark.createDataFrame([], schema).where(F.lit(False))
