"""Load staged CSV files into bronze, quarantining rejected records and writing process log entries.

Each file version, identified by its path and content digest, is loaded exactly once. A file redelivered
under the same name is therefore loaded if its content changed and skipped otherwise. The commit protocol
keeps this guarantee even if a load is interrupted:

1. Prepare the accepted records, rejected records and log entries as uncommitted batches beside their tables.
2. Claim the files under the load's name. This is the commit point, after which the load counts as done.
3. Commit the three prepared batches, the log last. If interrupted, the next run completes this step.
"""

from collections.abc import Collection
from contextlib import AbstractContextManager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.concurrency import map_concurrently, run_concurrently
from ridelake.ingest.archive import archive_files, archive_name, get_file_outcomes
from ridelake.ingest.feeds import Feed, get_active_feeds, match_feed_id
from ridelake.ingest.process_log import LOAD_FAILED, build_log_entries, rejected_records
from ridelake.run import Run
from ridelake.schemas import (
    AUDIT,
    BRONZE,
    FEED_CONTROL,
    LOAD_CLAIMS,
    PROCESS_LOG,
    REJECTED_RECORDS,
    without_lineage,
)
from ridelake.session import defaults
from ridelake.sources.csv_formats import (
    NO_FAULT,
    READERS,
    summarize_file_blocks,
    assign_record_numbers,
)
from ridelake.sources.location import Location
from ridelake.sources.scratch import materialize, create_scratch_folder
from ridelake.sources.stage import (
    FILE_VERSION_KEY,
    HIDDEN_FILE_PATTERN,
    Stage,
    find_failed_file,
    split_into_scan_batches,
)
from ridelake.sources.warehouse import Warehouse

# With Spark's default open cost of 4 MB, each task would read at most 32 files and write a tiny output file.
_SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "128k"}


class FileLoader:
    """Loads staged files into a warehouse, as configured in the warehouse's file control table."""

    def __init__(self, warehouse: Warehouse, stage: Stage, run: Run):
        self.warehouse = warehouse
        self.stage = stage
        self.run = run
        self.spark = warehouse.spark
        self.log = warehouse.table(AUDIT, PROCESS_LOG)
        self.claims = warehouse.table(AUDIT, LOAD_CLAIMS)
        self.quarantine = warehouse.table(AUDIT, REJECTED_RECORDS)

    @cached_property
    def feeds(self) -> list[Feed]:
        return get_active_feeds(self.warehouse.read(AUDIT, FEED_CONTROL))

    def load(self, tables: Collection[str] | None = None) -> None:
        """Load and archive new files for the given bronze tables (all by default).

        Feeds load concurrently. A failing feed or file doesn't block the others; its error is raised at the end.
        """
        self.load_feeds(self.prepare(tables))

    def prepare(self, tables: Collection[str] | None = None) -> list[Feed]:
        """Make the target tables readable, recover interrupted loads, and return the feeds for ``tables``."""
        bronze_schemas = self.warehouse.bronze_schemas
        tables = (
            set(bronze_schemas) if tables is None else {name.lower() for name in tables}
        )
        if unknown_tables := tables - set(bronze_schemas):
            raise ValueError(f"unknown bronze tables {sorted(unknown_tables)}")
        for table in (
            self.log,
            self.claims,
            self.quarantine,
            *(self.warehouse.table(BRONZE, name) for name in tables),
        ):
            table.reserve()
        for load_name in self._stopped_loads():
            self._commit(load_name)
        return [feed for feed in self.feeds if feed.table in tables]

    def load_feeds(
        self, feeds: Collection[Feed], streamed: Collection[Feed] = ()
    ) -> None:
        """Like :meth:`load`, for feeds returned by :meth:`prepare`.

        For ``streamed`` feeds, load only the files that a stream never picks up: those that are redelivered,
        hidden from Spark, or empty.
        """
        with create_scratch_folder(
            self.spark
        ) as scratch_dir, self.few_listing_tasks(), defaults(
            self.spark, _SMALL_FILE_CONF
        ):
            listed_df = materialize(self._list(feeds), scratch_dir)
            unclaimed_df = materialize(self._arrivals(listed_df), scratch_dir)
            is_new = F.isnull("status")
            file_counts = dict(
                unclaimed_df.groupBy(F.when(is_new, F.col("metadata_id")))
                .count()
                .collect()
            )
            if file_counts.get(None):
                self.claims.append(
                    unclaimed_df.where(~is_new).select(self.claims.schema.names)
                )

            def load_feed(feed: Feed) -> None:
                batches = split_into_scan_batches(
                    unclaimed_df.where(is_new & (F.col("metadata_id") == feed.id)),
                    file_counts.get(feed.id, 0),
                )
                map_concurrently(
                    self.spark,
                    lambda batch_df: self._load_files(feed, batch_df, feed in streamed),
                    batches,
                )

            try:
                map_concurrently(self.spark, load_feed, feeds)
            finally:
                archive_files(
                    self.stage, self.feeds, listed_df, self._completed_claims()
                )

    def load_lines(self, feed: Feed, raw_lines_df: DataFrame) -> None:
        """Load the feed's new files from a streaming micro-batch of raw lines."""
        with create_scratch_folder(self.spark) as scratch_dir:
            parsed_df, blocks_df = self._parse(feed, raw_lines_df, scratch_dir)
            unclaimed_df = self._arrivals(
                self._list([feed]).join(blocks_df, "stage_path", "left_semi")
            )
            self._store(
                feed,
                materialize(unclaimed_df.where(F.isnull("status")), scratch_dir),
                parsed_df,
                blocks_df,
            )

    def outcomes(self) -> DataFrame:
        """Return the location and outcome of each staged file; see :func:`get_file_outcomes`."""
        self.claims.reserve()
        return get_file_outcomes(self.stage, self.feeds, self._completed_claims())

    def few_listing_tasks(self) -> AbstractContextManager:
        """Limit file listing parallelism, since by default Spark starts one listing task per input file."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        return defaults(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        )

    def _stopped_loads(self) -> list[str]:
        return sorted(self.claims.batches("load-*") - self.log.batches("load-*"))

    def _completed_claims(self) -> DataFrame:
        claims_df = self.claims.read()
        for load_name in self._stopped_loads():
            claims_df = claims_df.join(
                self.claims.read_batch(load_name), FILE_VERSION_KEY, "left_anti"
            )
        return claims_df

    def _list(self, feeds: Collection[Feed]) -> DataFrame:
        listed_df = self.stage.files_in(feed.folder for feed in feeds)
        return listed_df.where(
            match_feed_id(self.feeds, "stage_path").isin([feed.id for feed in feeds])
        )

    def _arrivals(self, listed_df: DataFrame) -> DataFrame:
        """Build claim rows for unclaimed files. ``status`` is set only if the same path and digest were loaded before."""
        claims_df = self.claims.read()
        prior_versions_df = claims_df.groupBy("stage_path").agg(
            F.collect_set(F.struct("digest", "status")).alias("earlier")
        )
        unclaimed_df = self.stage.digests(
            listed_df.join(claims_df, FILE_VERSION_KEY, "left_anti")
        ).join(prior_versions_df, "stage_path", "left")
        duplicate_versions = F.filter(
            "earlier", lambda version: version["digest"] == F.col("digest")
        )
        return unclaimed_df.withColumns(
            {
                "metadata_id": match_feed_id(self.feeds, "stage_path"),
                "status": F.get(duplicate_versions, 0)["status"],
                "archive_name": archive_name(
                    F.exists(
                        "earlier", lambda version: version["status"] != LOAD_FAILED
                    )
                ),
                "is_resent": F.isnotnull("earlier"),
            }
        ).drop("earlier")

    def _load_files(self, feed: Feed, files_df: DataFrame, is_streamed: bool) -> None:
        """Scan and load only the given files. An unreadable file is skipped and left for the next run."""
        paths = [
            path
            for (path,) in files_df.where(F.col("size_bytes") > 0)
            .select("stage_path")
            .collect()
        ]
        with create_scratch_folder(self.spark) as scratch_dir:
            try:
                parsed_df, blocks_df = self._parse(
                    feed, self.stage.lines_of(paths, scratch_dir), scratch_dir
                )
            except Exception as error:
                if failed_path := find_failed_file(error, paths):
                    self._load_files(
                        feed,
                        files_df.where(F.col("stage_path") != failed_path),
                        is_streamed,
                    )
                raise
            if is_streamed:
                streamable_df = files_df.where(
                    ~F.col("is_resent")
                    & ~F.col("stage_path").rlike(HIDDEN_FILE_PATTERN)
                )
                files_df = materialize(
                    files_df.subtract(
                        streamable_df.join(blocks_df, "stage_path", "left_semi")
                    ),
                    scratch_dir,
                )
            self._store(feed, files_df, parsed_df, blocks_df)

    def _parse(
        self, feed: Feed, raw_lines_df: DataFrame, scratch_dir: Location
    ) -> tuple[DataFrame, DataFrame]:
        """Return the parsed lines and their file block summaries, both materialized."""
        parsed_df = materialize(
            READERS[feed.format](raw_lines_df, self._fields(feed), scratch_dir),
            scratch_dir,
        )
        blocks_df = summarize_file_blocks(parsed_df).withColumn(
            "stage_path", self.stage.path_of("file_uri", scratch_dir)
        )
        return parsed_df, materialize(blocks_df, scratch_dir)

    def _store(
        self,
        feed: Feed,
        files_df: DataFrame,
        parsed_df: DataFrame,
        blocks_df: DataFrame,
    ) -> None:
        """Prepare, claim and commit a single load of the files in ``files_df``."""
        load_name = f"load-{feed.table}-{uuid4().hex}"
        bronze_table = self.warehouse.table(BRONZE, feed.table)
        source_files_df, blocks_df = (
            df.withColumnRenamed("stage_path", "source_file")
            for df in (files_df, blocks_df)
        )
        records_df = assign_record_numbers(
            parsed_df, blocks_df.join(source_files_df, "source_file", "left_semi")
        )
        records_df = records_df.withColumn("load_timestamp", self.run.local_time)
        blocks_df = source_files_df.select("source_file").join(
            blocks_df, "source_file", "left"
        )
        accepted_df = records_df.where(F.col("fault") == NO_FAULT).select(
            bronze_table.schema.names
        )
        rejected_df = rejected_records(records_df, feed, self._fields(feed))
        *_, log_batch = run_concurrently(
            self.spark,
            lambda: bronze_table.prepare(accepted_df, load_name),
            lambda: self.quarantine.prepare(rejected_df, load_name),
            lambda: self.log.prepare(
                build_log_entries(blocks_df, rejected_df, feed.table, self.run),
                load_name,
            ),
        )
        claims_df = files_df.drop("status").join(
            log_batch.read().selectExpr("file_name AS stage_path", "status"),
            "stage_path",
        )
        self.claims.append(claims_df.select(self.claims.schema.names), load_name)
        self._commit(load_name)

    def _commit(self, load_name: str) -> None:
        for table in (
            self.warehouse.table(BRONZE, load_name.split("-")[1]),
            self.quarantine,
            self.log,
        ):
            table.commit(load_name)

    def _fields(self, feed: Feed) -> StructType:
        return without_lineage(self.warehouse.bronze_schemas[feed.table])
