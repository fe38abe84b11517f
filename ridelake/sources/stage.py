"""The staging area: the directory tree where inbound files land before loading and are later archived.

A file is identified by its ``stage_path``, relative to the stage root, and a *file version* by that
path, its size and its modification time. Contents are read in splits by Spark's text source. Listing,
hashing and moving run on executors through PyArrow file systems, because Spark's file sources can't
move files and skip empty or hidden ones.
"""

import hashlib
import math
import re
import shutil
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.session import file_stream_options
from ridelake.sources.location import Location

Batches = Iterator[pa.RecordBatch]

FILE_VERSION_KEY = ["stage_path", "size_bytes", "modified_ns"]
# Paths that Spark's file sources skip as hidden or still being written.
HIDDEN_FILE_PATTERN = r"/[._][^/]*$|\._COPYING_$"

# Each directory at this depth, such as <stage>/inbound/<feed>/, is listed recursively by a single task.
_LISTING_DEPTH = 3
_FILES_PER_BATCH, _FILES_PER_SCAN = 10_000, 20_000
# Files are hashed in parallel in blocks of this size. Digests from different block sizes are not comparable.
_DIGEST_BLOCK_BYTES = 64 << 20
# Temporary directory, outside the feed directories, where files are written before being renamed into place.
_IN_PROGRESS_SUFFIX = ".unfinished"
# Inbound files have no Hadoop checksum files, and the checksum lookup fails on file names containing a colon.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class Stage:
    """A staging area at ``root``. Producers must publish files atomically, by writing elsewhere and renaming."""

    root: Location

    def files_in(self, folders: Iterable[str]) -> DataFrame:
        """List files non-recursively as ``FILE_VERSION_KEY`` columns. Each folder must end in a slash."""
        folders = sorted(set(folders))
        return self._list(
            self._dealt_out(folders, "folder").withColumn("recursive", F.lit(False))
        )

    def all_files(self) -> DataFrame:
        """Like :meth:`files_in`, but list the whole stage recursively, including archived files."""
        uri = self._arrow_uri

        def discover_folders(_: Batches) -> Batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            folders = [""]
            for depth in range(_LISTING_DEPTH + 1):
                at_max_depth = depth == _LISTING_DEPTH
                if folders:
                    yield pa.record_batch(
                        {"folder": folders, "recursive": [at_max_depth] * len(folders)}
                    )
                folders = [
                    f"{folder}{entry.base_name}/"
                    for folder in ([] if at_max_depth else folders)
                    for entry in fs.get_file_info(
                        arrow_fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
                    )
                    if entry.type == arrow_fs.FileType.Directory
                ]

        spark = self.root.spark
        folders_df = spark.range(1, numPartitions=1).mapInArrow(
            discover_folders, "folder string, recursive boolean"
        )
        return self._list(folders_df.repartition(self._cores))

    def digests(self, files_df: DataFrame) -> DataFrame:
        """Compute a content ``digest`` for each file version, or null if the file can't be read."""
        uri = self._arrow_uri
        block_bytes = _DIGEST_BLOCK_BYTES

        def hash_blocks(batches: Batches) -> Batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)

            def hash_block(block: dict) -> str | None:
                with (
                    suppress(OSError),
                    fs.open_input_file(f"{root}/{block['stage_path']}") as source,
                ):
                    length = min(block_bytes, block["size_bytes"] - block["start"])
                    return hashlib.sha256(
                        source.read_at(length, block["start"])
                    ).hexdigest()
                return None

            for batch in batches:
                yield batch.append_column(
                    "digest", pa.array(map(hash_block, batch.to_pylist()), pa.string())
                )

        offsets = F.sequence(
            F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(block_bytes)
        )
        blocks_df = files_df.select(
            *FILE_VERSION_KEY, F.explode(offsets).alias("start")
        ).repartition(self._cores)
        hashed_blocks_df = blocks_df.mapInArrow(
            hash_blocks, blocks_df.schema.toNullable().add("digest", "string")
        )
        concatenated_digests = F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "digest")))["digest"], ""
        )
        digest = F.when(
            F.count("digest") == F.count("*"), F.sha2(concatenated_digests, 256)
        )
        return hashed_blocks_df.groupBy(FILE_VERSION_KEY).agg(digest.alias("digest"))

    def lines_of(self, paths: Collection[str], scratch: Location) -> DataFrame:
        """Read the raw lines (``value``) of exactly these files, with ``file_uri`` and ``block_start``.

        Files that Spark would skip as hidden are first copied to ``scratch`` by executors and read from there.
        """
        spark = self.root.spark
        if not paths:
            return spark.createDataFrame(
                [], "file_uri string, block_start bigint, value string"
            ).limit(0)
        copy_paths = {
            path: _readable_copy_path(path)
            for path in paths
            if re.search(HIDDEN_FILE_PATTERN, path)
        }
        if copy_paths:
            self._copy(copy_paths, Stage(scratch))
        input_paths = [
            (
                scratch / copy_paths[path] if path in copy_paths else self.root / path
            ).path
            for path in paths
        ]
        return _with_file_metadata(
            spark.read.options(**self._text_options, __globPaths__=False).text(
                input_paths
            )
        )

    def arriving_lines(self, folder: str, name_glob: str) -> DataFrame:
        """Like :meth:`lines_of`, but stream the files directly in ``folder`` that match ``name_glob``.

        The stream processes each file name only once and skips paths matching ``HIDDEN_FILE_PATTERN``.
        """
        location = self.root / folder
        spark = self.root.spark
        reader = spark.readStream.options(
            **self._text_options, **file_stream_options(spark)
        )
        lines_df = reader.text(location.literal_glob, pathGlobFilter=name_glob)
        is_direct_child = F.col("_metadata.file_path") == F.concat(
            F.lit(f"{location.uri}/"), "_metadata.file_name"
        )
        return _with_file_metadata(lines_df.where(is_direct_child))

    def path_of(self, file_uri: str, scratch: Location) -> Column:
        """Convert a ``file_uri`` column to stage paths. ``scratch`` must be the one used to read the lines."""

        def relative_to(folder: Location) -> Column:
            encoded_path = F.substr(file_uri, F.lit(len(folder.uri) + 2))
            return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

        is_copy = F.col(file_uri).startswith(f"{scratch.uri}/")
        return F.when(
            is_copy, F.regexp_replace(relative_to(scratch), r"/[^/]*\z", "")
        ).otherwise(relative_to(self.root))

    def move(self, moves_df: DataFrame) -> None:
        """Move each file version to its ``target_path``, unless the file has changed or the target exists.

        If several files share a target, only the first in ``stage_path`` order is moved.
        """
        uri = self._arrow_uri

        def move_files(batches: Batches) -> Batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            for batch in batches:
                for move in batch.to_pylist():
                    source = f"{root}/{move['stage_path']}"
                    target = f"{root}/{move['target_path']}"
                    source_info, target_info = fs.get_file_info([source, target])
                    is_unchanged = (source_info.size, source_info.mtime_ns) == (
                        move["size_bytes"],
                        move["modified_ns"],
                    )
                    if is_unchanged and target_info.type == arrow_fs.FileType.NotFound:
                        fs.create_dir(target.rpartition("/")[0])
                        fs.move(source, target)
            yield from ()

        moves_df = moves_df.select(
            _validate_stage_path("stage_path"),
            _validate_stage_path("target_path"),
            "size_bytes",
            "modified_ns",
        )
        _run_tasks(
            moves_df.repartition(self._cores, "target_path").sortWithinPartitions(
                "stage_path"
            ),
            move_files,
        )

    def unpack(self, files_df: DataFrame, overwrite: bool = False) -> None:
        """Write each row's ``file_bytes`` to a file at its ``stage_path``.

        Existing files are skipped unless ``overwrite`` is set.
        """
        uri = self._arrow_uri

        def write_files(batches: Batches) -> Batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            fs.create_dir(f"{root}/{_IN_PROGRESS_SUFFIX}")
            for batch in batches:
                for path, content in zip(
                    batch["stage_path"].to_pylist(), batch["file_bytes"]
                ):
                    target = f"{root}/{path}"
                    temp_path = f"{root}/{_IN_PROGRESS_SUFFIX}/{uuid4().hex}"
                    if overwrite or not fs.get_file_info(target).is_file:
                        fs.create_dir(target.rpartition("/")[0])
                        with fs.open_output_stream(temp_path, compression=None) as sink:
                            sink.write(content.as_buffer())
                        fs.move(temp_path, target)
            yield from ()

        _run_tasks(
            files_df.select(_validate_stage_path("stage_path"), "file_bytes"),
            write_files,
        )

    def _copy(self, target_paths: dict[str, str], target_stage: "Stage") -> None:
        uris = self._arrow_uri, target_stage._arrow_uri

        def copy_files(batches: Batches) -> Batches:
            (source_fs, source_root), (target_fs, target_root) = map(
                arrow_fs.FileSystem.from_uri, uris
            )
            for path in (
                path for batch in batches for path in batch["stage_path"].to_pylist()
            ):
                target = f"{target_root}/{target_paths[path]}"
                target_fs.create_dir(target.rpartition("/")[0])
                with (
                    source_fs.open_input_stream(
                        f"{source_root}/{path}", compression=None
                    ) as source,
                    target_fs.open_output_stream(
                        temp_path := f"{target}.{uuid4().hex}", compression=None
                    ) as sink,
                ):
                    shutil.copyfileobj(source, sink)
                target_fs.move(temp_path, target)
            yield from ()

        _run_tasks(self._dealt_out(list(target_paths), "stage_path"), copy_files)

    def _list(self, folders_df: DataFrame) -> DataFrame:
        uri = self._arrow_uri
        files_per_batch = _FILES_PER_BATCH

        def list_folders(batches: Batches) -> Batches:
            fs, root = arrow_fs.FileSystem.from_uri(uri)
            pending = [
                (f"{root}/{row['folder']}", row["recursive"])
                for batch in batches
                for row in batch.to_pylist()
            ]
            while pending:
                folder, recursive = pending.pop()
                entries = fs.get_file_info(
                    arrow_fs.FileSelector(folder, allow_not_found=True)
                )
                if recursive:
                    pending += [
                        (entry.path, True)
                        for entry in entries
                        if entry.type == arrow_fs.FileType.Directory
                    ]
                for start in range(0, len(entries), files_per_batch):
                    if files := [
                        entry
                        for entry in entries[start : start + files_per_batch]
                        if entry.is_file
                    ]:
                        yield pa.record_batch(
                            {
                                "stage_path": [
                                    entry.path.removeprefix(f"{root}/")
                                    for entry in files
                                ],
                                "size_bytes": [entry.size for entry in files],
                                "modified_ns": [entry.mtime_ns for entry in files],
                            }
                        )

        return folders_df.mapInArrow(
            list_folders, "stage_path string, size_bytes bigint, modified_ns bigint"
        )

    def _dealt_out(self, values: list[str], name: str) -> DataFrame:
        index_df = self.root.spark.range(
            len(values), numPartitions=min(len(values), self._cores) or 1
        )
        return index_df.select(
            F.get(F.lit(values).cast("array<string>"), F.col("id").cast("int")).alias(
                name
            )
        )

    @property
    def _cores(self) -> int:
        return self.root.spark.sparkContext.defaultParallelism

    @property
    def _text_options(self) -> dict[str, str]:
        # Recursive lookup disables partition inference from directory names.
        options = {"lineSep": "\n", "recursiveFileLookup": "true"}
        return options | (
            _NO_LOCAL_CHECKSUM_OPTIONS if self.root.uri.startswith("file:") else {}
        )

    @property
    def _arrow_uri(self) -> str:
        return re.sub(r"^s3[an]:", "s3:", quote(unquote(self.root.uri), safe=":/@"))


def split_into_scan_batches(files_df: DataFrame, n_files: int) -> list[DataFrame]:
    """Hash files into batches to limit the paths per scan, because Spark plans a scan from its full path list."""
    n_buckets = math.ceil(n_files / _FILES_PER_SCAN)
    return [
        files_df.where(F.pmod(F.xxhash64("stage_path"), n_buckets) == bucket)
        for bucket in range(n_buckets)
    ]


def find_failed_file(error: Exception, paths: Iterable[str]) -> str | None:
    """Return the stage path that a ``FAILED_READ_FILE`` error refers to, or None if there is no match."""
    match = re.search(r"FAILED_READ_FILE\S* .*? file (\S+)\.(?:\s|$)", str(error))
    failed_uri = unquote(match[1]) if match else ""
    return next(
        (
            path
            for path in paths
            if failed_uri.endswith((f"/{path}", f"/{_readable_copy_path(path)}"))
        ),
        None,
    )


def _readable_copy_path(path: str) -> str:
    """Return a non-hidden path that embeds the original. The extension is kept because it selects the codec."""
    return f"{path}/copy{PurePosixPath(path).suffix.removesuffix('._COPYING_')}"


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS block_start",
        "value",
    )


def _validate_stage_path(column: str) -> Column:
    """Return the path column, failing the job on a ``..`` segment to prevent path traversal."""
    has_traversal = F.col(column).rlike(r"(\A|/)\.\.(/|\z)")
    error = F.raise_error(F.concat(F.lit("path leads out of the stage: "), column))
    return F.when(has_traversal, error).otherwise(F.col(column)).alias(column)


def _run_tasks(df: DataFrame, task: Callable[[Batches], Batches]) -> None:
    df.mapInArrow(task, "done boolean").write.format("noop").mode("append").save()
