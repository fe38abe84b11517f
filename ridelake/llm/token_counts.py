"""Count documents and tokens in flat token files, which have no index and delimit documents with a separator.

Files are read in parallel blocks, and each block is scanned for the separator in one vectorized operation.
A prefix sum over the per-block separator counts then numbers the documents and locates the start of any
document that crosses a block boundary, however many blocks it spans.
"""

import math
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.ragged import Batches, Ragged
from ridelake.llm.steps import store
from ridelake.operators.ordered import with_running_total

_BLOCKS_PER_TASK = 16


def list_token_files(
    spark: SparkSession, path: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the URI (``file``) and ``n_bytes`` of files that match a glob, without opening them."""
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("n_bytes")
    )


def index_documents(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 4 << 20
) -> DataFrame:
    """Return each document's ``file``, zero-based ``ordinal`` in that file, ``start``, ``n_tokens`` and ``terminated``.

    ``files`` is the output of :func:`list_token_files`; executors read the files through Arrow's file systems.
    Tokens have the NumPy type ``dtype``. A document ends with ``separator``, which is excluded from ``n_tokens``,
    so two consecutive separators produce an empty document. A document can span multiple blocks, but not files.
    Tokens after a file's last separator form an unterminated document; a trailing partial token is ignored.

    Empty files and rows containing nulls produce no documents, and files listed more than once are deduplicated.
    Extra columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= separator <= np.iinfo(dtype).max or block_tokens < 1:
        raise ValueError(
            f"the separator must fit {dtype}, and a block must hold a token"
        )
    scan_blocks = partial(
        _find_document_boundaries, separator=separator, dtype=np.dtype(dtype)
    )
    schema = "file string, first long, ends array<long>, n_file_tokens long"
    block_ends = store(
        _split_into_blocks(files, np.dtype(dtype).itemsize, block_tokens).mapInArrow(
            scan_blocks, schema
        )
    )

    summaries = block_ends.select(
        "file",
        "first",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    totals = store(
        with_running_total(summaries, ["file"], ["first"], "n_ends", "n_through")
    )
    # The previous document ends in the block whose running count equals this block's starting count.
    previous_blocks = totals.select(
        "file",
        F.col("n_through").alias("n_before"),
        F.col("last_end").alias("earlier_end"),
    )
    numbered = totals.withColumn("n_before", F.col("n_through") - F.col("n_ends"))
    block_offsets = numbered.join(previous_blocks, ["file", "n_before"], "left")

    previous_ends = F.array_prepend("ends", F.coalesce("earlier_end", F.lit(-1)))
    bounds = F.slice(
        F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end")),
        1,
        F.col("n_ends"),
    )
    documents = block_ends.join(block_offsets, ["file", "first"]).select(
        "*", F.posexplode(bounds).alias("nth", "bound")
    )
    return documents.select(
        "file",
        (F.col("n_before") + F.col("nth")).alias("ordinal"),
        (F.col("bound.previous") + 1).alias("start"),
        (F.col("bound.end") - F.col("bound.previous") - 1).alias("n_tokens"),
        (F.col("bound.end") < F.col("n_file_tokens")).alias("terminated"),
    )


def count_tokens(index: DataFrame) -> DataFrame:
    """Return document count, token count and maximum document length per ``file``, plus a grand total (null file)."""
    return index.rollup("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks (``first`` token and ``length``), partitioned evenly regardless of file size."""
    n_file_tokens = F.call_function("div", F.max("n_bytes"), F.lit(token_bytes)).alias(
        "n_file_tokens"
    )
    file_sizes = (
        files.groupBy("file")
        .agg(n_file_tokens)
        .where("file IS NOT NULL AND n_file_tokens > 0")
    )
    block_starts = F.sequence(F.lit(0), F.col("n_file_tokens") - 1, F.lit(block_tokens))
    length = F.least(F.lit(block_tokens), F.col("n_file_tokens") - F.col("first"))
    blocks = store(
        file_sizes.withColumn("first", F.explode(block_starts)).withColumn(
            "length", length
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, math.ceil(blocks.count() / _BLOCKS_PER_TASK))
    )


def _find_document_boundaries(
    batches: Batches, separator: int, dtype: np.dtype
) -> Batches:
    """Yield one row per block that contains a document end. End of file counts as a missing final separator."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        file_system, path = resolve_arrow_path(block["file"])
        with file_system.open_input_file(path) as source:
            content = source.read_at(
                block["length"] * dtype.itemsize, block["first"] * dtype.itemsize
            )
        tokens = np.frombuffer(content, dtype, block["length"])
        ends = block["first"] + np.flatnonzero(tokens == separator)
        if (
            block["first"] + len(tokens) == block["n_file_tokens"]
            and tokens[-1] != separator
        ):
            ends = np.append(ends, block["n_file_tokens"])
        if len(ends):
            row = {
                "file": [block["file"]],
                "first": [block["first"]],
                "ends": Ragged.of([len(ends)], ends).to_lists(),
            }
            yield pa.record_batch(row | {"n_file_tokens": [block["n_file_tokens"]]})
