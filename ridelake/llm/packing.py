"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

The plan is computed from a histogram of piece lengths (see ``packing_plan``), which has at most as many rows as
a sequence has tokens. Each piece is then assigned a position by its rank among pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.llm.documents import sanitize_text
from ridelake.llm.packing_plan import Placement, plan_packing
from ridelake.llm.ragged import Batches, Ragged, slice_batches
from ridelake.llm.steps import store
from ridelake.llm.tokenization import SLICE_BYTES, SharedTokenizer
from ridelake.operators.ordered import with_running_total


def tokenize_and_split(
    documents: DataFrame, tokenizer: SharedTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``,
    and its token ``ids`` as little-endian uint32. A null, empty or blank text yields one piece containing only
    ``end_id``. Document ids may be null, and duplicate rows each get their own pieces. Extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, SLICE_BYTES, "text"):
            encoded = tokenizer.encode(batch["text"])
            with_eos = Ragged.of(
                encoded.lengths + 1,
                np.insert(encoded.values, encoded.offsets[1:], end_id),
            )
            piece_counts = -(-with_eos.lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = (
                np.arange(len(doc_index))
                - (np.cumsum(piece_counts) - piece_counts)[doc_index]
            )
            start = piece_index * capacity
            ids = Ragged.of(
                np.minimum(with_eos.lengths[doc_index] - start, capacity),
                with_eos.values.astype("<u4", copy=False),
            )
            columns = [
                batch["doc_id"].take(doc_index),
                piece_index.astype(np.int32),
                start,
                ids.lengths,
                ids.to_binary(),
            ]
            yield pa.record_batch(columns, schema.names)

    texts = documents.select("doc_id", sanitize_text().alias("text"))
    schema = StructType(
        [
            texts.schema[0],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite each piece's ``sequence_id`` (contiguous from 0) and its ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns pass through.
    Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so each sequence mixes sources.
    Duplicate rows are placed separately. Empty input gives empty output.
    """
    sort_columns = [
        F.xxhash64("doc_id", "piece").alias("draw"),
        F.monotonically_increasing_id().alias("row_id"),
    ]
    rows = store(
        pieces.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), *sort_columns
        )
    )
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    placements = plan_packing(
        dict(rows.groupBy(length_or_zero).count().collect()), capacity
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )

    ranked = with_running_total(
        rows.drop("row"), ["length"], ["draw", "row_id"], F.lit(1), "rank"
    )
    item_index = F.col("rank") - 1 - F.col("first_rank")
    assignments = (
        ranked.join(F.broadcast(plan), "length")
        .where(item_index.between(0, F.col("items") - 1))
        .select(
            "row_id",
            (
                F.col("first_bin")
                + F.call_function("div", item_index, F.col("per_bin"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + item_index % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        rows.join(assignments, "row_id").select(packed_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` (encoded as for a piece) and ``pieces`` metadata."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
