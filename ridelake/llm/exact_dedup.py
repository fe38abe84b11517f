"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries. Each distinct chunk gets an identifier that is checked
against its bytes for collisions, and each text is represented by its *recipe*, the ordered list of its
chunk identifiers. Equal recipes imply equal texts. Only bounded-size chunks are shuffled, once and after
map-side aggregation; all grouping and joining uses recipes, which are hundreds of times shorter than texts.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.documents import document_key, filter_kept_documents, sanitize_text
from ridelake.llm.steps import store
from ridelake.operators.joins import skew_aware_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MIN_CHUNK_BYTES, _MAX_CHUNK_BYTES = 1024, 16384
_ANCHOR_BYTES = 5


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each row.

    Texts are duplicates if they match after removing ASCII whitespace; ``text_sha256`` hashes that normalized
    form. Each group keeps the text with the most code points, breaking ties by smallest id (nulls last).
    Exactly one row per group is ``kept``, even if rows are identical. Null, empty and blank texts form one
    group. Long texts are not truncated. Extra columns are ignored, and empty input gives empty output.

    Lowering ``fingerprint_bits`` causes more hash collisions, which is slower but never changes the result.
    """
    columns = [
        "document.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "n_chunks",
    ]
    return _mark_duplicates(documents, fingerprint_bits).select(columns)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return filter_kept_documents(documents, _mark_duplicates(documents, 64))


def content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks of about 2 KB whose boundaries are stable under edits elsewhere.

    A chunk ends after an anchor: five bytes that each fall in a fixed, pseudo-random quarter of all byte values.
    """
    anchor_pattern = "".join(
        _byte_class_pattern(position) for position in range(_ANCHOR_BYTES)
    )
    chunk_pattern = rf"(?s).{{{_MIN_CHUNK_BYTES},{_MAX_CHUNK_BYTES - _ANCHOR_BYTES}}}?{anchor_pattern}|.{{1,{_MAX_CHUNK_BYTES}}}"
    # Latin-1 maps each byte to one character, so the regex matches bytes regardless of the text's language.
    chunks = F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(chunk_pattern), 0
    )
    return F.transform(chunks, lambda chunk: F.encode(chunk, "ISO-8859-1"))


def _byte_class_pattern(position: int) -> str:
    """Build a regex class matching one of every four consecutive byte values, so all alphabets are covered evenly."""
    digest = hashlib.sha512(bytes([position])).digest()
    return (
        "["
        + "".join(rf"\x{4 * i + byte % 4:02x}" for i, byte in enumerate(digest))
        + "]"
    )


def _mark_duplicates(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    recipes = _build_chunk_recipes(documents, fingerprint_bits)
    doc_id = F.col("document.doc_id")
    sort_key = F.struct(-F.col("n_chars"), doc_id.isNull(), doc_id, "row_id")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("group_size")
    )
    return skew_aware_join(recipes, groups, "recipe").withColumns(
        {
            "keep_id": F.col("first.doc_id"),
            "kept": F.col("first.row_id") == F.col("row_id"),
            "n_chunks": F.size("recipe.fingerprints"),
        }
    )


def _build_chunk_recipes(documents: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Compute each row's ``recipe``: its chunk fingerprints, plus ranks that disambiguate any collisions."""
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 1 to 64 bits")

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    normalized_text = sanitize_text()
    for character in _WHITE_SPACE:
        normalized_text = F.replace(normalized_text, F.lit(character))
    texts = documents.select(
        document_key(),
        F.length(sanitize_text()).alias("n_chars"),
        normalized_text.alias("squeezed"),
    )
    chunks = content_defined_chunks(F.col("squeezed"))
    text_sha256 = F.sha2("squeezed", 256).alias("text_sha256")

    row_id = F.monotonically_increasing_id().alias("row_id")
    fingerprints = F.transform(chunks, hash_chunk).alias("fingerprints")
    rows = store(texts.select("document", "n_chars", text_sha256, fingerprints, row_id))
    occurrences = texts.select(text_sha256, "squeezed").select(
        "text_sha256", F.posexplode(chunks).alias("place", "chunk")
    )
    variants = store(
        _resolve_fingerprint_collisions(
            occurrences.withColumn("fingerprint", hash_chunk(F.col("chunk")))
        )
    )
    return rows.join(variants, "text_sha256", "left").withColumn(
        "recipe", F.struct("fingerprints", "variants")
    )


def _resolve_fingerprint_collisions(occurrences: DataFrame) -> DataFrame:
    """Detect collisions by comparing bytes, and return the position and rank of each text's colliding chunks."""
    chunks_by_fingerprint = occurrences.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("chunk")).alias("chunks")
    )
    collisions = store(chunks_by_fingerprint.where(F.size("chunks") > 1))
    variant = F.struct(
        "place", F.array_position("chunks", F.col("chunk")).alias("rank")
    )
    colliding_chunks = occurrences.join(collisions, "fingerprint")
    return colliding_chunks.groupBy("text_sha256").agg(
        F.sort_array(F.collect_set(variant)).alias("variants")
    )
