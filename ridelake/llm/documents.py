"""Helpers for document tables, which have ``doc_id``, ``text`` and any number of extra columns.

Operators work on narrow projections and join their results back on the *document key*: the id plus
a hash of the text. Ids may therefore be null or non-unique. Rows with the same id and text are
*duplicate rows*; they share a key and a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.steps import store


def sanitize_text(column: str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return the join key as the column ``document``. It is a struct, so joins match even when the id is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct next to its key, to avoid name collisions with intermediate columns."""
    return documents.select(F.struct("*").alias("row"), document_key())


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the kept documents, deduplicated by key. ``keep_flags`` has ``document`` and ``kept`` for each row."""
    flags_by_key = keep_flags.groupBy("document").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = store(
        flags_by_key.where(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_rows = wrap_with_key(documents)
    unique_rows = keyed_rows.join(dropped_or_duplicated, "document", "left_anti")
    deduplicated_rows = keyed_rows.join(
        store(dropped_or_duplicated.where("kept")), "document", "left_semi"
    ).dropDuplicates(["document"])
    return unique_rows.unionByName(deduplicated_rows).select("row.*")
