"""Near-duplicate document detection using an exact Jaccard self-join on word n-grams.

Sets are compared in size-banded tiles: bitmap signatures give an upper bound on each overlap, and the remaining
pairs are intersected exactly (see ``tiles`` and ``linking``). Tiling a whole size band would be a cross join, so
*prefix filtering* limits tiles to documents that share a prefix shingle. This has no false negatives: under any
global shingle order, two similar sets share a shingle within the first ``1 - threshold`` of each.
Frequent shingles sort last, which keeps boilerplate out of the prefixes. Extending both prefixes guarantees
one more shared shingle per added shingle, which prunes documents that only share a few by chance.
"""

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ridelake.llm.buckets import build_candidate_groups, find_shared_postings
from ridelake.llm.documents import document_key, filter_kept_documents, sanitize_text
from ridelake.llm.linking import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    cluster_similar_texts,
    find_similar_pairs,
    with_cluster_id,
)
from ridelake.llm.ragged import Batches, Ragged, slice_batches
from ridelake.llm.shingles import word_shingles
from ridelake.llm.steps import store
from ridelake.llm.tiles import Jaccard
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.location import Location
from ridelake.sources.scratch import create_scratch_folder

_SLICE_BYTES = 4 << 20
# Extra prefix length, as a fraction of the set size. Only affects performance.
_PREFIX_EXTENSION_RATIO = Fraction(1, 16)
# Maximum number of frequent shingles to broadcast, at 9 bytes each. Only affects performance.
_MAX_FREQUENT_SHINGLES = 2_000_000


class SimilarityJoin(NamedTuple):
    """Similar text ``pairs``, keyed by representative ids, and the ``members`` that map to each representative."""

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each row.

    Each document is a set of ``width``-word shingles with ASCII letters lowercased; shorter texts form one shingle.
    Two documents are linked if their Jaccard similarity is at least ``threshold`` (inclusive). Each connected
    component is identified by its smallest ``doc_id``, and one row with that id is ``kept``.

    Null, empty and blank texts have no shingles, match nothing and are kept. Long texts are not truncated.
    Null ids sort last. Identical rows are duplicates, so only one is kept. Extra columns are ignored, and
    empty input gives empty output.
    """
    columns = [
        "document.doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "kept",
    ]
    return _mark_near_duplicates(documents, width, threshold).select(columns)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    return filter_kept_documents(
        documents, _mark_near_duplicates(documents, width, threshold)
    )


def join_similar(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> SimilarityJoin:
    """Return all links underlying :func:`find_near_duplicates`, without expanding identical texts into pairs.

    ``members`` has each row's ``doc_id``, its ``representative_id`` (the smallest id with the same text) and
    ``n_links`` (the number of other rows it is linked to). ``pairs`` has one row per linked pair of distinct texts:
    the representatives ``left_id`` and ``right_id`` (smaller first), their ``overlap`` and their ``similarity``.
    The pair count can be quadratic in the size of a near-duplicate group; deduplication only needs the components.

    Null, empty and blank texts represent themselves and have no links. Long texts are not truncated. Null ids sort
    last, and identical rows are linked to each other. Extra columns are ignored, and empty input gives empty output.
    """
    jaccard = Jaccard.at_least(threshold, partial(word_shingles, width=width))
    with create_scratch_folder(documents.sparkSession) as work:
        texts, sizes, groups = _generate_candidates(documents, jaccard, work)
        rows = sizes.select(
            "document.doc_id",
            F.struct(*FINGERPRINT_COLUMNS).alias("text"),
            "n_shingles",
        )
        aggregations = [
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.min("n_shingles").alias("size"),
        ]
        distinct_texts = store(
            rows.where("n_shingles > 0").groupBy("text").agg(*aggregations), work
        )
        edges = find_similar_pairs(texts, groups, jaccard, work)
        for side in ("left", "right"):
            edges = edges.join(
                distinct_texts.select(
                    F.col("text").alias(side), F.struct("*").alias(f"{side}_end")
                ),
                side,
            )
        edges = store(edges.select("left_end", "right_end", "overlap"), work)
        return SimilarityJoin(
            store(_format_pairs(edges)),
            store(_count_member_links(rows, distinct_texts, edges)),
        )


def _format_pairs(edges: DataFrame) -> DataFrame:
    ids = F.array_sort(F.array("left_end.id", "right_end.id"))
    overlap = F.col("overlap")
    similarity = overlap / (F.col("left_end.size") + F.col("right_end.size") - overlap)
    return edges.select(
        ids[0].alias("left_id"),
        ids[1].alias("right_id"),
        overlap,
        similarity.alias("similarity"),
    )


def _count_member_links(
    rows: DataFrame, distinct_texts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count each row's links: the other copies of its text, plus all copies of each similar text."""
    link_counts = distinct_texts.selectExpr("text", "id", "copies - 1 AS n_links")
    for source, target in (("left_end", "right_end"), ("right_end", "left_end")):
        link_counts = link_counts.union(
            edges.select(f"{source}.text", f"{source}.id", f"{target}.copies")
        )
    totals = link_counts.groupBy("text", "id").agg(F.sum("n_links").alias("n_links"))
    return skew_aware_join(rows, totals, "text", "left").select(
        "doc_id",
        F.coalesce("id", "doc_id").alias("representative_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _generate_candidates(
    documents: DataFrame, jaccard: Jaccard, work: Location
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprinted texts, each row's shingle count, and candidate groups covering every similar pair."""
    texts = documents.select(document_key(), sanitize_text().alias("text")).select(
        "*", *fingerprint("text")
    )
    shingle_stats = store(_collect_shingle_stats(texts, jaccard), work)
    sizes = shingle_stats.select(F.inline("documents"))
    n_documents, n_shingles = sizes.agg(F.count("*"), F.sum("n_shingles")).first()
    n_postings = n_documents + int(
        (n_shingles or 0) * (1 - jaccard.threshold + _PREFIX_EXTENSION_RATIO)
    )

    frequent = documents.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(shingle_stats, work)
    )
    prefix_fn = partial(_extract_prefixes, jaccard=jaccard, frequent=frequent)
    postings = store(
        find_shared_postings(texts, prefix_fn, n_postings, _SLICE_BYTES), work
    )
    frequent.destroy()
    return (
        texts,
        sizes,
        build_candidate_groups(
            _filter_by_prefix_overlap(postings, sizes, jaccard), work
        ),
    )


def _mark_near_duplicates(
    documents: DataFrame, width: int, threshold: float
) -> DataFrame:
    jaccard = Jaccard.at_least(threshold, partial(word_shingles, width=width))
    with create_scratch_folder(documents.sparkSession) as work:
        texts, sizes, groups = _generate_candidates(documents, jaccard, work)
        clustered = with_cluster_id(
            sizes, cluster_similar_texts(texts, groups, jaccard, work)
        )
        cluster_key = F.struct(
            "class",
            F.when(F.col("n_shingles") == 0, F.col("document")).alias("empty_document"),
        )
        rows = store(
            clustered.withColumns(
                {"class": cluster_key, "row_id": F.monotonically_increasing_id()}
            )
        )

    sort_key = F.struct(F.col("document.doc_id").isNull(), "document", "row_id")
    representatives = rows.groupBy("class").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    return skew_aware_join(rows, representatives, "class").withColumns(
        {
            "component_id": F.col("first.document.doc_id"),
            "kept": F.col("first.row_id") == F.col("row_id"),
        }
    )


def _collect_shingle_stats(texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return one row per corpus slice, with its ``documents``, their set sizes, and counts of its repeated shingles."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            shingle_sets = jaccard.sets(batch["text"])
            shingles, counts = np.unique(
                shingle_sets.values.view(np.int64), return_counts=True
            )
            document_sizes = batch.drop_columns(["text"]).append_column(
                "n_shingles", pa.array(shingle_sets.lengths)
            )
            columns = {
                "documents": document_sizes.to_struct_array(),
                "shingle": shingles[counts > 1],
                "count": counts[counts > 1],
            }
            yield pa.record_batch(
                {
                    name: Ragged.of([len(values)], values).to_lists()
                    for name, values in columns.items()
                }
            )

    document_type = StructType([*texts.drop("text").schema]).add(
        "n_shingles", LongType()
    )
    element_types = {
        "documents": document_type,
        "shingle": LongType(),
        "count": LongType(),
    }
    schema = StructType(
        [
            StructField(name, ArrayType(element_type))
            for name, element_type in element_types.items()
        ]
    )
    return texts.mapInArrow(count_shingles, schema.toNullable())


def _find_frequent_shingles(shingle_stats: DataFrame, folder: Location) -> pd.Series:
    """Map repeated shingles to their frequency level (log2 of count), keeping the top levels that fit the broadcast limit."""
    shingle_counts = shingle_stats.select(F.inline(F.arrays_zip("shingle", "count")))
    levels = store(
        shingle_counts.groupBy("shingle").agg(
            F.log2(F.sum("count")).cast("byte").alias("level")
        ),
        folder,
    )
    cumulative_counts = (
        pd.Series(dict(levels.groupBy("level").count().collect()))
        .sort_index(ascending=False)
        .cumsum()
    )
    top_levels = cumulative_counts.index[
        cumulative_counts <= _MAX_FREQUENT_SHINGLES
    ].tolist()
    frequent = levels.where(F.col("level").isin(top_levels)).toArrow()
    return pd.Series(frequent["level"].to_numpy(), frequent["shingle"].to_numpy())


def _extract_prefixes(texts: pa.Array, jaccard: Jaccard, frequent: Broadcast) -> Ragged:
    """Return each text's first shingles by frequency level, then hash: as many as a match may lack, plus the extension."""

    def prefix_length(size: int) -> int:
        return (
            size
            - math.ceil(jaccard.threshold * size)
            + math.ceil(_PREFIX_EXTENSION_RATIO * size)
        )

    shingle_sets = jaccard.sets(texts)
    levels = Ragged(
        shingle_sets.offsets,
        frequent.value.reindex(
            shingle_sets.values.view(np.int64), fill_value=0
        ).to_numpy(),
    )
    prefixes = [
        shingles[np.argsort(level, kind="stable")[: prefix_length(len(shingles))]]
        for shingles, level in zip(shingle_sets.rows(), levels.rows())
    ]
    return Ragged.of([len(prefix) for prefix in prefixes], np.concatenate(prefixes))


def _filter_by_prefix_overlap(
    postings: DataFrame, sizes: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Keep postings of texts whose shared posting count is at least the prefix extension of their smallest possible match."""
    min_overlap_ratio = _PREFIX_EXTENSION_RATIO * jaccard.threshold
    min_sizes = sizes.groupBy("handle").agg(F.min("n_shingles").alias("size"))
    posting_counts = postings.groupBy("handle").count().join(min_sizes, "handle")
    eligible = posting_counts.where(
        min_overlap_ratio.denominator * F.col("count")
        >= min_overlap_ratio.numerator * F.col("size")
    )
    return skew_aware_join(postings, eligible.select("handle"), "handle", "left_semi")
