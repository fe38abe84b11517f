"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band become
candidates, are verified by exact Jaccard similarity (see ``linking``), and are merged into connected
components with union-find. Only the first line of each component, in corpus order, is kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.buckets import build_candidate_groups, find_shared_postings
from ridelake.llm.documents import document_key, wrap_with_key
from ridelake.llm.linking import (
    fingerprint,
    cluster_similar_texts,
    prefilter_by_bitmap,
    with_cluster_id,
)
from ridelake.llm.ragged import Ragged, scramble
from ridelake.llm.shingles import character_shingles
from ridelake.llm.steps import store
from ridelake.llm.tiles import Jaccard
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.scratch import create_scratch_folder

# Hashing makes many passes over a slice's shingles, so they should fit in the CPU cache.
_SLICE_BYTES = 512 << 10
_EMPTY_BIN = np.uint32(1 << 31)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with ``bands`` times ``rows`` signature values over shingles of ``width`` characters.

    A single hash assigns shingles to one bin per value, and each bin keeps its minimum (Li et al., "One Permutation
    Hashing", 2012). The defaults give over 99% recall at a similarity of 0.8, and higher recall above it.
    """

    width: int = 5
    bands: int = 20
    rows: int = 6

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines of this similarity share a band, assuming independent bins."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_keys(self, lines: pa.Array) -> Ragged:
        """Return one hash per band for each line that has shingles."""
        # Shingle collisions only make lines look more similar, so 32 bits are enough for candidate generation.
        shingles = character_shingles(lines, self.width, np.uint32)
        signatures = self._signatures(shingles)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            keys = scramble(keys + signatures[:, row :: self.rows])
        return Ragged.of((shingles.lengths > 0) * self.bands, keys.ravel())

    def _signatures(self, shingles: Ragged) -> np.ndarray:
        """Compute signatures for lines with shingles, densifying empty bins from other bins in a fixed, shared order."""
        n_bins = self.bands * self.rows
        n_lines = len(shingles.lengths)
        bins = np.repeat(np.arange(n_lines) * n_bins, shingles.lengths)
        bins += (shingles.values >> 16) * n_bins >> 16
        minima = np.full(n_lines * n_bins, _EMPTY_BIN)
        np.minimum.at(minima, bins, shingles.values >> 1)
        minima = minima.reshape(-1, n_bins)[shingles.lengths > 0].ravel()
        rng = np.random.default_rng(0)
        empty_bins = np.flatnonzero(minima == _EMPTY_BIN)
        while empty_bins.size:
            source_offsets = rng.permutation(n_bins) - np.arange(n_bins)
            minima[empty_bins] = fill_values = minima.take(
                empty_bins
                + source_offsets.take(empty_bins - empty_bins // n_bins * n_bins)
            )
            empty_bins = empty_bins.compress(fill_values == _EMPTY_BIN)
        return minima.reshape(-1, n_bins)


def deduplicate_lines(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and add ``n_kept_lines`` and ``n_removed_lines``.

    Lines are split on line feeds, compared lowercased with whitespace collapsed, and match if their Jaccard
    similarity is at least ``threshold``. Each component keeps its first line, ordered by ``doc_id`` (nulls last)
    and then position; duplicates within a document are removed too. Long lines are not truncated. Blank lines
    are always kept and aren't counted.

    Null and empty texts are unchanged, and a text may end up empty. Identical rows count as one document and get
    the same result. Extra columns are preserved unless named like the two new ones. Empty input gives empty output.
    """
    deduplicated = _remove_duplicate_lines(documents, threshold, minhash)
    row_with_counts = (
        F.col("row")
        .withField("n_kept_lines", deduplicated.n_kept)
        .withField("n_removed_lines", deduplicated.n_removed)
    )
    return deduplicated.select(row_with_counts.alias("row")).select("row.*")


def drop_duplicate_lines(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but return only the input columns and drop rows that lost all their lines."""
    return (
        _remove_duplicate_lines(documents, threshold, minhash)
        .where("n_kept > 0 OR n_removed = 0")
        .select("row.*")
    )


def _remove_duplicate_lines(
    documents: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return each ``row`` with its deduplicated text, along with ``n_kept`` and ``n_removed``."""
    rows = wrap_with_key(documents).join(
        _find_duplicate_lines(documents, threshold, minhash), "document", "left"
    )
    rows = rows.withColumns(
        {"lines": _split_lines("row.text"), "removed": F.coalesce("removed", F.array())}
    )
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    n_removed = F.size("removed").cast("long")
    return rows.select(
        F.col("row")
        .withField(
            "text",
            F.when(n_removed > 0, deduplicated_text).otherwise(F.col("row.text")),
        )
        .alias("row"),
        (F.size(F.filter("lines", _is_non_blank)) - n_removed).alias("n_kept"),
        n_removed.alias("n_removed"),
    )


def _find_duplicate_lines(
    documents: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return the ``removed`` line indices for each ``document`` that has lines to remove."""
    jaccard = Jaccard.at_least(
        threshold, partial(character_shingles, width=minhash.width)
    )
    lines = documents.select(document_key(), F.col("text").alias("whole"))
    lines = lines.select(
        "document", F.posexplode(_split_lines("whole")).alias("place", "text")
    )
    lines = lines.where(_is_non_blank(F.col("text"))).select("*", *fingerprint("text"))
    with create_scratch_folder(documents.sparkSession) as scratch:
        occurrences = store(lines.drop("text"), scratch)
        postings = find_shared_postings(
            lines, minhash.band_keys, occurrences.count() * minhash.bands, _SLICE_BYTES
        )
        clusters = store(
            cluster_similar_texts(
                lines, build_candidate_groups(postings, scratch), jaccard, scratch
            ),
            scratch,
        )
        repeated_handles = occurrences.groupBy("handle").count().where("count > 1")
        duplicate_handles = store(
            repeated_handles.select("handle").union(clusters.select("handle")), scratch
        )
        candidates = store(
            with_cluster_id(
                prefilter_by_bitmap(occurrences, duplicate_handles), clusters
            ).select("class.*", "document", "place"),
            scratch,
        )

        # Both aggregations are sort-based, and Spark sorts much faster on a leading numeric key than on a struct.
        sort_key = F.struct(F.col("document.doc_id").isNull(), "document", "place")
        first_occurrences = candidates.groupBy("name", "check").agg(
            F.min(sort_key).alias("first")
        )
        duplicates = skew_aware_join(
            candidates, first_occurrences, ["name", "check"]
        ).where(sort_key != F.col("first"))
        removed_lines = duplicates.groupBy("document.text_hash", "document").agg(
            F.collect_set("place").alias("removed")
        )
        return store(removed_lines.select("document", "removed"))


def _split_lines(column_name: str) -> Column:
    """Split text into lines. Splitting decodes the text, so the lines are valid UTF-8 without an extra pass."""
    return F.split(F.coalesce(column_name, F.lit("")), "\n")


def _is_non_blank(line: Column) -> Column:
    return F.ascii(line).between(ord("!"), ord("~")) | line.rlike(r"(?U)\S")
