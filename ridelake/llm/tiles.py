"""Size bands, bitmap signatures, and the two comparisons of shingle sets that tasks make.

A set's *bitmap* holds the parity of its shingles per hashed position. Every bit in which two bitmaps
differ proves a shingle that only one set has, so a bit count bounds their overlap from above (Sandes et
al., "Bitmap Filter", 2020). A *tile* screens a block of sets against another by that bound, and only the
pairs that it can't rule out are intersected exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ridelake.llm.ragged import Batches, Ragged, slice_batches, split_by_size
from ridelake.llm.shingles import to_sorted_sets

_BITS_PER_SHINGLE = 3
_SLICE_BYTES, _WORDS_AT_ONCE = 1 << 20, 1 << 17


@dataclass(frozen=True)
class Jaccard:
    """Two texts are similar if their sets of ``shingles`` have a Jaccard index of ``threshold`` or more."""

    shingles: Callable[[pa.Array], Ragged]
    threshold: Fraction

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    @classmethod
    def at_least(
        cls, threshold: float, shingles: Callable[[pa.Array], Ragged]
    ) -> "Jaccard":
        return cls(shingles, Fraction(threshold).limit_denominator(10_000))

    def sets(self, texts: pa.Array) -> Ragged:
        return to_sorted_sets(self.shingles(texts))

    def is_enough(self, overlap, total_size):
        """Whether two sets whose sizes add up to ``total_size`` are similar, decided in whole numbers."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            total_size - overlap
        )

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Geometric size bands, just wide enough that similar sets lie in one band or in neighbouring ones."""
        return (np.log(np.maximum(sizes, 1)) / math.log(1.001 / self.threshold)).astype(
            np.int32
        )

    def sign(self, batches: Batches) -> Batches:
        """Add the ``size``, ``band`` and ``bitmap`` of each ``text``."""
        for batch in slice_batches(batches, _SLICE_BYTES, "text"):
            sets = self.sets(batch["text"])
            signature = [
                pa.array(sets.lengths),
                pa.array(self.bands(sets.lengths)),
                _bitmaps(sets).to_binary(),
            ]
            yield pa.record_batch(
                [*batch.columns, *signature],
                [*batch.column_names, "size", "band", "bitmap"],
            )

    def screen(self, batches: Batches) -> Batches:
        """For each ``probe`` of a tile, its most promising ``partner`` in each other component, the ``target``.

        ``withheld`` tells that further members of the target may be similar. For an ``exhaustive`` probe, every
        member is a target of its own. A tile's ``width`` is the number of bytes in its narrowest bitmap.
        """
        for batch in batches:
            for width in batch["width"].unique().to_pylist():
                tiles = batch.filter(batch["width"].to_numpy() == width)
                yield from self._screen_tiles(
                    *(
                        _Blocks(tiles[side], width // 8)
                        for side in ("probes", "members")
                    )
                )

    def verify(self, batches: Batches) -> Batches:
        """The pairs whose ``left_text`` and ``right_text`` are similar, with the ``overlap`` of their sorted sets."""
        for batch in slice_batches(batches, _SLICE_BYTES, "left_text", "right_text"):
            texts = pa.concat_arrays(
                [batch["left_text"], batch["right_text"]]
            ).dictionary_encode()
            sets, ends = self.sets(texts.dictionary), texts.indices.to_numpy().reshape(
                2, -1
            )
            rows = sets.rows()
            overlaps = np.array(
                [
                    _intersection_size(rows[left], rows[right])
                    for left, right in ends.T.tolist()
                ],
                np.int64,
            )
            measured = batch.select(["left", "right"]).append_column(
                "overlap", pa.array(overlaps)
            )
            yield measured.filter(
                self.is_enough(overlaps, sets.lengths[ends].sum(axis=0))
            )

    def _screen_tiles(self, probes: "_Blocks", members: "_Blocks") -> Batches:
        tile = probes.nodes.owners()
        n_partners = members.nodes.lengths[tile]
        first_partner = members.nodes.offsets[tile]
        for span in split_by_size(n_partners * probes.bitmaps.shape[1], _WORDS_AT_ONCE):
            counts = n_partners[span]
            probe = np.repeat(np.arange(span.start, span.stop), counts)
            member = np.arange(len(probe)) + np.repeat(
                first_partner[span] - np.cumsum(counts) + counts, counts
            )
            sizes = probes.sizes[probe], members.sizes[member]
            differing = np.bitwise_count(
                probes.bitmaps[probe] ^ members.bitmaps[member]
            ).sum(axis=1, dtype=np.int64)
            most_overlap = np.minimum((sum(sizes) - differing) // 2, np.minimum(*sizes))
            passed = self.is_enough(most_overlap, sum(sizes)) & (
                probes.components[probe] != members.components[member]
            )
            probe = probe[passed]
            member = member[passed]
            promise = most_overlap[passed] / sum(sizes)[passed]
            partner = members.nodes.values[member]
            target = np.where(
                probes.exhaustive[probe], partner, members.components[member]
            )
            yield _select_top_candidates(
                probes.nodes.values[probe], target, partner, promise
            )


class _Blocks:
    """One side of several tiles, as columns. The bitmaps are folded to the tiles' common width."""

    def __init__(self, blocks: pa.ListArray, n_words: int):
        signatures = blocks.flatten()
        self.nodes = Ragged.of(
            blocks.value_lengths().to_numpy(), signatures.field("node").to_numpy()
        )
        self.components, self.sizes = (
            signatures.field(name).to_numpy() for name in ("component", "size")
        )
        self.exhaustive = signatures.field("exhaustive").to_numpy(zero_copy_only=False)
        bitmaps = signatures.field("bitmap").to_numpy(zero_copy_only=False)
        layers = Ragged.of(
            [len(bitmap) // (8 * n_words) for bitmap in bitmaps],
            np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, n_words),
        )
        self.bitmaps = np.bitwise_xor.reduceat(layers.values, layers.offsets[:-1])


def _select_top_candidates(
    probe: np.ndarray, target: np.ndarray, partner: np.ndarray, promise: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((-promise, target, probe))
    is_best = np.ones(len(order), bool)
    is_best[1:] = (np.diff(probe[order]) != 0) | (np.diff(target[order]) != 0)
    starts = np.flatnonzero(is_best)
    withheld = np.minimum.reduceat(partner[order], starts) < np.maximum.reduceat(
        partner[order], starts
    )
    pairs = pa.record_batch(
        {"probe": probe, "target": target, "partner": partner, "promise": promise}
    )
    return pairs.take(order[starts]).append_column("withheld", pa.array(withheld))


def _bitmaps(sets: Ragged) -> Ragged:
    """The bytes of each set's bitmap. Its width is a power of two that grows with the set."""
    widths = 1 << np.ceil(
        np.log2(np.maximum(sets.lengths * _BITS_PER_SHINGLE, 64))
    ).astype(np.int64)
    bits = sets.values.view(np.int64) & np.repeat(widths - 1, sets.lengths)
    bits += np.repeat(np.cumsum(widths) - widths, sets.lengths)
    parities = np.bincount(bits, minlength=widths.sum()).astype(np.uint8) & 1
    return Ragged.of(widths // 8, np.packbits(parities))


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    """The size of the intersection of two sorted sets: merged, their common values stand side by side."""
    merged = np.concatenate([one, other])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
