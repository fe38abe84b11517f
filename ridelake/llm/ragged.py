"""Rows of numbers of varying length, as tasks handle them: one flat array and the offsets of the rows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, lengths: Iterable[int], values: np.ndarray) -> "Ragged":
        return cls(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), values)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its row."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Views of the rows."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that ``keep`` marks."""
        dropped = np.flatnonzero(~keep)
        return (
            Ragged(self.offsets - dropped.searchsorted(self.offsets), self.values[keep])
            if len(dropped)
            else self
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """The bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def slice_batches(batches: Batches, max_bytes: int, *texts: str) -> Batches:
    """Cut batches so that their ``texts`` columns hold about ``max_bytes``, which bounds a task's working memory.

    A longer text is never cut; it just makes its slice larger.
    """
    _release_unused_memory()
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[text]).to_numpy().astype(np.int64) for text in texts
        )
        yield from (batch[span] for span in split_by_size(sizes, max_bytes))
    _release_unused_memory()


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into runs whose sizes add up to about ``limit``."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def scramble(values: np.ndarray) -> np.ndarray:
    """Map unsigned numbers of 32 or 64 bits, in place and one to one, to numbers that look random."""
    half = 4 * values.itemsize
    values ^= values >> half
    values *= _HASH_MULTIPLIER.astype(values.dtype)
    values ^= values >> half
    return values


def _release_unused_memory() -> None:
    """Arrow and NumPy each hold on to what they have freed, which adds up in a worker that runs task after task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
