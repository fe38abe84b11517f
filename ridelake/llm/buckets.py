"""Find texts that share a bucket key, where each text has many keys and nearly all keys are unique.

A *posting* pairs a key with its text's handle. Postings are packed many to a row and shuffled to *slots*,
hash partitions of bounded size. Only postings with a shared key are expanded into individual rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.ragged import Batches, Ragged, scramble, slice_batches
from ridelake.llm.steps import store
from ridelake.operators.joins import skew_aware_join
from ridelake.sources.location import Location

KeyExtractor = Callable[[pa.Array], Ragged]

_POSTING_DTYPE = np.dtype([("key", "<i8"), ("handle", "<i8")])
_POSTINGS_PER_SLOT = 250_000
_POSTINGS_PER_FLUSH = 1_000_000


def find_shared_postings(
    texts: DataFrame, keys_of: KeyExtractor, n_postings: int, slice_bytes: int
) -> DataFrame:
    """Return ``key`` and ``handle`` for each posting whose key also occurs with another handle. Rows may repeat.

    ``texts`` has ``handle`` and ``text``. ``keys_of`` extracts the 64-bit keys from ``slice_bytes`` of text at a
    time, and ``n_postings`` is the estimated total number of keys.
    """
    n_slots = max(math.ceil(n_postings / _POSTINGS_PER_SLOT), 1)
    partition_fn = partial(
        _partition_postings, keys_of=keys_of, n_slots=n_slots, slice_bytes=slice_bytes
    )
    partitioned = texts.select("handle", "text").mapInArrow(
        partition_fn, "slot long, postings binary"
    )
    return partitioned.groupBy("slot").applyInArrow(
        _reduce_slot, "key long, handle long"
    )


def build_candidate_groups(postings: DataFrame, folder: Location) -> DataFrame:
    """Return rows of ``group`` and ``handle`` such that any two handles that share a key also share a group.

    Similar texts share many keys, so buckets with the same minimum handle are merged into one group.
    """
    postings = store(postings, folder)
    buckets = postings.groupBy("key").agg(
        F.min("handle").alias("group"), F.max("handle").alias("last")
    )
    return store(
        skew_aware_join(postings, buckets.where("group < last"), "key")
        .select("group", "handle")
        .distinct(),
        folder,
    )


def _partition_postings(
    batches: Batches, keys_of: KeyExtractor, n_slots: int, slice_bytes: int
) -> Batches:
    """Assign postings to slots. To limit skew from hot keys, a key's primary slot gets one of its postings per flush.

    Postings that share a key within a flush are already known to be shared, and are sent together to a salted slot.
    """
    for postings in _buffer_postings(
        slice_batches(batches, slice_bytes, "text"), keys_of
    ):
        postings, key_hashes = _sort_by_key_hash(postings)
        slots = (key_hashes * n_slots >> 32).view(np.int64)
        is_first = np.ones(len(postings), bool)
        np.not_equal(postings["key"][1:], postings["key"][:-1], out=is_first[1:])
        shared_indices = _find_shared_indices(postings, np.cumsum(is_first))
        salt = postings["handle"].sum() % n_slots
        for indices, slot_offset in (
            (np.flatnonzero(is_first), 0),
            (shared_indices, salt),
        ):
            starts = np.flatnonzero(np.diff(slots.take(indices), prepend=-1))
            packed = Ragged(np.append(starts, len(indices)), postings.take(indices))
            yield pa.record_batch(
                {
                    "slot": (slots[indices[starts]] + slot_offset) % n_slots,
                    "postings": packed.to_binary(),
                }
            )


def _sort_by_key_hash(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings sorted by key hash, and the top 32 bits of each hash.

    Each posting's index is packed into the low bits of its hash, because sort is much faster than argsort. If two
    keys collide in the remaining bits, their runs may interleave, which only sends a few extra postings to their slot.
    """
    index_mask = np.uint64((1 << len(postings).bit_length()) - 1)
    sort_keys = scramble(postings["key"].astype(np.uint64)) & ~index_mask | np.arange(
        len(postings), dtype=np.uint64
    )
    sort_keys.sort()
    return postings.take((sort_keys & index_mask).view(np.int64)), sort_keys >> 32


def _buffer_postings(batches: Batches, keys_of: KeyExtractor) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        keys = keys_of(batch["text"])
        postings = np.empty(len(keys.values), _POSTING_DTYPE)
        postings["key"] = keys.values.view(np.int64)
        postings["handle"] = np.repeat(batch["handle"].to_numpy(), keys.lengths)
        buffer.append(postings)
        if sum(map(len, buffer)) >= _POSTINGS_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _reduce_slot(slot: pa.Table) -> pa.Table:
    postings = np.frombuffer(b"".join(slot["postings"].to_pylist()), _POSTING_DTYPE)
    shared = postings.take(
        _find_shared_indices(postings, pd.factorize(postings["key"])[0])
    )
    return pa.table({"key": shared["key"], "handle": shared["handle"]})


def _find_shared_indices(postings: np.ndarray, key_codes: np.ndarray) -> np.ndarray:
    """Return the indices of distinct postings whose key has multiple handles. ``key_codes`` are the factorized keys."""
    repeated_indices = np.flatnonzero(np.bincount(key_codes).take(key_codes) > 1)
    distinct_indices = repeated_indices[
        ~pd.DataFrame(postings.take(repeated_indices)).duplicated().to_numpy(bool)
    ]
    return distinct_indices[
        pd.Index(postings["key"][distinct_indices]).duplicated(keep=False)
    ]
