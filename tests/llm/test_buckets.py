from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import buckets
from ridelake.llm.ragged import Ragged, scramble


def spelt_keys(texts: pa.Array) -> Ragged:
    keys = [np.array(text.split(), np.uint64) for text in texts.to_pylist()]
    return Ragged.of(list(map(len, keys)), np.concatenate(keys))


def route_to_slots(tasks: list[list[tuple[int, set]]], n_slots: int) -> list[pa.Table]:
    """Simulate the shuffle of each task's ``(handle, keys)`` pairs and return the postings each slot receives."""
    batches = []
    for texts in tasks:
        rows = [
            {"handle": handle, "text": " ".join(map(str, keys))}
            for handle, keys in texts
        ]
        batches += buckets._partition_postings(
            [pa.RecordBatch.from_pylist(rows)], spelt_keys, n_slots, slice_bytes=1 << 20
        )
    postings = pa.Table.from_batches(batches)
    return [
        postings.filter(postings["slot"].to_numpy() == slot)
        for slot in postings["slot"].unique().to_pylist()
    ]


TEXTS_STRATEGY = st.lists(
    st.tuples(st.integers(-4, 4), st.sets(st.integers(0, 40), max_size=6)),
    min_size=1,
    max_size=8,
)


@pytest.mark.parametrize("address", [scramble, np.zeros_like])
@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(TEXTS_STRATEGY, min_size=1, max_size=3), st.integers(1, 5))
def test_finds_exactly_the_shared_postings_despite_hash_collisions(
    address, tasks, n_slots
):
    handles_by_key = defaultdict(set)
    for handle, keys in (text for texts in tasks for text in texts):
        for key in keys:
            handles_by_key[key].add(handle)

    with patch.object(buckets, "scramble", address):
        reduced_slots = [
            buckets._reduce_slot(slot) for slot in route_to_slots(tasks, n_slots)
        ]

    actual = {
        (row["key"], row["handle"])
        for slot in reduced_slots
        for row in slot.to_pylist()
    }
    assert actual == {
        (key, handle)
        for key in handles_by_key
        if len(handles_by_key[key]) > 1
        for handle in handles_by_key[key]
    }


def test_hot_key_is_distributed_across_slots():
    tasks = [[(1000 * task + i, {7}) for i in range(201)] for task in range(30)]
    slot_sizes = [
        sum(map(len, slot["postings"].to_pylist()))
        for slot in route_to_slots(tasks, 101)
    ]
    assert max(slot_sizes) < sum(slot_sizes) / 10
