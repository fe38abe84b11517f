import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridelake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ridelake.llm.packing_plan import plan_packing
from ridelake.llm.queries import TOKENIZER, packed_pieces, read_corpus_table
from ridelake.llm.tokenization import CachingEncoder, SharedTokenizer
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    corpus,
    make_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def definition(name: str = TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(definition())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces += [
            (doc_id, n, ids[start : start + capacity])
            for n, start in enumerate(range(0, len(ids), capacity))
        ]
    return pieces


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_items:
        fills.append(large_items.pop())
        if candidate_items := [
            length for length in large_items if fills[-1] + length <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            fills[-1] += candidate_items[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_fills := [fill for fill in fills if fill + length <= capacity]:
            fills.remove(max(candidate_fills))
        fills.append(max(candidate_fills, default=0) + length)
    return sorted(fills)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_reference_bin_packing(lengths):
    bins, ranks = defaultdict(list), defaultdict(list)
    for length, first_rank, n_items, first_bin, per_bin, first_offset in plan_packing(
        Counter(lengths), 30
    ):
        for index in range(n_items):
            start = first_offset + index % per_bin * length
            bins[first_bin + index // per_bin] += range(start, start + length)
            ranks[length].append(first_rank + index)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert sorted(bins) == list(range(len(bins)))
    assert all(offsets == list(range(len(offsets))) for offsets in bins.values())
    assert sorted(map(len, bins.values())) == reference_bin_fills(lengths, 30)


def test_plan_stays_small_for_billions_of_items():
    rng = np.random.default_rng(0)
    histogram = {
        length: int(rng.integers(1, 10**10) / length) + 1 for length in range(1, 4097)
    }
    plan = plan_packing(histogram, 4096)
    assert sum(placement.items for placement in plan) == sum(histogram.values())
    assert len(plan) < 50_000


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = CachingEncoder(definition(name), max_bytes=2000)
    fragments = st.sampled_from(
        [
            " ",
            "\n",
            "\x0b",
            "\x1c",
            "\u00a0",
            "\u0301",
            "Σ",
            "İ",
            "e",
            "'s",
            "12",
            "<|endoftext|>",
        ]
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=4), max_size=12).map("".join),
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            row.tolist()
            for row in encoder.encode(pa.array(["skipped", *texts])[1:]).rows()
        ] == expected

    assert_same_token_ids()


def test_packed_sequences_round_trip_every_document(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "a " * 63),
        (5, "a " * 64),
        (6, make_text("long", 20_000)),
    ]
    rows += [(7, "twice")] * 2 + [
        (seed, make_text(seed, seed % 17)) for seed in range(10, 200)
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(corpus(spark, rows)),
        SharedTokenizer(spark, TOKENIZER),
        64,
        end_id=1,
    )

    packed = pack_pieces(with_conflicting_columns(pieces), 64)

    assert_conflicting_columns_preserved(packed)
    sequences = assemble_sequences(packed).collect()
    expected = reference_pieces(rows, 64)
    unpacked = [
        (
            piece.doc_id,
            piece.piece,
            bytes(sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for sequence in sequences
        for piece in sequence.pieces
    ]
    assert_same_rows(
        unpacked, [(doc_id, piece, ids.tobytes()) for doc_id, piece, ids in expected]
    )
    assert sorted(len(row.ids) // 4 for row in sequences) == reference_bin_fills(
        [len(ids) for *_, ids in expected], 64
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                corpus(spark, []), SharedTokenizer(spark, TOKENIZER), 64, end_id=1
            ),
            64,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            table(
                spark, "doc_id long, piece int, length long", [(1, 0, 65), (2, 0, None)]
            ),
            64,
        )


def test_query_packs_all_tokens_efficiently(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed = (
        packed_pieces(spark, data_dir).toPandas().sort_values(["sequence_id", "offset"])
    )
    expected = [
        [doc_id, n, 4096 * n, len(ids), zlib.crc32(ids)]
        for doc_id, n, ids in reference_pieces(rows, 4096)
    ]
    assert sorted(packed.iloc[:, :5].values.tolist()) == sorted(expected)
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == packed.offset + packed.length
    ).all() and end_offsets.max() <= 4096
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 4096 + 1
