"""Hashed shingles of a batch of texts, for use inside tasks.

A shingle is a run of ``width`` words or characters, and stands as its hash. A shorter text is
one shingle, and a text of nothing but white space has none.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridelake.llm.ragged import Ragged, scramble

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_NORMALIZATION_TABLES: dict[int, np.ndarray] = {}


def hash_words(texts: pa.Array) -> Ragged:
    """The hashed words of each text. ASCII white space parts them, and A to Z count as a to z."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    with_blanks = Ragged.of(
        split.value_lengths().to_numpy(), hashes[words.indices.to_numpy()]
    )
    return with_blanks.where(with_blanks.values != xxhash.xxh3_64_intdigest(b""))


def to_code_points(texts: list[str]) -> Ragged:
    return Ragged.of(
        list(map(len, texts)),
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32),
    )


def word_shingles(texts: pa.Array, width: int) -> Ragged:
    return hash_shingles(hash_words(texts), width)


def character_shingles(texts: pa.Array, width: int, dtype: type = np.uint64) -> Ragged:
    """Shingles of each text in lower case, trimmed and with single spaces for its white space."""
    offsets, points = to_code_points(
        list(map(str.strip, texts.to_numpy(zero_copy_only=False)))
    )
    items = _get_normalization_table(int(points.max(initial=0)).bit_length()).take(
        points
    )
    is_space = items == ord(" ") + 1
    # No text ends in a space, so the shift carries none from one text into the next.
    offsets, items = Ragged(offsets, items).where(~(is_space & np.roll(is_space, 1)))
    return hash_shingles(Ragged(offsets, items.astype(dtype, copy=False)), width)


def hash_shingles(items: Ragged, width: int) -> Ragged:
    """The hash, as wide as an item, of each run of ``width`` non-zero items in a row. Zeros fill up shorter rows."""
    lengths = items.lengths
    missing = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    filled = (
        np.insert(items.values, np.repeat(items.offsets[1:], missing), 0)
        if missing.any()
        else items.values
    )
    hashes = filled.copy()
    radix = _RADIX.astype(filled.dtype)
    for step in range(1, width):
        hashes *= radix
        hashes[:-step] += filled[step:]
    runs = Ragged.of(lengths + missing, scramble(hashes))
    within_row = np.ones(len(hashes), bool)
    within_row[runs.offsets[1:][lengths > 0, None] - np.arange(1, width)] = False
    return runs.where(within_row)


def to_sorted_sets(items: Ragged) -> Ragged:
    """The distinct values of each row, ascending."""
    ordered = Ragged(items.offsets, items.values.copy())
    for row in ordered.rows():
        row.sort()
    is_new = np.ones(len(ordered.values), bool)
    np.not_equal(ordered.values[1:], ordered.values[:-1], out=is_new[1:])
    is_new[items.offsets[:-1][items.lengths > 0]] = True
    return ordered.where(is_new)


def _get_normalization_table(bits: int) -> np.ndarray:
    """For each code point of up to ``bits`` bits, 1 more than that of its lower case, or of a space if it is blank."""
    if bits not in _NORMALIZATION_TABLES:
        alphabet = np.arange(min(1 << bits, sys.maxunicode + 1), dtype=np.uint32).view(
            "U1"
        )
        plain = np.where(np.strings.isspace(alphabet), " ", alphabet)
        cased = np.strings.istitle(alphabet)
        plain[cased] = np.strings.lower(alphabet[cased])
        _NORMALIZATION_TABLES[bits] = plain.view(np.uint32) + 1
    return _NORMALIZATION_TABLES[bits]
