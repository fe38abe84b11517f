"""Language-agnostic statistics over full texts: character composition, word and line structure, and repetition."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.llm.ragged import Ragged, slice_batches
from ridelake.llm.shingles import (
    to_code_points,
    hash_shingles,
    to_sorted_sets,
    hash_words,
)

STATISTICS = (
    "words",
    "characters_per_word",
    "words_per_line",
    "stops_per_word",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

_CAPITAL, _LETTER, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = _CLASSES = range(7)
_STOPS = ".。।"
_PROSE_PUNCTUATION = ",;:'\"()-?¿’‘“”„«»–—，、"
_PHRASE_NGRAM_SIZE = 5
# Any long text repeats most of its words, so repeats are counted only within tumbling windows of this many words.
_WINDOW_WORDS = 200
_SLICE_BYTES = 2 << 20


def text_statistics(text: Column) -> Column:
    """Return a struct of doubles with the ``STATISTICS`` fields for non-null text. A zero denominator yields 0."""

    def statistics_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), _SLICE_BYTES, "text"
        ):
            stats = _compute_statistics(batch["text"])
            yield pa.StructArray.from_arrays(
                [stats[name].astype(float) for name in STATISTICS], STATISTICS
            )

    return F.arrow_udf(
        statistics_udf, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    strings = texts.to_pylist()
    words = hash_words(texts)
    counts = _count_character_classes(to_code_points(strings))
    n_letters = counts[_CAPITAL] + counts[_LETTER]
    n_non_space = counts.sum(axis=0) - counts[_SPACE]
    non_blank_lines = (
        [line for line in string.split("\n") if line.strip()] for string in strings
    )
    n_lines, n_distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in non_blank_lines]
    ).T
    positions = (
        np.arange(len(words.values)) - np.repeat(words.offsets[:-1], words.lengths)
    ).view(np.uint64)
    is_doubled = (positions > 0) & (words.values == np.roll(words.values, 1))
    return {
        "words": words.lengths,
        "characters_per_word": _safe_ratio(n_non_space, words.lengths),
        "words_per_line": _safe_ratio(words.lengths, n_lines),
        "stops_per_word": _safe_ratio(counts[_STOP], words.lengths),
        "letter_share": _safe_ratio(n_letters, n_non_space),
        "capital_share": _safe_ratio(counts[_CAPITAL], n_letters),
        "digit_share": _safe_ratio(counts[_DIGIT], n_non_space),
        "symbol_share": _safe_ratio(counts[_SYMBOL], n_non_space),
        "doubled_word_share": _safe_ratio(
            np.bincount(words.owners()[is_doubled], minlength=len(texts)), words.lengths
        ),
        "repeated_word_share": _duplicate_fraction(
            Ragged(words.offsets, words.values + positions // _WINDOW_WORDS)
        ),
        "repeated_pair_share": _duplicate_fraction(hash_shingles(words, 2)),
        "repeated_phrase_share": _duplicate_fraction(
            hash_shingles(words, _PHRASE_NGRAM_SIZE)
        ),
        "repeated_line_share": _safe_ratio(n_lines - n_distinct_lines, n_lines),
    }


def _count_character_classes(code_points: Ragged) -> np.ndarray:
    """Return a matrix of character counts with one row per character class and one column per text."""
    histogram = np.bincount(code_points.values, minlength=1)
    class_lookup = np.zeros(len(histogram), np.uint8)
    class_lookup[histogram > 0] = [
        _classify_character(chr(code_point)) for code_point in np.flatnonzero(histogram)
    ]
    classes = Ragged(code_points.offsets, class_lookup[code_points.values])
    return np.stack(
        [np.bincount(row, minlength=len(_CLASSES)) for row in classes.rows()], axis=1
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    if character in _STOPS:
        return _STOP
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _duplicate_fraction(items: Ragged) -> np.ndarray:
    return _safe_ratio(items.lengths - to_sorted_sets(items).lengths, items.lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
