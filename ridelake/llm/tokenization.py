"""Batch text tokenization using a ``tokenizers`` library tokenizer file."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridelake.llm.ragged import Ragged, slice_batches

SLICE_BYTES = 6 << 20

_ENCODE_BATCH_SIZE = 64 << 10
_MAX_CACHE_BYTES = 48 << 20
_PROBE_TEXT = "It's  a\tprobe,\nof 12 'll words: ́é 語 ! ?"


class SharedTokenizer:
    """A tokenizer that is read once on the driver and broadcast to the executors.

    If ``path`` is a bare file name, it is resolved against the ``TOKENIZER_DIR`` directory. No special
    tokens are added, and no padding or truncation is applied. A special token that appears literally in a
    text is encoded as that token, unless ``special_tokens_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Path,
        special_tokens_as_text: bool = False,
    ):
        tokenizer_file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        self._special_tokens_as_text = special_tokens_as_text
        self._per_worker = spark.sparkContext.broadcast(
            {"definition": tokenizer_file.read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the uint32 token ids of each text. Texts must not be null. Call this inside a task."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self._per_worker.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(
                state["definition"], self._special_tokens_as_text
            )
        return state["encoder"].encode(texts)


class CachingEncoder:
    """An encoder that caches token ids per word if the tokenizer drops whitespace and encodes words independently."""

    def __init__(
        self,
        definition: str,
        special_tokens_as_text: bool = False,
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        text_ids, word_ids = (
            self._encode_each(pa.array(texts)).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = np.array_equal(text_ids, word_ids)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return Ragged(
            ids.offsets.to_numpy().astype(np.int64)[word_lists.offsets.to_numpy()],
            ids.values.to_numpy(),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. A full cache is reset to these words, which include the frequent ones."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(cache_misses).to_lists()]
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = words, ids
        return ids

    def _encode_each(self, texts: pa.Array) -> Ragged:
        lengths, chunks = [], [np.empty(0, np.uint32)]
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], _ENCODE_BATCH_SIZE, "text"
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, ids))
            chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        return Ragged.of(lengths, np.concatenate(chunks))
