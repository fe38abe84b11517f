"""Exact set membership using a Bloom filter cascade, for a universe of keys that is known in advance.

The first level encodes the listed keys, the second encodes the first level's false positives in the universe,
the third encodes the listed keys that are false positives of the second, and so on until a level has no false
positives (Larisch et al., "CRLite", 2017). Lookups are column expressions, so they need no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.steps import store
from ridelake.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``probes`` hashes per key, stored as 64-bit ``words``. ``seed`` makes levels independent."""

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column. Bits are set on the executors and only the final words are collected."""
        n_probes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
        key_probes = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(n_probes))).alias("probe")
        )
        word_index, bit_index = _probe_position(
            F.col("key"), F.col("probe"), seed, n_words
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        words_by_index = dict(
            key_probes.groupBy(word_index).agg(F.bit_or(mask)).collect()
        )
        return cls(
            tuple(words_by_index.get(index, 0) for index in range(n_words)),
            n_probes,
            seed,
        )

    def might_contain(self, key: Column) -> Column:
        # The optimizer constant-folds this string into one array literal; a list would become one expression per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _probe_position(
                key, probe, self.seed, len(self.words)
            )
            return F.getbit(F.get(words, word_index), bit_index) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A filter cascade. The first level uses about 1.44 log2(universe / listed) bits per listed key; the rest add a few."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        listed: DataFrame,
        universe: DataFrame,
        universe_size: int,
        error_rate: float = 0.01,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a non-null ``key`` column, which may contain duplicates.

        The universe is scanned once, and only keys that pass the first level are shuffled. ``universe_size`` (an
        upper bound) and ``error_rate`` (the maximum false positive rate per level) affect only the cascade's size.
        """
        if not 0 < error_rate <= 0.5:
            raise ValueError(
                "the error rate of a level must be above 0 and at most 0.5"
            )
        n_keys = listed.count()
        if not n_keys:
            return cls(())
        levels = [
            BloomFilter.of(
                listed, n_keys, min(error_rate, n_keys / max(universe_size, 1)), seed=0
            )
        ]
        candidates = universe.where(levels[0].might_contain(F.col("key")))
        labeled_keys = listed.select("key", F.lit(True).alias("listed")).union(
            candidates.select("key", F.lit(False))
        )
        with create_scratch_folder(listed.sparkSession) as scratch:
            remaining = store(
                labeled_keys.groupBy("key").agg(F.bool_or("listed").alias("listed")),
                scratch,
            )
            while n_keys := (
                false_positives := remaining.where(
                    F.col("listed") == (len(levels) % 2 == 0)
                )
            ).count():
                levels.append(
                    BloomFilter.of(
                        false_positives, n_keys, error_rate, seed=len(levels)
                    )
                )
                remaining = store(
                    remaining.where(levels[-1].might_contain(F.col("key"))), scratch
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key is listed. The result is exact only for keys in the list or the universe."""
        in_next_level = F.lit(False)
        for level in reversed(self.levels):
            in_next_level = level.might_contain(key) & ~in_next_level
        return in_next_level


def _probe_position(
    key: Column, probe: Column, seed: int, n_words: int
) -> tuple[Column, Column]:
    """Return the word index and the bit index within that word for one probe of a key."""
    hashed = F.xxhash64(F.lit(seed), probe, key)
    return F.pmod(F.shiftright(hashed, 6), n_words).cast("int"), hashed.bitwiseAND(
        63
    ).cast("int")
