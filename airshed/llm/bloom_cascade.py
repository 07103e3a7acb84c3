"""Exact set membership using a Bloom filter cascade, built and queried with Spark's built-in functions.

Level 0 holds the member keys. Level 1 holds level 0's false positives from the universe, level 2 holds
level 1's false positives among the members, and so on until a level has none. A key is a member if
the first level to reject it is odd (Larisch et al., "CRLite", 2017). The result is exact for every key
in that universe, at about ``1.44 * log2(universe / members) + 12`` bits per member.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.literals import typed_literal
from airshed.session import materialize

# Each hash function halves the false positive rate. This minimum keeps a cascade only a few levels deep.
MIN_HASHES = 8


def _bit_position(key: Column, level: int, hash_idx: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), hash_idx), F.lit(64 * n_words))


def _word_index(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter stored as 64-bit words. ``number`` seeds the hashes so levels have independent false positives."""

    number: int
    n_hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, level: int, n_hashes: int
    ) -> "BloomLevel":
        words = [0] * math.ceil(n_keys * n_hashes / math.log(2) / 64)
        hash_inputs_df = keys.select(
            "key", F.explode(F.sequence(F.lit(1), F.lit(n_hashes))).alias("function")
        )
        positions_df = hash_inputs_df.select(
            _bit_position(F.col("key"), level, F.col("function"), len(words)).alias(
                "place"
            )
        )
        words_df = positions_df.groupBy(_word_index(F.col("place"))).agg(
            F.bit_or(F.expr("shiftleft(1L, int(place % 64))"))
        )
        for index, word in words_df.collect():
            words[index] = word
        return cls(level, n_hashes, words)

    def takes(self, key: Column) -> Column:
        words = typed_literal(self.words, "array<bigint>")

        def is_bit_set(hash_idx: Column) -> Column:
            position = _bit_position(key, self.number, hash_idx, len(self.words))
            return (
                F.getbit(words[_word_index(position)], (position % 64).cast("int")) == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomLevel]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        universe_size: int,
        min_hashes: int = MIN_HASHES,
    ) -> "BloomCascade":
        """Build a cascade of the non-null ``key`` values in ``members_df``, exact for every ``key`` in ``universe_df``.

        The universe is scanned once, and only keys that pass level 0 are shuffled, after map-side
        deduplication. ``universe_size`` is an estimate used to size level 0; it does not affect exactness.
        """
        n_members = members_df.count()
        if n_members == 0:
            return cls([])
        n_hashes = max(
            min_hashes, math.ceil(math.log2(max(universe_size, 1) / n_members))
        )
        levels = [BloomLevel.of(members_df, n_members, 0, n_hashes)]

        positives_df = universe_df.filter(levels[0].takes(F.col("key"))).select(
            "key", F.lit(False).alias("listed")
        )
        combined_df = positives_df.union(members_df.select("key", F.lit(True)))
        candidates_df = materialize(
            combined_df.groupBy("key").agg(F.bool_or("listed").alias("listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
            n_false_positives = false_positives_df.count()
            if n_false_positives == 0:
                return cls(levels)
            levels.append(
                BloomLevel.of(
                    false_positives_df, n_false_positives, len(levels), min_hashes
                )
            )
            candidates_df = candidates_df.filter(levels[-1].takes(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Test ``key`` for membership. Keys outside the universe can give false positives, never false negatives."""
        return reduce(
            lambda acc, level: level.takes(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )
