"""Exact set membership over a known universe of keys using a Bloom filter cascade (Larisch et al., CRLite, 2017).

Level 0 encodes the members. Level 1 encodes the false positives of level 0 among the non-members, level 2 the false
positives of level 1 among the members, and so on until a level has none. A key in the universe is a member if and only
if it passes an odd number of consecutive levels, starting at level 0. Spark builds the levels by aggregation and
probes them as column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.scratch import scratch_space

# False positive rate of each level after the first: the key set shrinks by this factor every two levels.
_LATER_LEVEL_ERROR_RATE = 1 / 64
_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    probes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        # Send the bitset to the JVM as a single string, which the optimiser constant-folds into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.words))
            return (
                F.getbit(
                    words[F.shiftright(bit, 6).cast("int")],
                    (bit % _WORD_BITS).cast("int"),
                )
                == 1
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for keys in the cascade's universe; other keys may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``.

    Both inputs need a ``key`` column, which may contain duplicates. The cascade uses about
    ``1.44 * log2(universe / members) + 10`` bits per member, so callers limit its size by limiting the member count.
    The universe is scanned twice and only its false positives are shuffled.
    """
    levels: list[BloomFilter] = []
    with scratch_space(members.sparkSession) as scratch:
        included = scratch.save(members.select("key").distinct())
        excluded = universe.select("key")
        universe_size = excluded.agg(F.approx_count_distinct("key")).first()[0]
        while num_keys := included.count():
            error_rate = (
                _LATER_LEVEL_ERROR_RATE
                if levels
                else num_keys / (2 * max(universe_size, num_keys))
            )
            level = build_bloom_filter(included, num_keys, error_rate, seed=len(levels))
            false_positives = (
                excluded.filter(level.might_contain(F.col("key")))
                .distinct()
                .join(included, "key", "left_anti")
            )
            levels.append(level)
            included, excluded = scratch.save(false_positives), included
    return BloomCascade(tuple(levels))


def build_bloom_filter(
    keys: DataFrame,
    num_keys: int,
    error_rate: float,
    seed: int = 0,
    max_bytes: float = math.inf,
) -> BloomFilter:
    """Build a Bloom filter sized for ``num_keys`` keys.

    If ``max_bytes`` caps the size, the false positive rate rises, but there are never false negatives.
    """
    bits = min(
        num_keys * math.ceil(-math.log2(error_rate)) / math.log(2), 8 * max_bytes
    )
    word_count = max(math.ceil(bits / _WORD_BITS), 1)
    probes = max(round(bits * math.log(2) / max(num_keys, 1)), 1)
    key_probes = keys.select(
        "key", F.explode(F.sequence(F.lit(1), F.lit(probes))).alias("probe")
    )
    bits = key_probes.select(
        _bit_index(F.col("key"), seed, F.col("probe"), word_count).alias("bit")
    )
    nonzero_words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr(f"bit_or(shiftleft(1L, int(bit % {_WORD_BITS})))")
    )
    words = dict(nonzero_words.collect())
    return BloomFilter(
        seed, probes, tuple(words.get(index, 0) for index in range(word_count))
    )


def _bit_index(key: Column, seed: int, probe: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(word_count * _WORD_BITS))
