"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), implemented as column expressions.

The first level contains the member keys. The second contains the first level's false positives within the universe,
the third contains the members that pass the second, and so on until a level has no false positives. A key in the
universe is a member if and only if it passes an odd number of levels. Keys outside the universe may be misclassified.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from tickerloom.llm.expressions import long_array
from tickerloom.runtime import Workspace

# Each level is shipped with every task. This limit fits about ten million keys against a universe of a trillion.
MAX_LEVEL_BITS = 1 << 28
# Each level requires a Spark job, so a few more bits per key are cheaper than more levels.
MAX_ERROR_RATE = 1 / 64


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.bitwiseAND(63))


def _bit_positions(key: Column, depth: int, num_bits: int, num_hashes: int) -> Column:
    def hash_to_position(hash_index: Column) -> Column:
        return pmod(xxhash64(lit(depth), hash_index, key), lit(num_bits)).cast("int")

    return transform(sequence(lit(1), lit(num_hashes)), hash_to_position)


@dataclass(frozen=True)
class Level:
    """A single Bloom filter in the cascade, using ``depth`` as its hash seed."""

    depth: int
    probes: int
    words: list[int]

    @classmethod
    def holding(
        cls, keys_df: DataFrame, num_keys: int, depth: int, error_rate: float
    ) -> "Level":
        """Build a Bloom filter for ``num_keys`` keys with a target false positive rate of ``error_rate``."""
        num_hashes = math.ceil(-math.log2(error_rate))
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        if 64 * num_words > MAX_LEVEL_BITS:
            raise ValueError(
                f"{num_keys} keys need more than {MAX_LEVEL_BITS} bits; split the list."
            )
        words_df = (
            keys_df.select(
                explode(
                    _bit_positions(col("key"), depth, 64 * num_words, num_hashes)
                ).alias("position")
            )
            .groupBy(shiftright("position", 6).alias("index"))
            .agg(bit_or(_bit_mask(col("position"))))
        )
        words = dict(words_df.collect())
        return cls(
            depth, num_hashes, [words.get(index, 0) for index in range(num_words)]
        )

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain ``key``. False positives are possible; false negatives are not."""
        words = long_array(self.words)
        return forall(
            _bit_positions(key, self.depth, 64 * len(self.words), self.probes),
            lambda position: words[shiftright(position, 6)].bitwiseAND(
                _bit_mask(position)
            )
            != 0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that separates members from non-members within a fixed universe."""

    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float | None = None
) -> BloomCascade:
    """Build the cascade for ``members_df`` within ``universe_df``.

    Both inputs need a non-null string ``key`` column, which may contain duplicates. The universe is scanned twice and
    never shuffled. By default the first level is sized to produce no more false positives than there are members, so
    all later work scales with the member count rather than the universe.
    """
    level_keys_df = members_df.select("key").distinct()
    num_keys = level_keys_df.count()
    if not num_keys:
        return BloomCascade(())
    levels = [
        Level.holding(
            level_keys_df,
            num_keys,
            0,
            error_rate or min(MAX_ERROR_RATE, num_keys / (universe_df.count() + 1)),
        )
    ]
    passing_df = (
        universe_df.filter(levels[0].passes(col("key")))
        .select("key")
        .distinct()
        .join(level_keys_df, "key", "left_anti")
    )
    with Workspace(members_df.sparkSession) as workspace:
        while num_keys := (
            false_positives_df := workspace.materialize(passing_df, "false-positives")
        ).count():
            levels.append(
                Level.holding(
                    false_positives_df,
                    num_keys,
                    len(levels),
                    error_rate or MAX_ERROR_RATE,
                )
            )
            level_keys_df, passing_df = false_positives_df, level_keys_df.filter(
                levels[-1].passes(col("key"))
            )
    return BloomCascade(tuple(levels))
