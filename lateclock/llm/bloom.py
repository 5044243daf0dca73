"""A blocked Bloom filter implemented entirely with DataFrame operations.

Each key hashes to one block of eight 64-bit words (a cache line) and sets one bit per word. The
filter is stored as one row per block, so a probe is a single broadcast hash lookup.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the `key` column, using at most `max_blocks` 64-byte blocks.

        Exceeding that capacity raises the false positive rate but never causes false negatives.
        """
        n_blocks = min(df.count() // KEYS_PER_BLOCK + 1, max_blocks)
        words = [
            bit_or(mask).alias(f"word_{i}")
            for i, mask in enumerate(_bit_masks(df[key]))
        ]
        return cls(
            df.groupBy(_block(df[key], n_blocks).alias("block")).agg(*words), n_blocks
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key may be in the filter, with no false negatives and no shuffle."""
        block, *words = (self.blocks[name] for name in self.blocks.columns)
        bit_checks = [
            w.bitwiseAND(mask) != 0
            for w, mask in zip(words, _bit_masks(df[key]), strict=True)
        ]
        join_condition = reduce(
            and_, bit_checks, block == _block(df[key], self.n_blocks)
        )
        return df.join(broadcast(self.blocks), join_condition, "left_semi")


def _block(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(n_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per word, each derived from six bits of the key's hash."""
    positions = (
        shiftright(xxhash64(key), 6 * word).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in positions
    ]
