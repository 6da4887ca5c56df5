"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed in Spark SQL."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.runtime import materialize

MAX_BYTES = 32 << 20
_WORDS_PER_BLOCK = 4
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter over the single column of ``keys``, stored as a table of 256-bit blocks.

    Each key sets 8 bits in one block. At 16 bits per key, the false positive rate is about 1 in 700.
    The bitset is capped at ``max_bytes`` so it can be broadcast; a key set too large for the cap
    only raises the false positive rate.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: float = 16, max_bytes: int = MAX_BYTES
    ):
        target_blocks = math.ceil(keys.count() * bits_per_key / _BLOCK_BITS)
        self.block_count = max(1, min(target_blocks, 8 * max_bytes // _BLOCK_BITS))
        key = keys[0]
        words = [F.bit_or(mask) for mask in self._masks(key)]
        self._blocks = materialize(
            keys.groupBy(self._block(key)).agg(F.array(words).alias("bits"))
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if ``key_col`` is null or definitely not in the set."""
        might_contain = F.col(key_col).isNotNull()
        for word_index, mask in enumerate(self._masks(F.col(key_col))):
            might_contain &= F.col("bits")[word_index].bitwiseAND(mask).eqNullSafe(mask)
        return (
            df.select("*", self._block(F.col(key_col)))
            .join(F.broadcast(self._blocks), "block", "left")
            .select(*df.columns, might_contain.alias(output_col))
        )

    def _block(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.block_count)).alias("block")

    @staticmethod
    def _masks(key: Column) -> list[Column]:
        """Return a mask of two bits per block word, each indexed by six bits of a second hash."""
        bit_hash = F.xxhash64(key, F.lit("bits"))
        bits = [
            F.call_function(
                "shiftleft", F.expr("1L"), F.shiftright(bit_hash, 6 * n).bitwiseAND(63)
            )
            for n in range(2 * _WORDS_PER_BLOCK)
        ]
        return [first.bitwiseOR(second) for first, second in zip(bits[::2], bits[1::2])]
