"""A DataFrame-based blocked Bloom filter for pruning rows before a shuffle join.

Each key hashes to one 512-bit block and sets one bit in each of its eight words, so a probe reads a
single block (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from creditloom.llm.columns import unique_column_name
from creditloom.sources.scratch import checkpoint

BITS_PER_KEY = 16
# Caps the filter at 32 MiB. Above 16 million keys, the false positive rate increases.
MAX_BLOCKS = 2**19

_WORDS = range(8)
_BLOCK_BITS = 64 * len(_WORDS)


@dataclass(frozen=True)
class BlockedBloom:
    """A Bloom filter with ``size`` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloom":
        """Build a filter from the ``key`` column, including nulls. ``df`` is scanned twice."""
        num_blocks = min(
            max(math.ceil(df.count() * BITS_PER_KEY / _BLOCK_BITS), 1), max_blocks
        )
        key_hash = col("hashed")
        blocks = (
            df.select(xxhash64(key).alias("hashed"))
            .groupBy(pmod(key_hash, lit(num_blocks)).alias("number"))
            .agg(
                array(
                    *(bit_or(_bit_mask(key_hash, word_index)) for word_index in _WORDS)
                ).alias("words")
            )
        )
        return cls(checkpoint(blocks), num_blocks)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and rows whose key is definitely not.

        ``key`` must have the same type as the filter's source column. ``df`` is not shuffled.
        """
        hash_column = unique_column_name(df, "hashed")
        block_column = unique_column_name(df, "block")
        blocks = broadcast(
            self.blocks.select(struct("number", "words").alias(block_column))
        )
        join_condition = (
            pmod(col(hash_column), lit(self.size)) == col(block_column)["number"]
        )
        joined_df = df.withColumn(hash_column, xxhash64(key)).join(
            blocks, join_condition, "left"
        )
        bit_checks = (
            col(block_column)["words"][w].bitwiseAND(_bit_mask(col(hash_column), w))
            != 0
            for w in _WORDS
        )
        might_contain = reduce(operator.and_, bit_checks).eqNullSafe(True)
        return (
            joined_df.filter(might_contain).drop(hash_column, block_column),
            joined_df.filter(~might_contain).drop(hash_column, block_column),
        )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = (
        shiftrightunsigned(xxhash64(key_hash), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
