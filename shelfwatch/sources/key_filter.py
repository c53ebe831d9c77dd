"""Bloom filter for pre-filtering a large table against a large key set without a shuffle.

This is a split-block Bloom filter stored as a DataFrame. A key's hash selects one row (its *block*) and sets one bit in
each of that row's words. The blocks are built with an aggregation and probed with a broadcast join, entirely in the
JVM. The block count is capped at ``MAX_BLOCKS``, so the broadcast size is bounded regardless of the number of keys.

The false positive rate is about 0.1% for up to 13 million keys and about 1% at 20 million. Beyond that the filter
becomes steadily less selective, but it never produces false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfwatch.sources.workspace import MAX_BROADCAST_BYTES

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
# Each in-memory row has two extra words: the block index and the null bitmap.
MAX_BLOCKS = MAX_BROADCAST_BYTES // (8 * (_WORDS_PER_BLOCK + 2))


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the key ``columns`` with ``n_blocks`` blocks. ``blocks`` stores only the non-empty ones."""

    columns: Sequence[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, approx_count: int | None = None) -> "KeyFilter":
        """Build a filter from all rows of ``keys``, including nulls. Pass ``approx_count`` to get a smaller filter."""
        n_blocks = (
            MAX_BLOCKS
            if approx_count is None
            else min(approx_count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        )
        block_index, masks = _place(keys, keys.columns, n_blocks)
        words = (
            F.bit_or(mask).alias(f"filter_word_{i}") for i, mask in enumerate(masks)
        )
        return cls(
            keys.columns,
            keys.groupBy(block_index.alias("filter_block")).agg(*words),
            n_blocks,
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._apply(df, "semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``: rows that definitely match no key."""
        return self._apply(df, "anti")

    def _apply(self, df: DataFrame, how: str) -> DataFrame:
        block_index, masks = _place(df, self.columns, self.n_blocks)
        filter_block_index, *words = (self.blocks[name] for name in self.blocks.columns)
        bit_checks = (word.bitwiseAND(mask) != 0 for word, mask in zip(words, masks))
        return df.join(
            F.broadcast(self.blocks),
            [block_index == filter_block_index, *bit_checks],
            how,
        )


def _place(
    df: DataFrame, columns: Sequence[str], n_blocks: int
) -> tuple[Column, list[Column]]:
    """Hash each row's key to a block index and a single-bit mask for each word."""

    def upcast_integral(name: str) -> Column:
        # Equal integers of different widths would hash differently.
        return (
            df[name].cast("bigint")
            if isinstance(df.schema[name].dataType, IntegralType)
            else df[name]
        )

    key_hash = F.xxhash64(*map(upcast_integral, columns))
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return F.pmod(key_hash, n_blocks), [
        F.call_function("shiftleft", one, offset) for offset in offsets
    ]
