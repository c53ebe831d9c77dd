"""Word shingle sets, with MinHash signatures and exact Jaccard comparison within a bounded group."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from shelfwatch.llm.words import (
    Words,
    make_lowercase_table,
    mix64,
    lengths_to_offsets,
    sorted_unique_per_segment,
)

SIGNATURE_TOKENS = 256

_LOWER_CASE = make_lowercase_table()
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. ``hashes[offsets[i]:offsets[i + 1]]`` holds set ``i`` as sorted, distinct 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build the set of ``shingle_size``-word shingles for each text, lowercasing ASCII letters only.

        A text with fewer words produces one shingle, and a text with no words produces an empty set.
        """
        words = Words.split(texts, _LOWER_CASE)
        is_shingle_start = words.remaining >= shingle_size
        is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
        hashes = words.shingle_hashes(shingle_size)[is_shingle_start]
        offsets = lengths_to_offsets(is_shingle_start)[words.offsets]
        return cls(*sorted_unique_per_segment(hashes, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def signatures(self) -> np.ndarray:
        """Return one MinHash signature row per set, with one byte for each of ``SIGNATURE_TOKENS`` permutations."""
        elements = (self.hashes >> 32).astype(np.uint32)
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        signatures = np.zeros((len(is_nonempty), SIGNATURE_TOKENS), np.uint8)
        if len(starts):
            min_hashes = np.array(
                [
                    np.minimum.reduceat(elements * multiplier, starts)
                    for multiplier in _MULTIPLIERS
                ]
            )
            signatures[is_nonempty] = mix64(min_hashes.T.astype(np.uint64)).astype(
                np.uint8
            )
        return signatures

    def part(self, start: int, stop: int) -> "ShingleSets":
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def similar(self, threshold_percent: int) -> np.ndarray:
        """Return a square boolean matrix marking the pairs with Jaccard similarity of at least ``threshold_percent``."""
        sizes = self.sizes
        order = np.argsort(self.hashes)
        hashes = self.hashes[order]
        set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        # Only shingles that occur in two or more sets get a column in the incidence matrix, which is built in blocks.
        is_repeat = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        is_shared = is_repeat[:-1] | is_repeat[1:]
        set_indices = set_indices[is_shared]
        columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

        intersections = np.zeros((len(sizes), len(sizes)), np.int64)
        n_columns = columns[-1] + 1 if len(columns) else 0
        block_width = _MATRIX_CELLS // len(sizes)
        for block_start in range(0, n_columns, block_width):
            cells = slice(
                *np.searchsorted(columns, (block_start, block_start + block_width))
            )
            block = np.zeros(
                (len(sizes), min(block_width, n_columns - block_start)), np.float32
            )
            block[set_indices[cells], columns[cells] - block_start] = 1
            intersections += (block @ block.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return (intersections > 0) & (
            100 * intersections
            >= threshold_percent * (sizes[:, None] + sizes - intersections)
        )
