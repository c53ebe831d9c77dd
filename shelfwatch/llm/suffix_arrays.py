"""Enhanced suffix arrays: a suffix array, its inverse and its longest common prefix (LCP) array.

These replace a suffix tree. Every step is vectorized and takes linear memory and a logarithmic number of passes,
even for a sequence of one repeated symbol.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfwatch.llm.tasks import run_bounds

# Maximum number of symbols, boundaries or suffixes processed per batch.
SLAB_CELLS = 1 << 17


@dataclass(frozen=True)
class SuffixArray:
    """Enhanced suffix array of a sequence whose first and last symbols are unique sentinels."""

    starts: np.ndarray
    """The suffix array: the start position of each suffix, in lexicographic order."""
    ranks: np.ndarray
    """The inverse suffix array: the rank of the suffix starting at each position."""
    common: np.ndarray
    """The LCP array: for each rank, the length of the prefix that its suffix shares with the previous suffix."""

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the enhanced suffix array for a sequence of integers."""
        starts, ranks = _sort_suffixes(symbols)
        return cls(starts, ranks, _compute_lcp_array(symbols, starts, ranks))

    def branchings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every boundary between two children of an LCP interval, in batches of ``(first, boundary, stop)``.

        The suffixes in ``[first, boundary)`` are the interval's earlier children, and those in ``[boundary, stop)``
        are its next child. Two suffixes from opposite sides share a prefix of exactly ``common[boundary]`` symbols,
        and any two with a non-empty common prefix are on opposite sides of exactly one boundary.
        """
        size = len(self.common)
        forward_tree = _build_min_tree(self.common)
        reverse_tree = _build_min_tree(np.append(self.common, 0)[::-1])
        for start in range(0, size, SLAB_CELLS):
            boundaries = start + np.flatnonzero(self.common[start : start + SLAB_CELLS])
            depths = self.common[boundaries]
            stops = size - _find_last_below(
                reverse_tree, size - boundaries - 1, depths + 1
            )
            yield _find_last_below(
                forward_tree, boundaries - 1, depths
            ), boundaries, stops


def match_lengths(
    symbols: np.ndarray,
    left_positions: np.ndarray,
    right_positions: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the match length at each pair of distinct positions, scanning forwards (1) or backwards (-1)."""
    lengths = (symbols[left_positions] == symbols[right_positions]).astype(np.int64)
    pending, width = np.flatnonzero(lengths), 1
    while len(pending):
        width = max(min(2 * width, SLAB_CELLS // len(pending)), 1)
        offsets = direction * (lengths[pending, None] + np.arange(width))
        left, right = (
            symbols.take(positions[pending, None] + offsets, mode="clip")
            for positions in (left_positions, right_positions)
        )
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    starts = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    pending = np.arange(len(symbols))
    keys = symbols[starts]
    depth = 1
    while len(pending):
        bounds = run_bounds(keys)
        sizes = np.diff(bounds)
        ranks[starts[pending]] = np.repeat(pending[bounds[:-1]], sizes)
        pending = pending[np.repeat(sizes > 1, sizes)]
        tied = starts[pending]
        keys = ranks[tied] * len(symbols) + ranks[tied + depth]
        order = np.argsort(keys)
        starts[pending], keys, depth = tied[order], keys[order], 2 * depth
    return starts, ranks


def _compute_lcp_array(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    Only adjacent suffixes preceded by different symbols are compared, and those matches total O(n log n) symbols.
    Every other match ends at the same position as the match for the previous text position.
    """
    predecessors = starts[ranks - 1]
    irreducible = np.flatnonzero(
        (np.roll(symbols, 1) != symbols[predecessors - 1]) | (ranks == 0)
    )
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + match_lengths(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return np.maximum.accumulate(match_ends)[starts] - starts


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a range-minimum tree as a list of levels: the values, then the pairwise minima of each previous level."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(np.minimum(levels[-1][:-1:2], levels[-1][1::2]))
    return levels


def _find_last_below(
    min_tree: list[np.ndarray], indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each index, find the last index at or before it whose value is below the corresponding limit.

    The first value must be below all limits. Searches unresolved after two probes recurse one level up the tree.
    """
    values, *upper_levels = min_tree
    found = indices - (values[indices] >= limits)
    pending = np.flatnonzero(values[found] >= limits)
    if len(pending):
        parents = _find_last_below(
            upper_levels, (found[pending] - 1) // 2, limits[pending]
        )
        found[pending] = 2 * parents + (values[2 * parents + 1] < limits[pending])
    return found
