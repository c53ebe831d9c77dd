"""Build a bin-packing plan from a histogram of piece lengths.

A plan is a list of patterns, each with the number of sequences that use it. Every step repeats a pattern as often as
the counts allow, which exhausts or nearly exhausts one length. Plan size and planning time therefore depend on the
capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_SIZE = 3


class Pattern(NamedTuple):
    """A sequence layout used ``sequences`` times, with ``parts`` as (length, count) pairs and ``gap`` unused tokens."""

    gap: int
    parts: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, per_sequence: int, num_sequences: int) -> "Pattern":
        """Return a pattern for ``num_sequences`` of these sequences, each with ``per_sequence`` more pieces."""
        return Pattern(
            self.gap - length * per_sequence,
            (*self.parts, (length, per_sequence)),
            num_sequences,
        )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack ``histogram[length]`` pieces of each length, using exact fits first and best fit for the rest.

    Large complements can use up the short pieces that long leftover pieces need. So unless a plan reaches the lower
    bound on sequence count, smaller complements are also tried, down to best fit alone, and the best plan is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for max_complement_size in range(MAX_COMPLEMENT_SIZE, -1, -1):
        plans.append(_build_plan(histogram, capacity, max_complement_size))
        if count_sequences(plans[-1]) == lower_bound:
            return plans[-1]
    return min(*plans, _best_fit_decreasing(histogram, capacity), key=count_sequences)


def count_sequences(plan: list[Pattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in plan)


def _build_plan(
    histogram: Mapping[int, int], capacity: int, max_complement_size: int
) -> list[Pattern]:
    inventory = _PieceInventory(histogram, capacity)
    patterns, residual = [], {}
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            if parts := _find_exact_fit(
                inventory, length, capacity, max_complement_size
            ):
                patterns.append(Pattern(0, tuple(parts.items()), inventory.take(parts)))
            else:
                residual[length] = inventory.take(Counter([length]))
    return patterns + _best_fit_decreasing(residual, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two or three of their lengths.

    ``_ways[k][total]`` counts the ordered choices of ``k`` available lengths that sum to ``total``. A lookup is one
    array access, and adding or removing a length takes a few shifted array additions.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            if count:
                self.counts[length] = count
                self._index(length, 1)

    def complements(
        self, gap: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing tuples of ``size`` available lengths, up to ``max_length``, that sum to ``gap``."""
        if not self._ways[size, gap]:
            return
        if not size:
            yield ()
            return
        candidates = np.arange(min(gap, max_length), (gap - 1) // size, -1)
        candidates = candidates[
            (self.counts[candidates] > 0) & (self._ways[size - 1, gap - candidates] > 0)
        ]
        # Try balanced splits first, since short pieces are scarce and are needed for later gaps.
        for first in candidates[::-1].tolist():
            for rest in self.complements(gap - first, size - 1, first):
                yield first, *rest

    def available(self, parts: Counter) -> int:
        """Return how many complete sets of ``parts`` the inventory can supply."""
        return min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in parts.items()
        )

    def take(self, parts: Counter) -> int:
        """Remove as many complete sets of ``parts`` as possible and return the number removed."""
        num_sequences = self.available(parts)
        for length, per_sequence in parts.items():
            self.counts[length] -= per_sequence * num_sequences
            if not self.counts[length]:
                self._index(length, -1)
        return num_sequences

    def _index(self, length: int, sign: int) -> None:
        """Add ``length`` to the index (``sign=1``) or remove it (``sign=-1``).

        Expands (S + sign * x^length)^k by the binomial theorem, where S has a term x^n for each available length n.
        """
        width = self._ways.shape[1]
        for size, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                if (shift := power * length) < width:
                    self._ways[size, shift:] += (
                        coefficient
                        * sign**power
                        * self._ways[size - power, : width - shift]
                    )


def _find_exact_fit(
    inventory: _PieceInventory, max_length: int, capacity: int, max_complement_size: int
) -> Counter | None:
    """Find available pieces of ``max_length`` plus a small complement that fill a sequence exactly, or return None."""
    for per_sequence in range(
        min(capacity // max_length, inventory.counts[max_length]), 0, -1
    ):
        gap = capacity - per_sequence * max_length
        if gap > max_complement_size * max_length:
            break
        for size in range(max_complement_size + 1):
            for complement in inventory.complements(gap, size, max_length):
                parts = Counter({max_length: per_sequence}) + Counter(complement)
                if inventory.available(parts):
                    return parts
    return None


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Run best-fit decreasing, updating all sequences of a pattern at once."""
    by_gap = attrgetter("gap")
    patterns = [Pattern(capacity, (), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=by_gap))
            per_sequence = min(best_fit.gap // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // per_sequence)
            remaining -= per_sequence * num_sequences
            insort(
                patterns,
                best_fit.extended(length, per_sequence, num_sequences),
                key=by_gap,
            )
            if num_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                    key=by_gap,
                )
    return [pattern for pattern in patterns if pattern.parts]
