"""Detect and collapse periodic runs (tandem repeats) in text: consecutively repeated word sequences of any period.

Uses the branching tandem repeat test of Stoye and Gusfield (2002) on an enhanced suffix array:

1. A *square* is a word sequence immediately followed by itself. It is *branching* if the next word breaks the
   period. Its halves then start two suffixes that diverge in the LCP interval whose depth equals that period. So for
   each suffix on the smaller side of an interval, check whether the suffix one depth away is on the other side.
2. Rotating a branching square to the left while the words match enumerates all other squares of its run.
3. A run also ends in squares whose periods are multiples of its own. These are merged into the run.

This takes O(n log n) tests for n words, with no limit on the period. Each text is processed within its partition.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwatch.llm.suffix_arrays import SLAB_CELLS, SuffixArray, match_lengths
from shelfwatch.llm.tasks import map_chunks_with_passthrough, run_bounds
from shelfwatch.llm.words import Words, concat_ranges

DEFAULT_MIN_WORDS = 6
DEFAULT_MIN_PERIODS = 4

_IDENTITY_BYTE_TABLE = bytes(range(256))
_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*\S+")
_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_RESULT_SCHEMA = f"n_words bigint, runs array<{_RUN_SCHEMA}>, text string"


def collapse_periodic_runs(
    documents: DataFrame,
    min_words: int = DEFAULT_MIN_WORDS,
    min_periods: int = DEFAULT_MIN_PERIODS,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keys``, ``n_words``, ``runs``, and ``text`` with every run collapsed to its first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span of
    words, described by its ``start``, ``length`` and smallest ``period``. It must have at least ``min_words`` words
    and ``min_periods`` periods. Runs may overlap or nest, and are sorted by start and then period. A word is removed,
    with its leading whitespace, if it lies in any run beyond that run's first period. All other text is unchanged.

    A null or empty text has no runs and is returned unchanged. Texts are never truncated and need about 120 bytes of
    memory per word. Every input row produces one output row, including duplicates and rows with a null id, so empty
    input gives empty output. Other input columns are ignored, regardless of name. No shuffle is required.

    Pass all columns as ``keys`` to preserve them without a join. Result columns overwrite keys of the same name.
    """
    if min_periods < 2:
        raise ValueError("A run has at least two periods.")

    def collapse_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary())
        words = Words.split(texts, _IDENTITY_BYTE_TABLE)
        symbols, separators = _concat_with_separators(words)
        starts, lengths, periods = find_runs(symbols)
        qualifying = np.flatnonzero(
            lengths >= np.maximum(min_words, min_periods * periods)
        )
        starts = starts[qualifying]
        lengths = lengths[qualifying]
        periods = periods[qualifying]
        offsets = np.searchsorted(starts, separators)
        starts -= np.repeat(separators[:-1] + 1, np.diff(offsets))

        collapsed = [None] * len(batch)
        for row in np.flatnonzero(np.diff(offsets)).tolist():
            run_slice = slice(offsets[row], offsets[row + 1])
            collapsed[row] = _remove_word_ranges(
                texts[row].as_py(),
                starts[run_slice] + periods[run_slice],
                starts[run_slice] + lengths[run_slice],
            )
        runs = pa.StructArray.from_arrays(
            [starts, lengths, periods], ["start", "length", "period"]
        )
        collapsed = pc.coalesce(pa.array(collapsed, texts.type), texts).view(
            pa.large_string()
        )
        return [words.counts, pa.ListArray.from_arrays(offsets, runs), collapsed]

    return map_chunks_with_passthrough(
        documents, keys, ["text"], collapse_batch, _RESULT_SCHEMA
    )


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Return the starts, lengths and smallest periods of all runs of two or more periods, sorted by start and period.

    The first and last symbols must be unique sentinels.
    """
    suffix_array = SuffixArray.of(symbols)
    squares = np.hstack(
        [
            batch
            for intervals in suffix_array.branchings()
            for batch in _find_branching_squares(suffix_array, *intervals)
        ]
    )
    ends, periods = squares[:, np.lexsort(squares[::-1])]
    run_batches = [np.empty((3, 0), np.int64)]
    # The shortest square ending at a position is primitive. After dropping the squares contained in its run, the
    # shortest remaining one is also primitive. Only O(log n) runs can end at the same position.
    while len(ends):
        bounds = run_bounds(ends)
        end = ends[bounds[:-1]]
        period = periods[bounds[:-1]]
        length = 2 * period + match_lengths(
            symbols, end - 2 * period - 1, end - period - 1, -1
        )
        run_batches.append(np.stack((end - length, length, period)))
        exceeds_run = 2 * periods > np.repeat(length, np.diff(bounds))
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    runs = np.hstack(run_batches)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _concat_with_separators(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one symbol sequence, plus the positions of their separators. No two texts share a symbol."""
    separators = words.offsets + np.arange(len(words.offsets))
    alphabet_offsets = np.arange(len(separators)) * (len(words.vocabulary) + 1)
    symbols = np.insert(words.codes + 1, words.offsets, 0)
    return (
        symbols + np.repeat(alphabet_offsets, np.append(words.counts, 0) + 1),
        separators,
    )


def _find_branching_squares(
    suffix_array: SuffixArray, start: np.ndarray, split: np.ndarray, stop: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the ends and periods of squares that branch at the given LCP interval split points, in batches."""
    left_is_smaller = split - start <= stop - split
    smaller_start = np.where(left_is_smaller, start, split)
    sizes = np.minimum(split - start, stop - split)
    larger_start = np.where(left_is_smaller, split, start)
    larger_stop = np.where(left_is_smaller, stop, split)
    for low, high in pairwise(run_bounds(np.cumsum(sizes) // SLAB_CELLS)):
        interval_ids = np.repeat(np.arange(low, high), sizes[low:high])
        positions = suffix_array.starts[
            concat_ranges(smaller_start[low:high], sizes[low:high])
        ]
        depths = suffix_array.common[split[interval_ids]]
        rank_start = larger_start[interval_ids]
        rank_stop = larger_stop[interval_ids]
        for candidates in (positions + depths, positions - depths):
            ranks = suffix_array.ranks.take(candidates, mode="clip")
            matches = np.flatnonzero((rank_start <= ranks) & (ranks < rank_stop))
            yield np.stack(
                (
                    np.maximum(positions[matches], candidates[matches])
                    + depths[matches],
                    depths[matches],
                )
            )


def _remove_word_ranges(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove the given word ranges from a text. The ranges may overlap."""
    stripped = text.rstrip()
    words = _WORD_WITH_LEADING_SPACE.findall(stripped)
    coverage = np.cumsum(
        np.bincount(starts, minlength=len(words) + 1)
        - np.bincount(stops, minlength=len(words) + 1)
    )
    return b"".join(compress(words, (coverage == 0).tolist())) + text[len(stripped) :]
