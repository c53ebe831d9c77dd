"""Compute term frequencies per language and source with single-pass in-memory indexing (Heinz and Zobel, 2003).

1. Each task adds its documents' postings to a *block* with its own dictionary, until it reaches the memory limit.
2. The block is spilled as a *run*, sorted by term within each hash shard and split into *pages*.
3. Spark shuffles the pages by shard and sorts them by first term for a heap-based k-way merge. A page is opened only
   when the merge reaches its first term, so the heap holds at most one page per run. The shard count scales with the
   input size, so the open pages stay few or small regardless of the number of runs.

Texts are read once and never shuffled. A term that occurs in every document costs one entry per run, and a skewed
language or source is distributed over all shards like any other.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import batched, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.tasks import map_partitions, estimate_num_partitions, run_bounds
from shelfwatch.llm.words import Words, make_lowercase_table, lengths_to_offsets

DEFAULT_BLOCK_BYTES = 48 << 20

# A term, its document frequency, and its postings as parallel lists of sources and occurrence counts.
TermEntry = tuple[bytes, int, list[str], list[int]]

_LETTERS = make_lowercase_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
_POSTINGS_PER_PAGE = 2048
_INPUT_BYTES_PER_SHARD = 16 << 20
_ROWS_PER_BATCH = 20_000
# Approximate memory overhead of a Python dict key, excluding its characters.
_KEY_BYTES = 120
_PAGE_SCHEMA = """
    shard int, lang string, terms array<binary>, documents array<bigint>, n_postings array<int>,
    sources array<string>, source_codes array<int>, occurrences array<bigint>
"""
_FREQUENCY_SCHEMA = "lang string, term binary, term_id bigint, lang_occurrences bigint, source string, occurrences bigint"


def term_frequencies(
    documents: DataFrame, min_doc_freq: int = 1, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Count ``occurrences`` per ``lang``, ``term`` and ``source``.

    Only terms that appear in at least ``min_doc_freq`` documents of their language are returned. Each row also has the
    term's total across sources, ``lang_occurrences``, and a ``term_id`` that is unique within its language. A term is a
    sequence of letters and non-ASCII characters, with A to Z lowercased. ``block_bytes`` limits the memory of a task's
    block and does not affect the counts.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string, and texts are never truncated. Duplicate rows
    count as separate documents, and empty input produces no rows. Other input columns are ignored.
    """
    texts = documents.select(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("lang", "source", "text")
        )
    )
    n_tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = estimate_num_partitions(texts, _INPUT_BYTES_PER_SHARD)

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        block = _PostingsBlock()
        for batch in batches:
            block.add(batch)
            if block.nbytes >= block_bytes:
                yield from block.spill(n_shards)
                block = _PostingsBlock()
        yield from block.spill(n_shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = _aggregate_frequencies(_read_pages(batches), min_doc_freq, n_shards)
        return (list(zip(*row_batch)) for row_batch in batched(rows, _ROWS_PER_BATCH))

    pages = map_partitions(texts, build_runs, _PAGE_SCHEMA).repartitionById(
        n_tasks, F.col("shard") % n_tasks
    )
    merged = map_partitions(
        pages.sortWithinPartitions("shard", "lang", F.col("terms")[0]),
        merge,
        _FREQUENCY_SCHEMA,
    )
    return merged.withColumn("term", F.col("term").cast("string"))


def merge_pages(pages: Iterable[Iterator[TermEntry]]) -> Iterator[TermEntry]:
    """Merge the entries of all pages in term order. Pages must be non-empty, sorted, and ordered by first term."""
    heap: list[tuple[bytes, int, TermEntry, Iterator[TermEntry]]] = []

    def drain(max_term: bytes | None) -> Iterator[TermEntry]:
        while heap and (max_term is None or heap[0][0] <= max_term):
            _, tiebreaker, entry, remaining = heap[0]
            yield entry
            if next_entry := next(remaining, None):
                heapreplace(heap, (next_entry[0], tiebreaker, next_entry, remaining))
            else:
                heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from drain(first_entry[0])
        heappush(heap, (first_entry[0], page_index, first_entry, page))
    yield from drain(None)


class _PostingsBlock:
    """In-memory postings, keyed by a term id and a (language, source) group id packed into one integer."""

    def __init__(self):
        self._terms: dict[bytes, int] = defaultdict(count().__next__)
        self._groups: dict[tuple[str, str], int] = defaultdict(count().__next__)
        self._postings: list[tuple[np.ndarray, ...]] = []
        self._content_bytes = 0

    @property
    def nbytes(self) -> int:
        """Estimated memory usage of the block, in bytes."""
        return self._content_bytes + _KEY_BYTES * (
            len(self._terms) + 2 * len(self._groups)
        )

    def add(self, batch: pa.RecordBatch) -> None:
        """Add the batch's term and document frequencies per (language, source) group."""
        words = Words.split(batch["text"], _LETTERS)
        if not len(words.codes):
            return
        n_known_terms = len(self._terms)
        vocabulary = words.vocabulary.cast(pa.large_binary())
        term_ids = _lookup_ids(self._terms, vocabulary.to_numpy(zero_copy_only=False))
        group_ids = _lookup_ids(
            self._groups, zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        )
        rows = np.repeat(np.arange(len(batch)), words.counts)
        term_doc_keys, occurrences = np.unique(
            term_ids[words.codes] * len(batch) + rows, return_counts=True
        )
        term_id, row = np.divmod(term_doc_keys, len(batch))
        self._postings.append(
            _sum_by_key(term_id << 32 | group_ids[row], occurrences, np.ones_like(row))
        )
        self._content_bytes += sum(column.nbytes for column in self._postings[-1])
        self._content_bytes += int(
            pc.binary_length(vocabulary).to_numpy()[term_ids >= n_known_terms].sum()
        )

    def spill(self, n_shards: int) -> Iterator[list]:
        """Flush the postings as a sorted run, yielding its pages in columnar form."""
        if not self._postings:
            return
        keys, occurrences, doc_freqs = _sum_by_key(
            *map(np.concatenate, zip(*self._postings))
        )
        self._postings.clear()
        term_ids, group_ids = np.divmod(keys, 1 << 32)
        terms = pa.array(list(self._terms), pa.large_binary())
        langs, sources = (pa.array(names, pa.string()) for names in zip(*self._groups))
        term_shards = (
            np.fromiter(map(xxh3_64_intdigest, self._terms), np.uint64) % n_shards
        ).astype(np.int64)

        # Each term gets one entry per (shard, language) pair, and no page spans two such pairs.
        shard_lang_keys = (
            term_shards[term_ids] * len(langs)
            + langs.dictionary_encode().indices.to_numpy()[group_ids]
        )
        sort_keys = (
            shard_lang_keys * len(terms)
            + pc.rank(terms).to_numpy().astype(np.int64)[term_ids]
            - 1
        )
        order = np.argsort(sort_keys)
        entry_offsets = run_bounds(sort_keys[order])
        first_postings = order[entry_offsets[:-1]]
        page_offsets = np.union1d(
            run_bounds(shard_lang_keys[first_postings]),
            run_bounds(entry_offsets[:-1] // _POSTINGS_PER_PAGE),
        )

        # Dictionary-encode the sources per page: each is stored once, and postings refer to it by index.
        page_ids = np.repeat(
            np.arange(len(page_offsets) - 1), np.diff(entry_offsets[page_offsets])
        )
        page_group_keys, codes = np.unique(
            page_ids << 32 | group_ids[order], return_inverse=True
        )
        source_offsets = run_bounds(page_group_keys >> 32)
        yield [
            term_shards[term_ids[first_postings[page_offsets[:-1]]]],
            langs.take(group_ids[first_postings[page_offsets[:-1]]]),
            pa.ListArray.from_arrays(
                page_offsets, terms.take(term_ids[first_postings])
            ),
            pa.ListArray.from_arrays(
                page_offsets, np.add.reduceat(doc_freqs[order], entry_offsets[:-1])
            ),
            pa.ListArray.from_arrays(page_offsets, np.diff(entry_offsets)),
            pa.ListArray.from_arrays(
                source_offsets, sources.take(page_group_keys & 0xFFFFFFFF)
            ),
            pa.ListArray.from_arrays(
                entry_offsets[page_offsets], codes - source_offsets[page_ids]
            ),
            pa.ListArray.from_arrays(entry_offsets[page_offsets], occurrences[order]),
        ]


def _lookup_ids(dictionary: dict, keys: Iterable[Hashable]) -> np.ndarray:
    return np.fromiter(map(dictionary.__getitem__, keys), np.int64)


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys and each column's sum per key."""
    order = np.argsort(keys)
    starts = run_bounds(keys[order])[:-1]
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in columns
    )


def _read_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str], Iterator[TermEntry]]]:
    """Yield ``((shard, lang), entries)`` for each page."""
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for (
            shard,
            lang,
            terms,
            doc_freqs,
            n_postings,
            sources,
            codes,
            occurrences,
        ) in zip(*columns):
            spans = [
                slice(*span)
                for span in pairwise(lengths_to_offsets(n_postings).tolist())
            ]
            postings = [
                map(values.tolist().__getitem__, spans)
                for values in (sources[codes], occurrences)
            ]
            yield (int(shard), lang), zip(terms.tolist(), doc_freqs.tolist(), *postings)


def _aggregate_frequencies(
    pages: Iterable[tuple], min_doc_freq: int, n_shards: int
) -> Iterator[tuple]:
    """Merge the pages of each shard and language, sum the counts per term, and drop terms below ``min_doc_freq``."""
    get_key, get_value = itemgetter(0), itemgetter(1)
    for (shard, lang), shard_lang_pages in groupby(pages, get_key):
        entries_by_term = groupby(
            merge_pages(map(get_value, shard_lang_pages)), get_key
        )
        for term_id, (term, entries) in zip(count(shard, n_shards), entries_by_term):
            doc_freq, counts_by_source = 0, {}
            for _, entry_doc_freq, sources, occurrences in entries:
                doc_freq += entry_doc_freq
                for source, term_freq in zip(sources, occurrences):
                    counts_by_source[source] = (
                        counts_by_source.get(source, 0) + term_freq
                    )
            if doc_freq >= min_doc_freq:
                total = sum(counts_by_source.values())
                yield from [
                    (lang, term, term_id, total, *posting)
                    for posting in counts_by_source.items()
                ]
