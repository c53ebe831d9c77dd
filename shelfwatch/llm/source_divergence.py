"""Pairwise term distribution divergence between the sources of a language, and each source's overrepresented terms.

Each source, and the language as a whole, assigns every vocabulary term a *share*: its smoothed relative frequency in
parts per billion. The divergence of two shares p and q is the triangular discrimination (p - q)^2 / (p + q), rounded
down. All arithmetic uses exact integers.

The dense source-by-term matrix is never built. All terms absent from a source have the same *floor* share, so each
pair starts from a baseline (the divergence of its floors times the vocabulary size) and only postings contribute
corrections. Corrections are streamed through *tiles*, each covering two blocks of sources and one partition of the
terms, so a task holds one small matrix regardless of the number of sources and terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.postings import DEFAULT_BLOCK_BYTES, term_frequencies
from shelfwatch.llm.tasks import map_partitions, run_bounds, whole_groups
from shelfwatch.operators.picks import top_n_per_key
from shelfwatch.operators.slices import (
    Slices,
    broadcast_or_skew_join,
    overall_sum,
    position,
)
from shelfwatch.sources.workspace import materialize, short_lived_tables

SHARE_SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_GROUP = ["lang", "source"]
_LEAST_TILE_POSTINGS = 4096
_SIGN_BIT = -(2**63)
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class DivergenceConfig:
    """Reporting options and per-task memory limits. Only ``min_documents`` and ``top_terms`` affect the result."""

    min_documents: int = 10
    """Minimum document frequency for a term to be included in a language's vocabulary."""
    top_terms: int = 10
    block_bytes: int = DEFAULT_BLOCK_BYTES
    block_sources: int = 256


def compute_source_divergence(
    documents: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compare the sources of each language. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the divergence from that
    source summed over the vocabulary. Where ``part`` is ``term``, the items are the source's most overrepresented
    terms relative to its language. Ranks start at 1 in each part, by descending value, with ties broken by the item's
    UTF-8 bytes.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and texts are never truncated. A source with no terms
    gets a uniform distribution, and all pairs have the value 0 in a language with an empty vocabulary. Every row counts
    as a document, including duplicates, and empty input produces no rows. Other input columns are ignored.
    """
    with short_lived_tables(documents.sparkSession) as persist_result:
        term_counts = term_frequencies(
            documents, config.min_documents, config.block_bytes
        )
        frequencies = materialize(term_counts, "term-frequencies")
        group_stats = materialize(
            _compute_group_stats(documents, frequencies, config.block_sources),
            "sources",
        )
        postings = broadcast_or_skew_join(frequencies, group_stats, _GROUP, "term_id")
        postings = postings.withColumn(
            "share", smoothed_share(F.col("occurrences"), "total", "n_terms")
        )
        pairs = _rank_source_pairs(postings, group_stats, config.block_sources)
        return persist_result(
            pairs.union(_top_overrepresented_terms(postings, config.top_terms)),
            "source-audit",
        )


def smoothed_share(occurrences: Column, total_col: str, n_terms_col: str) -> Column:
    """Compute a term's smoothed share from the total count and vocabulary size columns, or 1 if there are no terms."""
    numerator = occurrences.cast("bigint") + PSEUDO_COUNT
    denominator = F.col(total_col) + PSEUDO_COUNT * F.col(n_terms_col)
    # Scaling overflows 64 bits for a large corpus's most frequent terms. Use slower decimal arithmetic only for those.
    scaled = (
        F.try_multiply(numerator, F.lit(SHARE_SCALE)),
        numerator.cast("decimal(20, 0)") * SHARE_SCALE,
    )
    quotient = F.coalesce(
        *(F.call_function("div", product, denominator) for product in scaled)
    )
    return F.when(denominator > 0, quotient + 1).otherwise(1)


def _compute_group_stats(
    documents: DataFrame, frequencies: DataFrame, sources_per_block: int
) -> DataFrame:
    """Return the totals, source index (``number``) and tiling parameters for each (language, source) group."""
    group_keys = documents.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in _GROUP)
    )
    totals = (
        frequencies.unionByName(group_keys, allowMissingColumns=True)
        .groupBy(*_GROUP)
        .agg(
            F.coalesce(F.sum("occurrences"), F.lit(0)).alias("total"),
            F.count("occurrences").alias("postings"),
        )
    )
    totals = materialize(totals, "source-totals")
    by_lang = Slices.of(totals, ["lang"], ["source"])
    group_stats = by_lang.scan(
        totals,
        number=position(),
        n_sources=overall_sum(F.lit(1)),
        lang_total=overall_sum("total"),
        lang_postings=overall_sum("postings"),
    )
    vocab_sizes = frequencies.groupBy("lang").agg(
        F.count_distinct("term_id").alias("n_terms")
    )
    n_blocks = F.ceil(F.col("n_sources") / sources_per_block)
    # Partition the terms as finely as possible without a tile writing more pairs than it reads postings.
    postings_per_tile = F.greatest(
        F.least("n_sources", F.lit(sources_per_block)) ** 2, F.lit(_LEAST_TILE_POSTINGS)
    )
    return by_lang.join(group_stats, vocab_sizes, "left").select(
        *_GROUP,
        "total",
        "lang_total",
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        (F.col("number") - 1).alias("number"),
        n_blocks.alias("n_blocks"),
        (F.floor(F.col("lang_postings") / n_blocks / postings_per_tile) + 1).alias(
            "n_parts"
        ),
    )


def _top_overrepresented_terms(postings: DataFrame, top_terms: int) -> DataFrame:
    overrepresented = (
        postings.withColumn(
            "usual", smoothed_share(F.col("lang_occurrences"), "lang_total", "n_terms")
        )
        .filter("share > usual")
        .selectExpr(
            *_GROUP,
            "term AS item",
            "(share - usual) * (share - usual) DIV (share + usual) AS value",
        )
    )
    ranked_terms = top_n_per_key(
        overrepresented, _GROUP, [F.desc("value"), "item"], top_terms
    )
    return ranked_terms.selectExpr(
        *_GROUP, "'term' AS part", "item", "value", "pos AS rank"
    )


def _rank_source_pairs(
    postings: DataFrame, group_stats: DataFrame, sources_per_block: int
) -> DataFrame:
    def assign_tiles(
        df: DataFrame, term_partition: Column, header: Column
    ) -> DataFrame:
        """Replicate each row to the tiles that pair its source block with each block of the language."""
        source_block = F.floor(F.col("number") / sources_per_block)
        other_block = F.col("other_block")
        tile = F.xxhash64(
            "lang",
            F.least(source_block, other_block),
            F.greatest(source_block, other_block),
            "part",
        )
        # Headers get a negative term ID so they sort before the postings. It must differ per tile, or a task would
        # treat the headers of all tiles without postings as a single term and buffer them together.
        term_id = F.coalesce("term_id", tile.bitwiseOR(_SIGN_BIT)).alias("term_id")
        return (
            df.withColumn("part", term_partition)
            .withColumn("other_block", F.expr("explode(sequence(0L, n_blocks - 1))"))
            .select(
                tile.alias("tile"), term_id, "number", "share", header.alias("header")
            )
        )

    def compute_partial_divergences(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tile_chunks = (
            (chunk["tile"][start].as_py(), chunk.slice(start, stop - start))
            for chunk in whole_groups(chunks, "term_id")
            for start, stop in pairwise(run_bounds(chunk["tile"].to_numpy()))
        )
        return (
            _compute_tile_contributions(map(itemgetter(1), group), sources_per_block)
            for _, group in groupby(tile_chunks, itemgetter(0))
        )

    floor_shares = group_stats.withColumns(
        {"term_id": F.lit(None), "share": smoothed_share(F.lit(0), "total", "n_terms")}
    )
    # For each pair of blocks, only the first tile contributes the baseline divergence.
    header = F.expr("struct(lang, source, if(part = 0, n_terms, 0) AS n_terms)")
    headers = assign_tiles(
        floor_shares, F.expr("explode(sequence(0L, n_parts - 1))"), header
    )
    tiled = headers.union(
        assign_tiles(postings, F.pmod(F.xxhash64("term_id"), "n_parts"), F.lit(None))
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions(
        "tile", "term_id", "number"
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    )
    return (
        map_partitions(
            sorted_tiles,
            compute_partial_divergences,
            "lang string, one string, other string, value bigint",
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
        .select(
            *_GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank")
        )
    )


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_contributions(
    chunks: Iterator[pa.RecordBatch], sources_per_block: int
) -> list:
    """Compute one tile's contribution to the divergence of each of its source pairs. A term must not span chunks."""
    first_chunk = next(chunks)
    headers = first_chunk.slice(0, len(first_chunk) - first_chunk["header"].null_count)
    source_numbers = headers["number"].to_numpy()
    floor_shares = headers["share"].to_numpy()
    langs, sources, n_terms = headers["header"].flatten()
    corrections = _DivergenceCorrections(floor_shares)
    for chunk in chain([first_chunk.slice(len(headers))], chunks):
        source_indices = np.searchsorted(source_numbers, chunk["number"].to_numpy())
        corrections.add(
            chunk["term_id"].to_numpy(), source_indices, chunk["share"].to_numpy()
        )

    blocks = source_numbers // sources_per_block
    left, right = np.nonzero(
        np.triu((blocks == blocks[0])[:, None] & (blocks == blocks[-1]), 1)
    )
    return [
        langs.take(left),
        sources.take(left),
        sources.take(right),
        corrections.values(n_terms[0].as_py())[left, right],
    ]


class _DivergenceCorrections:
    """Accumulates corrections to each source pair's baseline divergence, which assumes neither contains any term."""

    def __init__(self, floor_shares: np.ndarray):
        self._floors = floor_shares
        self._if_both_lack = _divergence(floor_shares[:, None], floor_shares)
        self._sums = np.zeros_like(self._if_both_lack)

    def add(
        self, term_ids: np.ndarray, source_indices: np.ndarray, shares: np.ndarray
    ) -> None:
        """Accumulate a batch of postings. It must be sorted by term and include every posting of its terms."""
        # First assume no other source has the term. That correction depends only on the share, and most shares repeat.
        packed_keys, key_counts = np.unique(
            shares * len(self._floors) + source_indices, return_counts=True
        )
        for start in range(0, len(packed_keys), _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            batch_shares, batch_sources = np.divmod(
                packed_keys[batch], len(self._floors)
            )
            delta = (
                _divergence(batch_shares[:, None], self._floors)
                - self._if_both_lack[batch_sources]
            )
            np.add.at(self._sums, batch_sources, key_counts[batch, None] * delta)

        # Then, where both sources have the term, replace their two one-sided corrections with the exact one.
        left = np.arange(len(term_ids))
        for offset in count(1):
            left = left[left < len(term_ids) - offset]
            if not len(left := left[term_ids[left] == term_ids[left + offset]]):
                return
            left_sources = source_indices[left]
            right_sources = source_indices[left + offset]
            p = shares[left]
            q = shares[left + offset]
            already_counted = _divergence(p, self._floors[right_sources]) + _divergence(
                self._floors[left_sources], q
            )
            cells = left_sources * len(self._floors) + right_sources
            np.add.at(
                self._sums.ravel(),
                cells,
                _divergence(p, q) - already_counted + self._if_both_lack.ravel()[cells],
            )

    def values(self, n_terms: int) -> np.ndarray:
        """Return the baseline divergence for ``n_terms`` terms plus the accumulated corrections."""
        return n_terms * self._if_both_lack + self._sums + self._sums.T
