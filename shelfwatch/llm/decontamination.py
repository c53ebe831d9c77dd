"""Benchmark contamination detection using a prefix-filtered set join (based on Xiao et al., 2008).

A *window* of consecutive words in a benchmark item is a set of positional shingles. A document contains the window
only if it contains all of them, so with shingles ordered by ascending frequency the prefix is just the rarest one.

1. A first pass counts the benchmark's shingles across all documents to select each window's prefix.
2. A second pass emits a probe row, with the surrounding words, for each occurrence of a prefix shingle.
3. Probes are joined to windows on the shingle. Length and positional filters prune windows that cannot fit, and
   the remaining candidates are verified word by word.

Both passes test shingles against a fixed-size bitmap, so only probes are shuffled, never full texts. The benchmark
stays distributed and can be any size: a more saturated bitmap only lets more false positives through to the join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import drop_rejected, with_fallback_ids
from shelfwatch.llm.tasks import map_partitions
from shelfwatch.llm.words import (
    Words,
    make_lowercase_table,
    lengths_to_offsets,
    concat_ranges,
)
from shelfwatch.operators.slices import Slices, skew_join
from shelfwatch.sources.workspace import count_rows, materialize, short_lived_tables

DEFAULT_WINDOW_WORDS = 10
DEFAULT_FILTER_BITS = 1 << 26
_SHINGLE_WORDS = 3
_ALPHANUMERIC = make_lowercase_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    filter_bits: int = DEFAULT_FILTER_BITS,
) -> DataFrame:
    """Search each document's full ``text`` for every window of every benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. An item shorter than a window
    is treated as one window. Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted
    matching ``item_ids``, the maximal ``spans`` of matched words as zero-based offsets, and ``contaminated``.

    Null and empty texts have no words: such documents are clean and such items match nothing. Long texts are never
    truncated. Duplicate items count once, items that share a window are all listed, and an item with a null id
    matches words but is not listed. Each document row produces one output row, including duplicates and rows with a
    null id. Empty input therefore returns no rows, and an empty benchmark leaves all documents clean. Other input
    columns are ignored regardless of name.
    """
    row_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = documents.select(row_key.alias("doc"), "text")
    with short_lived_tables(documents.sparkSession) as persist_result:
        item_windows = materialize(
            _build_benchmark_windows(benchmark, window_words), "windows"
        )
        prefixes = materialize(
            _select_prefix_shingles(item_windows, texts, filter_bits), "prefixes"
        )
        probes = materialize(
            _build_probes(
                texts, _ShingleFilter.of(prefixes, filter_bits), window_words
            ),
            "probes",
        )
        matches = materialize(
            _verify_matches(probes.filter("shingle IS NOT NULL"), prefixes), "hits"
        )

        item_lookup = item_windows.select(
            F.concat_ws(" ", "words").alias("window"), "item_id"
        ).distinct()
        # Deduplicate so that a window repeated within a document is joined to its items only once.
        doc_windows = matches.select("doc", "window", F.xxhash64("doc").alias("lot"))
        items = Slices.of(doc_windows, ["window"], ["lot"], count_rows(matches)).join(
            doc_windows.distinct(), item_lookup
        )
        items = items.groupBy("doc").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        result = (
            probes.filter("shingle IS NULL")
            .join(_merge_spans(matches).join(items, "doc"), "doc", "left")
            .select(
                "doc.doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.coalesce("spans", F.array()).alias("spans"),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )
        return persist_result(result, "contamination")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Drop all rows of each contaminated id, keeping all columns. Rows with a null id are evaluated individually."""
    contamination = find_contamination(
        with_fallback_ids(documents), benchmark, window_words
    )
    return drop_rejected(documents, contamination.filter("contaminated"))


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap membership filter over shingle hashes, with the widths in words of the shingles it contains."""

    bitmap: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, n_bits: int) -> Broadcast:
        """Build the filter by aggregation and broadcast it. Collects at most one row per 64 bits for any input size."""
        bitmap = np.zeros(max(n_bits // 64, 1), np.int64)
        bitmap_words = (
            shingles.groupBy(
                (F.shiftrightunsigned("shingle", 6) % len(bitmap)).alias("word")
            )
            .agg(
                F.expr("bit_or(shiftleft(1L, shingle & 63)) AS bits"),
                F.expr("bit_or(shiftleft(1, width)) AS widths"),
            )
            .toArrow()
        )
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        width_mask = np.bitwise_or.reduce(bitmap_words["widths"].to_numpy())
        widths = [
            width for width in range(1, _SHINGLE_WORDS + 1) if width_mask >> width & 1
        ]
        return shingles.sparkSession.sparkContext.broadcast(
            cls(bitmap.view(np.uint64), widths)
        )

    def find(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of matching shingles of ``width`` words. May include false positives."""
        hashes = words.shingle_hashes(width)
        is_set = (
            self.bitmap[((hashes >> 6) % len(self.bitmap)).view(np.int64)]
            >> (hashes & 63)
            & 1
        )
        positions = np.flatnonzero(is_set)
        positions = positions[words.remaining[positions] >= width]
        return positions, hashes[positions].view(np.int64)


def _build_word_lists(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.vocabulary.take(words.codes[concat_ranges(starts, lengths)]),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item window, with its ``words`` and the ordered hashes of its ``width``-word ``shingles``."""

    def generate_windows(batches):
        for batch in batches:
            words = Words.split(batch["text"], _ALPHANUMERIC)
            window_lengths = np.minimum(words.counts, window_words)
            for width in range(1, _SHINGLE_WORDS + 1):
                item_idx = np.flatnonzero(
                    np.minimum(window_lengths, _SHINGLE_WORDS) == width
                )
                n_windows = words.counts[item_idx] - window_lengths[item_idx] + 1
                starts = concat_ranges(words.offsets[item_idx], n_windows)
                row_idx = np.repeat(item_idx, n_windows)
                n_shingles = window_lengths[row_idx] - width + 1
                hashes = words.shingle_hashes(width)[
                    concat_ranges(starts, n_shingles)
                ].view(np.int64)
                yield [
                    batch["item_id"].take(row_idx),
                    _build_word_lists(words, starts, window_lengths[row_idx]),
                    np.full(len(row_idx), width),
                    pa.ListArray.from_arrays(lengths_to_offsets(n_shingles), hashes),
                ]

    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, words array<string>, width int, shingles array<bigint>"
    return map_partitions(items, generate_windows, schema)


def _select_prefix_shingles(
    item_windows: DataFrame, texts: DataFrame, filter_bits: int
) -> DataFrame:
    """For each distinct window, select the ``shingle`` rarest in the documents and its ``offset`` in the window."""
    shingles = item_windows.select(
        "words", "width", F.posexplode("shingles").alias("offset", "shingle")
    )
    shingle_filter = _ShingleFilter.of(shingles, filter_bits)

    def count_shingles(batches):
        for batch in batches:
            words = Words.split(batch["text"], _ALPHANUMERIC)
            for width in shingle_filter.value.widths:
                yield np.unique(
                    shingle_filter.value.find(words, width)[1], return_counts=True
                )

    partial_counts = map_partitions(
        texts.select("text"), count_shingles, "shingle bigint, occurrences bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("frequency")
    )
    rarest = F.min(
        F.struct(
            F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset", "shingle"
        )
    )
    return (
        skew_join(
            shingles.withColumn("lot", F.xxhash64("words")),
            frequencies,
            ["shingle"],
            "lot",
            "left",
        )
        .groupBy("words", "width")
        .agg(rarest.alias("prefix"))
        .filter("prefix.frequency > 0")
        .select("words", "width", "prefix.offset", "prefix.shingle")
    )


def _build_probes(
    texts: DataFrame, shingle_filter: Broadcast, window_words: int
) -> DataFrame:
    """Emit a null-shingle row per document, plus a probe per candidate prefix with the words a window could cover."""

    def generate_probes(batches):
        for batch in batches:
            words = Words.split(batch["text"], _ALPHANUMERIC)
            yield [batch["doc"], words.counts, *[pa.nulls(len(batch))] * 4]
            for width in shingle_filter.value.widths:
                batch_positions, shingles = shingle_filter.value.find(words, width)
                row_idx = np.searchsorted(words.offsets, batch_positions, "right") - 1
                positions = batch_positions - words.offsets[row_idx]
                margin = window_words - width if width == _SHINGLE_WORDS else 0
                before = np.minimum(positions, margin)
                after = np.minimum(words.remaining[batch_positions], width + margin)
                context = _build_word_lists(
                    words, batch_positions - before, before + after
                )
                yield [
                    batch["doc"].take(row_idx),
                    words.counts[row_idx],
                    shingles,
                    positions,
                    before,
                    context,
                ]

    schema = (
        "doc struct<doc_id: bigint, text_hash: bigint>, n_words bigint, "
        "shingle bigint, position bigint, words_before int, context array<string>"
    )
    return map_partitions(texts, generate_probes, schema)


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the exact window matches in each ``doc``, from word ``start`` to ``stop`` (exclusive)."""
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_equal = F.slice(
        "context", F.col("words_before") - F.col("offset") + 1, length
    ) == F.col("words")
    return (
        skew_join(
            probes.withColumn("doc_id", F.col("doc.doc_id")),
            prefixes,
            ["shingle"],
            "doc_id",
        )
        .filter(F.when(is_long_enough & is_in_bounds, is_equal))
        .select(
            "doc",
            start.alias("start"),
            (start + length).alias("stop"),
            F.concat_ws(" ", "words").alias("window"),
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans``, and count the words they cover."""
    window_spec = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )
