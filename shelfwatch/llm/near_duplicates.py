"""Cluster near-duplicate documents with a chosen-path set similarity join.

1. Compute a digest and a MinHash signature of each text's shingle set in one pass, and deduplicate identical sets.
2. Split the signatures in independent trees (``chosen_paths``) until every node is small or dense.
3. Compare each member of a dense leaf with a central member, its *hub*. This resolves most of a large cluster
   in linear time, since documents known to be connected need no further comparison.
4. If a dense leaf still spans several components, fall back to an exact prefix index (``build_prefix_index``). Long
   posting lists get another round of hub comparisons. In those that remain long, each unresolved block is compared
   with the other blocks.
5. Compare all pairs in small leaves and short posting lists, after pruning unlikely pairs by signature.
6. Verify candidates on their full sets, in *tiles* of two blocks, each bounded in document and shingle count. All
   trees share the same tiles, so a pair found many times is verified once. A tile emits only spanning edges.
7. Run connected components over all edges to get the clusters.

Only candidate texts are shuffled, and only to tiles. No step materializes all pairs of a cluster.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.chosen_paths import (
    Leaves,
    build_trees,
    to_signature_matrix,
    split_by_size,
    num_trees_for_recall,
)
from shelfwatch.llm.prefix_lists import build_prefix_index, filter_unresolved_entries
from shelfwatch.llm.shingle_sets import SIGNATURE_TOKENS, ShingleSets
from shelfwatch.llm.tables import drop_ids, prepare_filter_keys, keep_ids
from shelfwatch.llm.tasks import map_chunks, map_groups, run_bounds
from shelfwatch.llm.words import array_from_bytes
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.slices import Slices, skew_join, max_per_key, overall_min
from shelfwatch.sources.tables import empty_table
from shelfwatch.sources.workspace import (
    count_rows,
    fits_broadcast,
    materialize,
    short_lived_tables,
)

# Prune a pair if its signature agreement is more than this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 4.5


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    """Minimum Jaccard similarity, as a percentage, for two documents to match."""
    recall: float = 0.999
    """Minimum probability that a pair exactly at the threshold shares a leaf."""
    node_size: int = 256
    """Nodes up to this size are not split further. A tile holds at most about twice as many documents."""
    block_shingles: int = 1_000_000
    """A block of long documents is split until it has about this many shingles, or a single document."""

    @property
    def similarity(self) -> float:
        """The threshold as a fraction."""
        return self.percent / 100


def find_near_duplicates(
    documents: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    A null or wordless text has an empty shingle set and matches nothing. Long texts are not truncated, and the
    threshold is inclusive. Every input row produces one output row, so empty input gives empty output. Rows with the
    same id are one document, which can match through any of their texts. A row with a null id matches nothing, has a
    null component and is kept. Other input columns are ignored, regardless of name.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    with short_lived_tables(documents.sparkSession) as persist_result:
        sketches = materialize(_compute_sketches(texts, settings), "sketches")
        total = count_rows(sketches)
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        if valid_sketches.groupBy("doc_id").count().filter("count > 1").count():
            # Duplicate rows would fan out in every join on doc_id.
            valid_sketches, texts = (
                materialize(valid_sketches.distinct(), "sketches", total),
                texts.distinct(),
            )
        exact_duplicates = _find_exact_duplicates(valid_sketches, total)
        unique_sketches = valid_sketches.join(
            prepare_filter_keys(exact_duplicates, "doc_id", "digest"),
            ["doc_id", "digest"],
            "anti",
        )

        signatures = valid_sketches.drop("digest")
        num_trees = num_trees_for_recall(settings.recall, settings.similarity)
        leaves = build_trees(
            unique_sketches,
            signatures,
            settings.similarity,
            num_trees,
            settings.node_size,
        )
        edges = _find_duplicate_edges(leaves, signatures, total, texts, settings).union(
            exact_duplicates.select("doc_id", "first")
        )

        components = materialize(connected_components(edges, total), "members", total)
        min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
        assignments = skew_join(components, min_ids, ["component"], "node").select(
            F.col("node").alias("doc_id"), "least"
        )
        component_id = F.coalesce("least", "doc_id")
        result = sketches.join(assignments, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    return drop_ids(
        documents, find_near_duplicates(documents, settings).filter("NOT kept")
    )


def _compute_sketches(texts: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
        signatures = array_from_bytes(
            shingle_sets.signatures(), np.arange(len(batch) + 1) * SIGNATURE_TOKENS
        )
        return [batch["doc_id"], shingle_sets.sizes, shingle_sets.digests(), signatures]

    return map_chunks(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _find_exact_duplicates(sketches: DataFrame, total: int) -> DataFrame:
    """Materialize each ``doc_id`` that shares its ``digest`` with a smaller id, with the minimum id as ``first``."""
    digests = sketches.select("doc_id", "digest")
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(
        digest_stats.filter("copies > 1").drop("copies"), "repeated-sets", total
    )
    duplicates = skew_join(
        digests, duplicate_digests, ["digest"], "doc_id", row_count=total
    ).filter("doc_id != first")
    return materialize(duplicates, "copies", total)


def _find_duplicate_edges(
    leaves: Leaves,
    signatures: DataFrame,
    total: int,
    texts: DataFrame,
    settings: NearDuplicateConfig,
) -> DataFrame:
    """Return verified (``left``, ``right``) edges that connect all similar pairs sharing a leaf."""
    search = _SimilaritySearch(leaves, signatures, texts, settings)
    if dense_row_count := leaves.dense.count():
        search.resolve_dense(leaves.dense, dense_row_count)
    return search.links(total)


class _SimilaritySearch:
    """Tracks the pending comparisons and verified edges of a similarity join.

    Documents with the same ``label`` are known to be connected. ``home`` is the id of a document's block. Each row
    in ``_calls`` assigns a document to the tile formed by its ``home`` block and a ``partner`` block.
    """

    def __init__(
        self,
        leaves: Leaves,
        signatures: DataFrame,
        texts: DataFrame,
        settings: NearDuplicateConfig,
    ):
        self._signatures = signatures
        self._texts = texts
        self._settings = settings
        self._small = leaves.small.withColumn("is_list", F.lit(False))
        self._followers = empty_table(
            texts.sparkSession, "doc_id bigint, home bigint, label bigint"
        )
        self._listed = empty_table(texts.sparkSession, "doc_id bigint")
        self._calls: list[DataFrame] = []
        self._known_links: list[DataFrame] = []

    def resolve_dense(self, dense_leaves: DataFrame, row_count: int) -> None:
        """Reduce dense leaves (``row_count`` rows) to verified edges, short posting lists and tile assignments."""
        # Documents that appear in more and larger nodes of a cluster are closer to its centre.
        self._settle(
            dense_leaves, F.sum("size").over(Window.partitionBy("doc_id")), row_count
        )
        label_bounds = Slices.of(dense_leaves, ["node"], ["doc_id"], row_count).scan(
            dense_leaves.join(self._followers, "doc_id"),
            least=overall_min("label"),
            greatest=max_per_key("label"),
        )
        unresolved = materialize(
            label_bounds.filter("least < greatest")
            .select("doc_id", "label")
            .distinct(),
            "listed",
            row_count,
        )
        if not count_rows(unresolved):
            return

        self._listed = unresolved.select("doc_id")
        entries = build_prefix_index(
            _build_shingle_sets(self._texts, unresolved, self._settings),
            self._settings.percent,
        )
        long_lists, row_count = self._set_short_lists_aside(
            entries, count_rows(entries)
        )
        if row_count:
            self._settle(long_lists, F.col("reach") - F.col("n_shingles"), row_count)
            long_lists, row_count = self._set_short_lists_aside(
                long_lists.join(self._followers, "doc_id"), row_count
            )
        if row_count:
            self._call_open_blocks(long_lists, row_count)

    def links(self, total: int) -> DataFrame:
        """Run the pending comparisons among ``total`` documents and return all edges."""
        # A document without a hub is assigned a block based on its largest small leaf.
        largest_leaf_aggs = F.max_by("node", _node_sort_key("size", "node")).alias(
            "leaf"
        ), F.max("size").alias("leaf_size")
        largest_leaves = materialize(
            self._small.groupBy("doc_id").agg(*largest_leaf_aggs), "places", total
        )
        members = (
            largest_leaves.join(keep_ids(self._signatures, largest_leaves), "doc_id")
            .join(self._followers, "doc_id", "left")
            .join(self._listed.withColumn("is_listed", F.lit(True)), "doc_id", "left")
            .join(self._small.distinct(), "doc_id")
            .select(
                *("node", "doc_id", "signature"),
                F.coalesce(
                    "home", self._block(F.col("leaf"), F.col("leaf_size"))
                ).alias("home"),
                F.coalesce("label", "doc_id").alias("label"),
                F.expr("is_listed IS NOT NULL AND NOT is_list AS is_listed_elsewhere"),
            )
        )
        assignments = reduce(
            DataFrame.unionByName,
            self._calls,
            _find_candidate_pairs(members, self._settings.similarity),
        )
        tile_id = F.xxhash64(
            F.least("home", "partner"), F.greatest("home", "partner")
        ).alias("tile")
        tiles = materialize(
            assignments.select(tile_id, F.lit(0).alias("rank"), "doc_id").distinct(),
            "tiles",
            total,
        )
        return reduce(
            DataFrame.union,
            self._known_links,
            _confirm(tiles, self._texts, self._settings),
        )

    def _settle(self, members: DataFrame, centrality: Column, row_count: int) -> None:
        """Compare each document in materialized ``members`` with its hub, the most central member across its nodes."""
        weighted = members.withColumn("weight", centrality)
        pivots = weighted.groupBy("node").agg(
            F.max(F.struct("weight", "doc_id")).alias("pivot")
        )
        with_pivots = skew_join(
            members, pivots, ["node"], "doc_id", row_count=row_count
        )
        hubs = (
            with_pivots.groupBy("doc_id")
            .agg(F.max("pivot").doc_id.alias("hub"))
            .join(self._signatures, "doc_id")
        )
        hubs = materialize(
            hubs.groupBy("doc_id", "hub").agg(F.sum("n_shingles").alias("n_shingles")),
            "hubs",
            row_count,
        )

        hub_first_expr = "posexplode(array(hub, doc_id)) AS (rank, doc_id)"
        tiles = self._with_homes(hubs, "hub").selectExpr("home AS tile", hub_first_expr)
        edges = _confirm(
            materialize(tiles.distinct(), "tiles", row_count),
            self._texts,
            self._settings,
        )
        roots = (
            edges.filter("left != right")
            .groupBy(F.col("left").alias("doc_id"))
            .agg(F.min("right").alias("first"))
        )
        with_roots = hubs.join(roots, "doc_id", "left").withColumn(
            "first", F.coalesce("first", "doc_id")
        )
        with_roots = materialize(
            with_roots.withColumn("settled", F.col("first") == F.col("hub")),
            "reached",
            row_count,
        )

        # Each document inherits the label of its root. Its previous label is preserved in the known edges.
        previous_labels = self._followers.selectExpr("doc_id AS first", "label")
        with_blocks = self._with_homes(with_roots, "hub", "settled")
        labelled = Slices.of(with_roots, ["first"], ["doc_id"]).join(
            with_blocks, previous_labels, "left"
        )
        assignments = materialize(
            labelled.selectExpr("doc_id", "home", "coalesce(label, first) AS label"),
            "homes",
            row_count,
        )
        self._known_links.append(
            assignments.filter("doc_id != label").select("doc_id", "label")
        )
        self._followers = assignments.union(
            self._followers.join(assignments, "doc_id", "anti")
        )

    def _set_short_lists_aside(
        self, entries: DataFrame, row_count: int
    ) -> tuple[DataFrame, int]:
        """Drop resolved entries, queue short lists as small leaves, and return the long lists with their row count."""
        entries = filter_unresolved_entries(entries, row_count)
        if not (row_count := count_rows(entries)):
            return entries, 0
        short_lists, long_lists = split_by_size(
            entries, self._settings.node_size, row_count
        )
        self._small = self._small.union(
            short_lists.withColumns(
                {"node": F.xxhash64("node"), "is_list": F.lit(True)}
            )
        )
        return long_lists, long_lists.count()

    def _call_open_blocks(self, posting_lists: DataFrame, row_count: int) -> None:
        members = posting_lists.join(self._followers, "doc_id")
        blocks = materialize(
            members.groupBy("node", "home").agg(F.bool_or("is_open").alias("is_open")),
            "blocks",
            row_count,
        )
        block_pairs = (
            skew_join(
                blocks,
                blocks.filter("is_open").selectExpr("node", "home AS partner"),
                ["node"],
                "home",
            )
            .selectExpr("stack(2, home, partner, partner, home) AS (home, partner)")
            .distinct()
        )
        self._calls.append(
            members.select("doc_id", "home").distinct().join(block_pairs, "home")
        )

    def _with_homes(self, members: DataFrame, *group_cols: str) -> DataFrame:
        """Hash-partition each group of materialized ``members`` into blocks of about ``node_size`` documents."""
        num_blocks = F.ceil(F.col("count") / self._settings.node_size)
        block_id = self._block(
            F.xxhash64(*group_cols, F.pmod(F.xxhash64("doc_id"), num_blocks)),
            F.col("count") / num_blocks,
        )
        return skew_join(
            members, members.groupBy(*group_cols).count(), group_cols, "doc_id"
        ).withColumn("home", block_id)

    def _block(self, block_id: Column, block_size: Column) -> Column:
        """Return a document's sub-block id within a block. Longer documents get sub-blocks with fewer members."""
        size_ratio = F.greatest(
            block_size * F.col("n_shingles") / self._settings.block_shingles, F.lit(1)
        )
        num_splits = F.pow(2, F.ceil(F.log2(size_ratio))).cast("bigint")
        return F.xxhash64(
            block_id, num_splits, F.pmod(F.xxhash64(block_id, "doc_id"), num_splits)
        )


def _build_shingle_sets(
    texts: DataFrame, labels: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Compute ``shingles`` for the documents in the materialized ``labels`` table."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
        return [
            batch["doc_id"],
            batch["label"],
            pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            ),
        ]

    labelled = texts.join(
        F.broadcast(labels) if fits_broadcast(labels) else labels, "doc_id"
    )
    return map_chunks(
        labelled, shingle_batch, "doc_id bigint, label bigint, shingles array<bigint>"
    )


def _node_sort_key(size: str, node: str) -> Column:
    """Build a numeric key that sorts small nodes by size, breaking ties consistently by node id."""
    return F.shiftleft(size, 40) + F.shiftrightunsigned(node, 24)


def _find_candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Compare all signatures in each small node and emit each side of a candidate pair with the other's block id.

    Skip pairs with the same label, which are already connected, and pairs that the prefix index covers elsewhere.
    """
    stddev = math.sqrt(similarity * (1 - similarity) * SIGNATURE_TOKENS)
    min_matches = similarity * SIGNATURE_TOKENS - _SIGNATURE_MARGIN * stddev

    def find_candidates(batch: pa.RecordBatch) -> list:
        nodes, labels, block_ids = (
            batch[name].to_numpy() for name in ("node", "label", "home")
        )
        signatures = to_signature_matrix(batch["signature"])
        is_indexed = np.asarray(batch["is_listed_elsewhere"])
        unique_block_ids, block_indices = np.unique(block_ids, return_inverse=True)
        assignments = []
        active_rows = np.arange(len(batch))
        # Pairing each row with the one at a fixed offset vectorizes the comparison across all nodes in the batch.
        for offset in count(1):
            active_rows = active_rows[active_rows < len(batch) - offset]
            active_rows = active_rows[nodes[active_rows] == nodes[active_rows + offset]]
            left = active_rows[labels[active_rows] != labels[active_rows + offset]]
            left = left[~(is_indexed[left] & is_indexed[left + offset])]
            left = left[
                (signatures[left] == signatures[left + offset]).sum(1, dtype=np.uint16)
                >= min_matches
            ]
            right = left + offset
            assignments += [
                left * len(batch) + block_indices[right],
                right * len(batch) + block_indices[left],
            ]
            if not len(active_rows):
                break
        row_indices, partner_indices = np.divmod(
            np.unique(np.concatenate(assignments)), len(batch)
        )
        return [
            batch["doc_id"].take(row_indices),
            block_ids[row_indices],
            unique_block_ids[partner_indices],
        ]

    return map_groups(
        members, ["node"], find_candidates, "doc_id bigint, home bigint, partner bigint"
    )


def _confirm(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Compare full sets within each materialized tile, linking each document to its component's first by rank."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
        roots = np.concatenate(
            [
                start
                + _find_component_roots(
                    shingle_sets.part(start, stop).similar(settings.percent)
                )
                for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()))
            ]
        )
        non_root_rows = np.flatnonzero(roots != np.arange(len(batch)))
        return [
            batch["doc_id"].take(non_root_rows),
            batch["doc_id"].take(roots[non_root_rows]),
        ]

    members = skew_join(tiles, keep_ids(texts, tiles), ["doc_id"], "tile")
    return map_groups(
        members, ["tile", "rank", "doc_id"], verify_batch, "left bigint, right bigint"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given a small symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
