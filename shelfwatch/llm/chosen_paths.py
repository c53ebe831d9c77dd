"""Chosen-path trees over MinHash signatures (Christiani, Pagh and Sivertsen, 2018).

Each node selects signature positions by hashing its path, and routes each document to the child keyed by the
document's MinHash token at that position. A node selects 1/s positions on average, where s is the similarity
threshold, so a pair at the threshold shares one node per level on average while dissimilar pairs separate quickly.
Branching stops at nodes that are small, or so dense with similar documents that splitting would barely shrink them.
It also stops at the depth used to choose the number of trees, so the recall guarantee holds for every pair.
"""

import math
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.shingle_sets import SIGNATURE_TOKENS
from shelfwatch.llm.tables import keep_ids
from shelfwatch.llm.tasks import map_chunks, map_groups, run_bounds
from shelfwatch.llm.words import flatten_bytes, mix64
from shelfwatch.operators.picks import top_n_per_key
from shelfwatch.operators.slices import Slices, skew_join, overall_min, overall_sum
from shelfwatch.sources.workspace import materialize

# Number of tree levels expanded between shuffles.
LEVELS_PER_PASS = 4
# Nodes still oversized at this depth are treated as dense. Pairs in shallower leaves exceed the target recall.
PLANNED_DEPTH = 12
# A node is dense if its mean pairwise signature agreement reaches this fraction of the similarity threshold.
_DENSE_SHARE = 0.8
_DENSITY_SAMPLE_SIZE = 16


class Leaves(NamedTuple):
    """Membership rows (``node``, ``size``, ``doc_id``) for leaves with at least two documents."""

    small: DataFrame
    dense: DataFrame


def num_trees_for_recall(
    recall: float, similarity: float, depth: int = PLANNED_DEPTH
) -> int:
    """Return the number of independent trees needed to reach ``recall`` at ``depth`` for pairs of this similarity."""
    collision_prob = 1.0
    branch_prob = _branch_probability(similarity)
    for _ in range(depth):
        miss_prob = 1 - similarity * collision_prob
        collision_prob = 1 - (1 - branch_prob) * miss_prob - branch_prob * miss_prob**2
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a binary column of signatures to a matrix with one row per signature."""
    return flatten_bytes(signatures)[0].reshape(-1, SIGNATURE_TOKENS)


def build_trees(
    documents: DataFrame,
    signatures: DataFrame,
    similarity: float,
    n_trees: int,
    node_size: int,
) -> Leaves:
    """Build trees over ``documents``, a subset of the materialized ``signatures`` (``doc_id``, ``signature``).

    Only nodes that are neither small nor dense are expanded in the next pass, and those shrink geometrically.
    """
    frontier = documents.withColumn(
        "parents", F.array(*(F.xxhash64(F.lit(tree)) for tree in range(n_trees)))
    )
    small_leaves = []
    dense_leaves = []
    estimated_rows = None
    for depth in count(LEVELS_PER_PASS, LEVELS_PER_PASS):
        members = materialize(
            _expand_nodes(frontier, similarity), f"level-{depth}", estimated_rows
        )
        small, oversized = split_by_size(members, node_size, estimated_rows)
        small_leaves.append(small)
        if not (estimated_rows := oversized.count()):
            break
        min_agreement = _DENSE_SHARE * similarity if depth < PLANNED_DEPTH else 0
        density_flags = materialize(
            _estimate_density(oversized, signatures, min_agreement, estimated_rows),
            "density",
            estimated_rows,
        )
        classified = skew_join(
            oversized, density_flags, ["node"], "doc_id", "left", estimated_rows
        )
        classified = materialize(classified, f"crowded-{depth}", estimated_rows)
        dense_leaves.append(classified.filter("is_dense").drop("is_dense"))
        if density_flags.filter("NOT is_dense").isEmpty():
            break
        parents = (
            classified.filter("NOT is_dense")
            .groupBy("doc_id")
            .agg(F.collect_set("node").alias("parents"))
        )
        frontier = keep_ids(signatures, classified).join(parents, "doc_id")
    return Leaves(
        reduce(DataFrame.union, small_leaves),
        reduce(DataFrame.union, dense_leaves, oversized.limit(0)),
    )


def split_by_size(
    members: DataFrame, node_size: int, estimated_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``members`` into rows of small and of oversized nodes, adding each node's ``size``.

    Singleton nodes are dropped. Rows of oversized nodes keep all their columns.
    """
    doc_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 36)
    with_stats = Slices.of(members, ["node"], ["doc_id"]).scan(
        members,
        size=overall_sum(F.lit(1)),
        least=overall_min("doc_id"),
        marks=overall_sum(doc_hash),
    )
    shared = with_stats.filter("size > 1").selectExpr(
        *members.columns, "size", "xxhash64(size, least, marks) AS roster"
    )
    shared = materialize(shared, "shared-nodes", estimated_rows)
    is_small = F.col("size") <= node_size
    # Many paths end in identical small leaves. Key each by a hash of its members so it is compared only once.
    return shared.filter(is_small).selectExpr(
        "roster AS node", "doc_id", "size"
    ), shared.filter(~is_small).drop("roster")


def _estimate_density(
    oversized: DataFrame,
    signatures: DataFrame,
    min_agreement: float,
    estimated_rows: int,
) -> DataFrame:
    """Estimate ``is_dense`` per ``node`` from a sample. This only selects the strategy for comparing all members."""

    def classify_nodes(batch: pa.RecordBatch) -> list:
        tokens = to_signature_matrix(batch["signature"])
        bounds = run_bounds(batch["node"].to_numpy())
        agreements = (
            (tokens[start:stop, None] == tokens[start:stop]).mean(axis=2)
            for start, stop in pairwise(bounds)
        )
        means = [
            (matrix.sum() - len(matrix)) / (matrix.size - len(matrix))
            for matrix in agreements
        ]
        return [batch["node"].take(bounds[:-1]), np.array(means) >= min_agreement]

    sample = materialize(
        top_n_per_key(
            oversized, ["node"], [F.xxhash64("node", "doc_id")], _DENSITY_SAMPLE_SIZE
        ),
        "witnesses",
        estimated_rows,
    )
    sample_signatures = sample.join(keep_ids(signatures, sample), "doc_id").select(
        "node", "signature"
    )
    return map_groups(
        sample_signatures, ["node"], classify_nodes, "node bigint, is_dense boolean"
    )


def _branch_probability(similarity: float) -> float:
    """Return the probability that a node selects a second signature position."""
    return min(1 / similarity - 1, 1)


def _expand_nodes(documents: DataFrame, similarity: float) -> DataFrame:
    """Route each document from its ``parents`` to every node it reaches ``LEVELS_PER_PASS`` levels deeper."""
    branch_threshold = round(_branch_probability(similarity) * 2**16)

    def expand_batch(batch: pa.RecordBatch) -> list:
        tokens = to_signature_matrix(batch["signature"])
        nodes = batch["parents"].flatten().to_numpy().view(np.uint64)
        row_idx = np.repeat(np.arange(len(batch)), batch["parents"].value_lengths())
        for _ in range(LEVELS_PER_PASS):
            branch_idx = np.flatnonzero((nodes >> 48) < branch_threshold)
            positions = (
                np.concatenate((nodes, nodes[branch_idx] >> 16)) % SIGNATURE_TOKENS
            )
            nodes = np.concatenate((nodes, nodes[branch_idx]))
            row_idx = np.concatenate((row_idx, row_idx[branch_idx]))
            nodes = mix64(nodes + 1 + (positions << 8) + tokens[row_idx, positions])
        return [nodes.view(np.int64), batch["doc_id"].take(row_idx)]

    return map_chunks(
        documents.select("doc_id", "signature", "parents"),
        expand_batch,
        "node bigint, doc_id bigint",
    )
