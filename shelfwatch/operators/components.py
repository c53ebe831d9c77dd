"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours. With
hash-based ranks, each iteration eliminates a constant fraction of the nodes regardless of graph topology, so
even a long chain needs only a logarithmic number of iterations over a shrinking table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.slices import Slices
from shelfwatch.sources.workspace import count_rows, materialize


def connected_components(
    edges: DataFrame, estimated_edge_count: int | None = None
) -> DataFrame:
    """Return the ``component`` of every ``node`` linked to another by the ``left`` and ``right`` ids in ``edges``.

    A component is identified by one of its node ids, not necessarily the smallest. ``estimated_edge_count`` is an
    optional size hint.
    """
    mappings: list[tuple[DataFrame, int]] = []
    edges = _materialize_edges(edges, estimated_edge_count)
    while edge_count := count_rows(edges):
        mapping = materialize(
            _merge_targets(edges, len(mappings)), "merges", edge_count
        )
        mappings.append((mapping, 2 * edge_count))
        contracted = edges
        for endpoint, other_endpoint in (("left", "right"), ("right", "left")):
            renamed = mapping.toDF(endpoint, f"new_{endpoint}")
            contracted = Slices.of(
                edges, [endpoint], [other_endpoint], edge_count
            ).join(contracted, renamed)
        edges = _materialize_edges(
            contracted.selectExpr("new_left AS left", "new_right AS right"), edge_count
        )

    resolved = edges.toDF("node", "component")
    for mapping, max_nodes in reversed(mappings):
        joined = Slices.of(mapping, ["target"], ["node"], max_nodes).join(
            mapping, resolved.toDF("target", "end"), "left"
        )
        resolved = joined.select("node", F.coalesce("end", "target").alias("component"))
    return resolved


def _materialize_edges(edges: DataFrame, estimated_edge_count: int | None) -> DataFrame:
    undirected = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return materialize(
        undirected.filter("left != right").distinct(), "edges", estimated_edge_count
    )


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_node(node: str) -> Column:
        # Input edges usually form stars centred on their smallest id, which ranking by id collapses in one iteration.
        rank = F.xxhash64(node, F.lit(iteration)) if iteration else F.col(node)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    return (
        edges.withColumn("node", F.explode(F.array("left", "right")))
        .groupBy("node")
        .agg(F.min(F.least(rank_node("left"), rank_node("right"))).node.alias("target"))
    )
