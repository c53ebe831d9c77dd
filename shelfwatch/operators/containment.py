"""Set containment join using a prefix tree (based on Jampani and Pudi, 2005).

Tokens follow a global order, rarest first, and each set is indexed under its shortest prefix shared by only a few
sets. Each candidate superset traverses the tree along its own tokens, descending only through frequent prefixes.
Each step matches a bounded number of sets, so the candidate count is linear in the input even if all tokens are common.

Traversal rows carry two bitmaps of the superset instead of its token array, which would be duplicated once per token.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.slices import skew_join
from shelfwatch.sources.workspace import count_rows, materialize

_ROOT = "0L"
_BITMAPS = ("bits_0", "bits_1")


def find_containment_candidates(
    sets: DataFrame, supersets: DataFrame, max_leaf_size: int = 8, screen: bool = False
) -> DataFrame:
    """Return candidate (set, superset) pairs, including every true containment.

    Both inputs need an ``id`` and non-empty ``tokens`` in the global order. ``sets`` must be materialized and
    deduplicated. Superset columns are prefixed with ``other_`` in the result. ``max_leaf_size`` affects performance,
    but not which true containments are found. With ``screen``, pairs are prefiltered by bitmap before the supersets'
    tokens are joined.
    """

    def hash_prefix(depth: Column | str) -> Column:
        prefix = F.slice("tokens", 1, depth)
        return F.aggregate(
            prefix, F.expr(_ROOT), lambda node, token: F.xxhash64(node, token)
        ).alias("node")

    depths = sets.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("tokens"))))
    prefixes = materialize(
        depths.select("id", "depth", hash_prefix(F.col("depth"))), "prefixes"
    )
    split_nodes = materialize(
        prefixes.groupBy("node", "depth")
        .count()
        .filter(F.col("count") > max_leaf_size),
        "forks",
    )
    split_depths = (
        skew_join(prefixes, split_nodes, ["node"], "id", "semi")
        .groupBy("id")
        .agg(F.max("depth").alias("passed"))
    )
    # Force sort-merge joins: token arrays are much larger in memory, so broadcasting based on file size is unsafe.
    sets_with_depth = _with_bitmaps(sets).join(split_depths.hint("merge"), "id", "left")
    indexed = sets_with_depth.withColumn(
        "node", hash_prefix(F.coalesce("passed", F.lit(0)) + 1)
    ).hint("merge")
    materialized = materialize(_with_bitmaps(supersets), "supersets")
    probes = materialized.toDF(*(f"other_{name}" for name in materialized.columns))

    visits = [_extend_prefixes(probes.selectExpr("*", f"{_ROOT} AS node", "0 AS used"))]
    for _ in range(split_nodes.agg(F.max("depth")).first()[0] or 0):
        frontier = skew_join(
            visits[-1], split_nodes, ["node"], "other_id", "semi"
        ).select("other_id", "node", "used")
        visits.append(_extend_prefixes(frontier.join(probes.hint("merge"), "other_id")))
    candidates = skew_join(
        reduce(DataFrame.union, visits),
        indexed,
        ["node"],
        "other_id",
        row_count=sum(map(count_rows, visits)),
    )
    if screen:
        candidates = candidates.filter(
            " AND ".join(f"({bits} & ~other_{bits}) = 0" for bits in _BITMAPS)
        )
    return candidates.join(probes.hint("merge"), "other_id").select(
        "id", "tokens", "other_id", "other_tokens"
    )


def _with_bitmaps(sets: DataFrame) -> DataFrame:
    """Add bitmap signatures. Each token sets one bit per bitmap, so a superset has all the bits of its subsets."""
    bitmap_sql = "aggregate(tokens, 0L, (bits, token) -> bits | shiftleft(1L, pmod(hash('{0}', token), 64))) AS {0}"
    return sets.selectExpr("id", "tokens", *map(bitmap_sql.format, _BITMAPS))


def _extend_prefixes(frontier: DataFrame) -> DataFrame:
    """Extend each prefix by one token, emitting a row for every token of its superset after position ``used``."""
    extended = frontier.selectExpr(
        "*", "posexplode(slice(other_tokens, used + 1, size(other_tokens)))"
    ).selectExpr(
        "other_id",
        *(f"other_{bits}" for bits in _BITMAPS),
        "xxhash64(node, col) AS node",
        "used + pos + 1 AS used",
    )
    return materialize(extended, "visits")
