"""Exact prefix and positional filtering of candidate pairs in dense groups (based on Xiao et al., 2008).

Pages generated from the same template share most of their MinHash tokens, so branching cannot separate them, but their
rare shingles can. With shingles ordered rarest first, the overlap of two documents is at most their first shared
shingle plus the shingles after it in either document. This gives each document a ``reach`` at each shingle: the size of
the largest document it can still match from that position. A shingle's posting list holds the documents that can still
have a match, and every similar pair shares a list in which each document's size is within the other's ``reach``. Pages
with enough unique text are pruned from the lists of the template's shingles, so those never cause a comparison.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.slices import (
    Slices,
    broadcast_or_skew_join,
    max_per_key,
    overall_min,
)
from shelfwatch.sources.workspace import count_rows, materialize

_ENTRY_COLUMNS = ("node", "doc_id", "n_shingles", "reach")


def build_prefix_index(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Build and materialize the prefix index from rows of ``doc_id``, ``label`` and ``shingles``.

    A ``doc_id`` may appear in several input rows. Each index entry has its posting list's shingle as ``node``, and a
    ``doc_id`` with its ``label``, ``n_shingles`` and ``reach``.
    """
    versioned_sets = shingle_sets.withColumns(
        {"n_shingles": F.size("shingles"), "version": F.hash("shingles")}
    )
    shingles = materialize(
        versioned_sets.withColumn("node", F.explode("shingles")).drop("shingles"),
        "shingles",
    )
    shared = materialize(
        shingles.groupBy("node").count().filter("count > 1"),
        "shared-shingles",
        count_rows(shingles),
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("count"), "node"
    )
    entries = (
        broadcast_or_skew_join(shingles, shared, ["node"], "doc_id")
        .withColumn("left", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * left >= {threshold_percent}L * n_shingles")
        .withColumn(
            "reach",
            F.expr(
                f"left * {100 + threshold_percent} DIV {threshold_percent} - n_shingles"
            ),
        )
        .select(*_ENTRY_COLUMNS, "label")
    )
    return materialize(
        entries, "prefixes", count_rows(shingles) * (100 - threshold_percent) // 100
    )


def filter_unresolved_entries(entries: DataFrame, n_rows: int) -> DataFrame:
    """Materialize the entries that could still link documents with different labels.

    ``n_rows`` is the row count of ``entries``. An entry ``is_open`` if its label differs from that of its posting
    list's ``centre``, the entry with the largest ``reach - n_shingles``. Entries that are not open do not need to be
    compared with each other.
    """
    slices = Slices.of(entries, ["node"], ["doc_id"], n_rows)
    # The smaller document of a similar pair always has reach >= n_shingles.
    size = F.expr("if(reach >= n_shingles, n_shingles, NULL)")
    centre = F.expr("(reach - n_shingles, doc_id, label)")
    candidates = slices.scan(
        entries, least=overall_min(size), centre=max_per_key(centre)
    ).filter("reach >= least")
    with_open_bounds = slices.scan(
        slices.settle(
            candidates.selectExpr(*_ENTRY_COLUMNS, "label != centre.label AS is_open")
        ),
        least_open=overall_min(F.expr("if(is_open, n_shingles, NULL)")),
        open_reach=max_per_key(F.expr("if(is_open, reach, NULL)")),
    )
    unresolved = with_open_bounds.filter(
        "is_open OR (n_shingles <= open_reach AND reach >= least_open)"
    )
    return materialize(
        unresolved.select(*_ENTRY_COLUMNS, "is_open"), "undecided", n_rows
    )
