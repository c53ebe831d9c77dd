"""Transform extracted snapshots into catalogue rows: deduplication, product id assignment and upserts.

A snapshot is one observation of a product in one run. Its ``snapshot_id`` increases in processing order
within the run, and rows that share a ``snapshot_id`` are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import name_key
from shelfwatch.operators.changes import latest_captures
from shelfwatch.operators.picks import first_per_key
from shelfwatch.operators.slices import (
    Slices,
    next_value,
    min_before,
    previous,
    running_sum,
)

PROCESSING_ORDER = ("run_id", "snapshot_id")

# Maps each catalogue column that is updated from a product's latest snapshot to its source column.
_PRODUCT_TO_SNAPSHOT_COLUMNS = {
    "handle": "handle",
    "name": "name",
    "currency": "currency",
    "last_price_cents": "price_cents",
    "last_available": "available",
    "last_seen_at": "captured_at",
}


def dedupe_by_url(snapshots: DataFrame) -> DataFrame:
    """Keep the first snapshot per run and URL. This also removes exact duplicate rows."""
    return first_per_key(snapshots, ["run_id", "url"], ["snapshot_id"])


def dedupe_by_name(snapshots: DataFrame) -> DataFrame:
    """Keep the first snapshot per run and normalized name, since shops list one product under several URLs."""
    keyed = snapshots.withColumn("name_key", name_key("name"))
    return first_per_key(keyed, ["run_id", "name_key"], ["snapshot_id"]).drop(
        "name_key"
    )


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by URL and then by name, returning the snapshots to store as captures."""
    return dedupe_by_name(dedupe_by_url(snapshots))


def name_duplicates(snapshots: DataFrame) -> DataFrame:
    """Annotate each snapshot with the id kept for its run and name, to show what ``dedupe_by_name`` drops."""
    keyed = snapshots.select(
        "snapshot_id", "run_id", "url", name_key("name").alias("name_key")
    )
    slices = Slices.of(keyed, ["run_id", "name_key"], ["snapshot_id"])
    return slices.scan(
        keyed.distinct(), claimed_by=min_before("snapshot_id")
    ).selectExpr(
        *keyed.columns,
        "claimed_by IS NULL AS kept",
        "coalesce(claimed_by, snapshot_id) AS kept_snapshot_id",
    )


def count_run_captures(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the snapshots, URL duplicates, name duplicates and captures per run, including empty runs."""
    distinct_snapshots = snapshots.select(
        "run_id", "snapshot_id", "url", "name"
    ).distinct()
    counts = (
        first_per_key(
            distinct_snapshots,
            ["run_id", "url"],
            ["snapshot_id"],
            sightings=F.count("*"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("sightings").alias("snapshot_count"),
            F.count("*").alias("url_count"),
            F.count_distinct(name_key("name")).alias("capture_count"),
        )
    )
    return (
        runs.join(counts, "run_id", "left")
        .fillna(0, ["snapshot_count", "url_count", "capture_count"])
        .selectExpr(
            "run_id",
            "shop_host",
            "snapshot_count",
            "snapshot_count - url_count AS url_duplicates",
            "url_count - capture_count AS name_duplicates",
            "capture_count",
        )
    )


def get_max_id(table: DataFrame) -> int:
    """Return the table's maximum id, or 0 if it is empty."""
    return table.agg(F.max("id")).first()[0] or 0


def assign_product_ids(
    snapshots: DataFrame,
    products: DataFrame,
    last_id: int,
    slices: Slices | None = None,
) -> DataFrame:
    """Assign a ``product_id`` to each URL.

    Returns one row per URL with its first run and snapshot ids, ``newest`` snapshot and ``stored`` catalogue row.
    Existing URLs keep their ids. New URLs get sequential ids after ``last_id``, in first-seen order. ``products`` only
    needs to cover the URLs in ``snapshots``.
    """
    slices = slices or Slices.of(snapshots, [], PROCESSING_ORDER)
    per_url = snapshots.groupBy("url").agg(
        F.min(F.struct(*PROCESSING_ORDER)).alias("first"),
        F.max_by(
            F.struct(*_PRODUCT_TO_SNAPSHOT_COLUMNS.values()),
            F.struct("captured_at", *PROCESSING_ORDER),
        ).alias("newest"),
    )
    joined = per_url.join(
        products.select(
            "url", "id", F.struct(*_PRODUCT_TO_SNAPSHOT_COLUMNS).alias("stored")
        ),
        "url",
        "left",
    )
    joined = joined.selectExpr(
        "url", "id", "id IS NULL AS is_new", "first.*", "newest", "stored"
    )
    return slices.scan(
        joined, new_so_far=running_sum(F.col("is_new").cast("int"))
    ).select(
        "url",
        F.coalesce("id", last_id + F.col("new_so_far")).alias("product_id"),
        "is_new",
        F.col("run_id").alias("first_run_id"),
        F.col("snapshot_id").alias("first_snapshot_id"),
        "newest",
        "stored",
    )


def upsert_products(id_assignments: DataFrame) -> DataFrame:
    """Return the catalogue rows to upsert from the output of ``assign_product_ids``, skipping stale snapshots."""
    return id_assignments.filter(
        "is_new OR newest.captured_at >= stored.last_seen_at"
    ).selectExpr(
        "product_id AS id",
        "url",
        *(
            f"newest.{source} AS {target}"
            for target, source in _PRODUCT_TO_SNAPSHOT_COLUMNS.items()
        ),
    )


def refresh_products(products: DataFrame, captures: DataFrame) -> DataFrame:
    """Update each product's state from its latest capture, unless the catalogue row is more recent."""
    latest = latest_captures(captures, "currency").selectExpr(
        "product_id AS id", "struct(*) AS newest"
    )
    state_columns = ["currency", "last_price_cents", "last_available", "last_seen_at"]
    return products.join(latest, "id", "left").select(
        "id",
        "url",
        "handle",
        "name",
        *_overwrite_columns_when(
            state_columns, F.expr("newest.captured_at >= last_seen_at")
        ),
    )


def _overwrite_columns_when(columns: list[str], condition: Column) -> list[Column]:
    return [
        F.when(condition, F.col("newest")[_PRODUCT_TO_SNAPSHOT_COLUMNS[name]])
        .otherwise(F.col(name))
        .alias(name)
        for name in columns
    ]


def attach_previous_capture(
    snapshots: DataFrame, products: DataFrame, captures: DataFrame
) -> DataFrame:
    """Join each snapshot to its product's latest stored capture, with nulls if there is none."""
    previous_captures = latest_captures(captures).selectExpr(
        "product_id",
        "id AS previous_capture_id",
        "price_cents AS previous_cents",
        "available AS previous_available",
        "captured_at AS previous_at",
    )
    previous_by_url = products.selectExpr("url", "id AS product_id").join(
        previous_captures, "product_id", "left"
    )
    distinct_snapshots = snapshots.select(
        "snapshot_id", "url", "price_cents", "available"
    ).distinct()
    return (
        Slices.of(snapshots, ["url"], ["snapshot_id"])
        .join(distinct_snapshots, previous_by_url, "left")
        .select(
            "snapshot_id",
            "product_id",
            "price_cents",
            "available",
            *previous_captures.columns[1:],
        )
    )


def diff_consecutive_runs(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between each run and the same shop's previous run."""
    adjacent_runs = Slices.of(runs, ["shop_host"], ["started_at", "run_id"]).scan(
        runs, previous_run_id=previous("run_id"), next_run_id=next_value("run_id")
    )
    states = dedupe_by_url(
        snapshots.select(
            "run_id", "url", "snapshot_id", "name", "price_cents", "available"
        )
    )
    states_with_runs = Slices.of(snapshots, ["run_id"], ["snapshot_id"]).join(
        states, adjacent_runs
    )

    # Emit each state twice: as the new side of its own run's diff and as the old side of the next run's.
    diff_sides = states_with_runs.selectExpr(
        "*", "struct(name, price_cents, available) AS state"
    ).selectExpr(
        "url",
        """stack(2, run_id, previous_run_id, NULL, state, next_run_id, run_id, state, NULL)
           AS (run_id, previous_run_id, old, new)""",
    )
    return (
        diff_sides.dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", "url", "previous_run_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .selectExpr(
            "run_id",
            "url",
            "previous_run_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.name AS old_name",
            "new.name AS new_name",
            "old.price_cents AS old_cents",
            "new.price_cents AS new_cents",
            "old.available AS old_available",
            "new.available AS new_available",
        )
    )
