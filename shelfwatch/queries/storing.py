"""Queries for storing extracted snapshots, both as individual steps and end to end.

Queries that write use a dry-run store initialized from ``data_dir``, which is never modified.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import snapshots
from shelfwatch.plans import archiving, storing
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.store import TrackerStore, create_dry_run_store
from shelfwatch.sources.tables import read_table, read_tables

# Default cutoff: only captures before this time are eligible for archiving.
ARCHIVE_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
CAPTURE_COLUMNS = (
    *("id", "product_id", "run_id", "captured_at"),
    *("price_cents", "available", "currency", "source_url", "name"),
)


def read_tracker_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, next ID and time range of each table in the store at ``data_dir``."""
    return TrackerStore(spark, data_dir).describe()


READ_TRACKER_TABLES_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count, coalesce(max(id), 0) + 1 AS next_id,
       min(last_seen_at) AS first_at, max(last_seen_at) AS last_at
FROM products
UNION ALL SELECT 'captures', count(*), coalesce(max(id), 0) + 1, min(captured_at), max(captured_at) FROM captures
UNION ALL SELECT 'alerts', 0, 1, NULL, NULL
"""


def dedupe_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that duplicate the normalized name of an earlier snapshot in the same run."""
    return snapshots.name_duplicates(read_table(spark, data_dir, "snapshots"))


DEDUPE_BY_NAME_SQL = f"""
SELECT *, snapshot_id = min(snapshot_id) OVER w AS kept, min(snapshot_id) OVER w AS kept_snapshot_id
FROM (SELECT DISTINCT snapshot_id, run_id, url, {sql.name_key("name")} AS name_key FROM snapshots)
WINDOW w AS (PARTITION BY run_id, name_key)
"""


def count_run_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained and duplicate snapshots in each run."""
    return snapshots.count_run_captures(
        *read_tables(spark, data_dir, "snapshot_runs", "snapshots")
    )


COUNT_RUN_CAPTURES_SQL = f"""
WITH {sql.DEDUPED_SNAPSHOTS_CTE}, counts AS (
    SELECT *, (SELECT count(DISTINCT snapshot_id) FROM snapshots WHERE run_id = r.run_id) AS snapshot_count,
           (SELECT count(*) FROM first_of_url WHERE run_id = r.run_id) AS url_count,
           (SELECT count(*) FROM kept WHERE run_id = r.run_id) AS capture_count
    FROM snapshot_runs r
)
SELECT run_id, shop_host, snapshot_count, snapshot_count - url_count AS url_duplicates,
       url_count - capture_count AS name_duplicates, capture_count
FROM counts
"""


def assign_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each snapshot URL to its existing product ID or the next available one."""
    snapshots_df, products = read_tables(spark, data_dir, "snapshots", "products")
    return snapshots.assign_product_ids(
        snapshots_df, products, snapshots.get_max_id(products)
    ).drop("newest", "stored")


ASSIGN_PRODUCT_IDS_SQL = f"""
SELECT url, product_id, is_new, first_run_id, first_snapshot_id FROM {sql.product_ids("snapshots")}
"""


def attach_previous_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot with its product's latest stored capture."""
    return snapshots.attach_previous_capture(
        *read_tables(spark, data_dir, "snapshots", "products", "captures")
    )


ATTACH_PREVIOUS_CAPTURE_SQL = """
WITH latest AS (SELECT DISTINCT ON (product_id) * FROM captures ORDER BY captured_at DESC, id DESC)
SELECT DISTINCT snapshot_id, p.id AS product_id, s.price_cents, s.available, l.id AS previous_capture_id,
       l.price_cents AS previous_cents, l.available AS previous_available, l.captured_at AS previous_at
FROM snapshots s LEFT JOIN products p USING (url) LEFT JOIN latest l ON l.product_id = p.id
"""


def run_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed between consecutive runs of each shop."""
    return snapshots.diff_consecutive_runs(
        *read_tables(spark, data_dir, "snapshot_runs", "snapshots")
    )


RUN_CATALOG_DIFF_SQL = f"""
WITH {sql.DEDUPED_SNAPSHOTS_CTE}, pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY shop_host ORDER BY started_at, run_id) AS previous_run_id
    FROM snapshot_runs QUALIFY previous_run_id IS NOT NULL
),
o AS (SELECT p.*, url, name, price_cents, available FROM pairs p JOIN first_of_url s ON s.run_id = previous_run_id),
n AS (SELECT p.*, url, name, price_cents, available FROM pairs p JOIN first_of_url s USING (run_id))
SELECT run_id, url, previous_run_id,
       CASE WHEN o.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.name AS old_name, n.name AS new_name, o.price_cents AS old_cents, n.price_cents AS new_cents,
       o.available AS old_available, n.available AS new_available
FROM o FULL JOIN n USING (run_id, previous_run_id, url)
WHERE (o.name, o.price_cents, o.available) IS DISTINCT FROM (n.name, n.price_cents, n.available)
"""


def store_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all snapshots, along with their alerts and catalog updates, and return the new captures."""
    captures = storing.store_snapshots(
        create_dry_run_store(spark, data_dir), read_table(spark, data_dir, "snapshots")
    )
    return captures.select(*CAPTURE_COLUMNS)


STORE_SNAPSHOTS_SQL = f"""
WITH {sql.DEDUPED_SNAPSHOTS_CTE}
SELECT (SELECT coalesce(max(id), 0) FROM captures) + row_number() OVER (ORDER BY run_id, snapshot_id) AS id,
       product_id, run_id, captured_at, price_cents, available, currency, source_url, name
FROM kept JOIN {sql.product_ids("kept")} USING (url)
"""


def append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all snapshots and return the alerts table."""
    store = create_dry_run_store(spark, data_dir)
    storing.store_snapshots(store, read_table(spark, data_dir, "snapshots"))
    return store.read("alerts")


APPEND_ALERTS_SQL = f"""
WITH added AS ({STORE_SNAPSHOTS_SQL}), compared AS (
    SELECT DISTINCT ON (a.id) a.*, e.price_cents AS old_cents, e.available AS old_available
    FROM added a JOIN (FROM captures UNION ALL BY NAME FROM added) e ON e.product_id = a.product_id AND e.id < a.id
    ORDER BY e.captured_at DESC, e.id DESC
)
SELECT row_number() OVER (ORDER BY a.id, alert_rank) AS id, a.id AS capture_id, product_id, run_id,
       captured_at AS created_at, alert_type, old_value, new_value, opening || name || closing AS message
FROM {sql.select_alerts("compared")} a
"""


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the catalog only and return the updated catalog."""
    store = create_dry_run_store(spark, data_dir)
    storing.merge_into_catalog(store, read_table(spark, data_dir, "snapshots"))
    return store.read("products")


UPSERT_PRODUCTS_SQL = f"""
WITH {sql.DEDUPED_SNAPSHOTS_CTE}
SELECT * EXCLUDE (run_id) FROM (
    SELECT *, NULL AS run_id FROM products
    UNION ALL
    SELECT product_id, url, handle, name, currency, price_cents, available, captured_at, run_id
    FROM kept JOIN {sql.product_ids("kept")} USING (url)
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seen_at DESC, run_id DESC NULLS LAST) = 1
"""


def refresh_catalog_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog from the capture history and return it."""
    store = create_dry_run_store(spark, data_dir)
    storing.refresh_catalog(store)
    return store.read("products")


REFRESH_CATALOG_FROM_HISTORY_SQL = """
SELECT * EXCLUDE (capture_id) FROM (
    SELECT *, NULL AS capture_id FROM products
    UNION ALL
    SELECT p.id, url, handle, name, c.currency, price_cents, available, captured_at, c.id
    FROM captures c JOIN products p ON p.id = product_id
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_seen_at DESC, capture_id DESC NULLS LAST) = 1
"""


def archive_old_captures(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive redundant captures before ``cutoff``; return every capture with its ``location`` (store or archive)."""
    store = create_dry_run_store(spark, data_dir)
    columns = read_table(spark, data_dir, "captures").columns
    archiving.archive_old_captures(store, cutoff)
    tables = store.open()
    retained_captures = tables.read("captures").select(
        *columns, F.lit("store").alias("location")
    )
    return retained_captures.union(
        tables.read("archived_captures").select(*columns, F.lit("archive"))
    )


ARCHIVE_OLD_CAPTURES_SQL = f"""
SELECT * EXCLUDE (state),
       if(captured_at < TIMESTAMPTZ '{ARCHIVE_CUTOFF}' AND state = lag(state) OVER w AND state = lead(state) OVER w,
          'archive', 'store') AS location
FROM (SELECT *, concat_ws(' ', price_cents, available, currency) AS state FROM captures) WINDOW w AS {sql.TIMELINE_WINDOW}
"""
