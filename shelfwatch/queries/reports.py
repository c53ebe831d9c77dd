"""Queries for the catalog listing, product search, per-product time series and summary reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import search, summaries
from shelfwatch.operators.history import price_series
from shelfwatch.plans import reporting
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.store import TrackerStore
from shelfwatch.sources.tables import read_tables
from shelfwatch.sources.workspace import scratch_path

# Default start time for summaries and default search term for time series.
SUMMARY_START = datetime(2025, 3, 25, tzinfo=UTC)
SERIES_TERM = "NEGRO"


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog of the store at ``data_dir`` in name order, or no rows if the store is empty."""
    return search.list_catalog(TrackerStore(spark, data_dir).read("products"))


LIST_CATALOG_SQL = f"""
SELECT id, row_number() OVER (ORDER BY {sql.fold_ascii("name")}, id) AS pos, name,
       {sql.format_euros("last_price_cents")} AS price, if(last_available, 'disponible', 'agotado') AS status, url,
       id || ': ' || concat_ws(' | ', name, price, status, url) AS line
FROM products
"""


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products matching each saved report term."""
    return search.search_products(
        *read_tables(spark, data_dir, "products", "report_terms")
    )


SEARCH_PRODUCTS_SQL = f"""
WITH patterns AS (SELECT term_id, concat('%', {sql.fold_ascii("term")}, '%') AS pattern FROM report_terms)
SELECT term_id, id AS product_id,
       row_number() OVER (PARTITION BY term_id ORDER BY {sql.fold_ascii("name")}, id) AS pos, name, url
FROM patterns JOIN products ON {sql.fold_ascii("name")} LIKE pattern OR {sql.fold_ascii("url")} LIKE pattern
"""


def product_report_series(
    spark: SparkSession, data_dir: str, term: str | None = SERIES_TERM
) -> DataFrame:
    """Return the price and stock time series for products matching ``term``."""
    products, captures = read_tables(spark, data_dir, "products", "captures")
    return price_series(
        search.matching_products(products, term).select("id", "name"), captures
    ).drop("point_no")


PRODUCT_REPORT_SERIES_SQL = f"""
SELECT c.id AS capture_id, product_id, name, captured_at, price_cents / 100 AS price_eur, available::INT AS stock,
       lead(captured_at) OVER (PARTITION BY product_id ORDER BY captured_at, c.id) AS valid_to
FROM captures c JOIN products p ON p.id = product_id
WHERE {sql.fold_ascii("name")} LIKE '%{SERIES_TERM.lower()}%' OR {sql.fold_ascii("url")} LIKE '%{SERIES_TERM.lower()}%'
"""


def export_product_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    term: str | None = None,
) -> DataFrame:
    """Write product reports to ``folder`` (a new scratch directory by default) and return its full contents."""
    folder = folder or scratch_path(spark, "reports")
    reporting.export_product_reports(TrackerStore(spark, data_dir), folder, term)
    points = reporting.product_report_table(spark, folder).read()
    return points.select(
        "capture_id",
        "product_id",
        "report_name",
        "point_no",
        "captured_at",
        "price_eur",
        "stock",
        "valid_to",
    )


EXPORT_PRODUCT_REPORTS_SQL = sql.product_reports("captures", "products")


def export_run_reports(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each snapshot run's report to ``folder`` (a new scratch directory by default) and return its top prices."""
    folder = folder or scratch_path(spark, "reports")
    reporting.export_run_reports(
        *read_tables(spark, data_dir, "snapshot_runs", "snapshots"), folder
    )
    top_prices = (
        reporting.run_report_table(spark, folder)
        .read()
        .select("*", F.inline("top_prices"))
    )
    return top_prices.select(
        "run_id",
        "pos",
        "report_name",
        "name",
        "price_eur",
        "product_count",
        "in_stock",
        "sold_out",
        "mean_price_eur",
    )


EXPORT_RUN_REPORTS_SQL = f"""
WITH {sql.DEDUPED_SNAPSHOTS_CTE}
SELECT run_id, row_number() OVER (w ORDER BY price_cents DESC, captured_at, snapshot_id)::INT AS pos,
       strftime(make_timestamp(epoch_us(started_at)), 'scrape_run_%Y%m%d_%H%M%S') AS report_name,
       name, price_cents / 100 AS price_eur, count(*) OVER w AS product_count,
       count(*) FILTER (available) OVER w AS in_stock, count(*) FILTER (NOT available) OVER w AS sold_out,
       avg(price_cents) OVER w / 100 AS mean_price_eur
FROM kept JOIN snapshot_runs USING (run_id) WINDOW w AS (PARTITION BY run_id) QUALIFY pos <= 20
"""


def named_captures_since(
    spark: SparkSession, data_dir: str, start: datetime = SUMMARY_START
) -> DataFrame:
    """Return the stored captures at or after ``start``, joined with their current product names."""
    return summaries.join_capture_names(*TrackerStore(spark, data_dir).recent(start))


NAMED_CAPTURES_SINCE_SQL = f"""
SELECT c.id AS capture_id, product_id, name, captured_at, price_cents, available
FROM captures c JOIN products p ON p.id = product_id WHERE captured_at >= TIMESTAMPTZ '{SUMMARY_START}'
"""


def latest_per_name(
    spark: SparkSession, data_dir: str, start: datetime = SUMMARY_START
) -> DataFrame:
    """Return the latest price and availability for each product name captured since ``start``."""
    return summaries.latest_per_name(*TrackerStore(spark, data_dir).recent(start))


LATEST_PER_NAME_SQL = f"""
SELECT name, product_id, price_cents, available, captured_at,
       first_value(capture_id) OVER w AS first_capture_id, first_value(captured_at) OVER w AS first_at
FROM ({NAMED_CAPTURES_SINCE_SQL})
WINDOW w AS (PARTITION BY name ORDER BY captured_at, capture_id) QUALIFY lead(capture_id) OVER w IS NULL
"""


def run_summary(
    spark: SparkSession, data_dir: str, start: datetime = SUMMARY_START
) -> DataFrame:
    """Return the total count, stock counts and mean price for product names captured since ``start``."""
    return summaries.run_summary(latest_per_name(spark, data_dir, start))


RUN_SUMMARY_SQL = f"""
SELECT count(*) AS product_count, count(*) FILTER (available) AS in_stock,
       count(*) FILTER (NOT available) AS sold_out, avg(price_cents) / 100 AS mean_price_eur
FROM ({LATEST_PER_NAME_SQL}) HAVING count(*) > 0
"""


def stock_distribution(
    spark: SparkSession, data_dir: str, start: datetime = SUMMARY_START
) -> DataFrame:
    """Return the in-stock and sold-out percentages for product names captured since ``start``."""
    return summaries.stock_distribution(latest_per_name(spark, data_dir, start))


STOCK_DISTRIBUTION_SQL = f"""
WITH totals AS ({RUN_SUMMARY_SQL})
SELECT 'Disponible' AS status, in_stock AS product_count, 100 * in_stock / totals.product_count AS percentage
FROM totals
UNION ALL SELECT 'Agotado', sold_out, 100 * sold_out / product_count FROM totals
"""


def top_priced_products(
    spark: SparkSession, data_dir: str, start: datetime = SUMMARY_START
) -> DataFrame:
    """Return the 20 highest-priced products captured since ``start``, deduplicated by name."""
    return summaries.top_priced_products(latest_per_name(spark, data_dir, start))


TOP_PRICED_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY price_cents DESC, first_at, first_capture_id)::INT AS pos,
       name, price_cents / 100 AS price_eur
FROM ({LATEST_PER_NAME_SQL}) QUALIFY pos <= 20
"""
