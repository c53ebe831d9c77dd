"""Queries for discovering URLs to scrape from URL lists, sitemaps and listing pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import click_depth, inputs, listings, sitemaps, url_lists
from shelfwatch.plans.scraping import discover, parse_responses, report_aborted
from shelfwatch.queries import sql_parts as sql
from shelfwatch.sources.tables import read_table, read_tables


def validate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each URL list line and whether its list is valid."""
    return url_lists.validate_urls(read_table(spark, data_dir, "url_lines"))


VALIDATE_URLS_SQL = f"""
WITH judged AS (
    SELECT line_id, list_id, {sql.trim("coalesce(raw_line, '')")} AS url,
           CASE WHEN from_file AND (url = '' OR url LIKE '#%') THEN 'skipped' WHEN url = '' THEN 'empty'
                WHEN regexp_matches({sql.fold_ascii("url")}, '^https?://[^/?#]') THEN 'valid'
                ELSE 'invalid' END AS verdict
    FROM url_lines
)
SELECT *, bool_and(verdict IN ('valid', 'skipped')) OVER (PARTITION BY list_id) AS list_ok FROM judged
"""


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical URL of each valid line and whether it is a product or a listing page."""
    return url_lists.canonicalize_urls(read_table(spark, data_dir, "url_lines"))


CANONICALIZE_URLS_SQL = f"""
WITH pieces AS (
    SELECT line_id, list_id, string_split(split_part(split_part(url, '#', 1), '?', 1), '/') AS parts,
           if(len(parts) > 3, list_append(parts[4:-2], split_part(parts[-1], ';', 1)), []) AS segments
    FROM ({VALIDATE_URLS_SQL}) WHERE verdict = 'valid'
), paths AS (
    SELECT *, if('products' IN segments,
                 list_filter(segments[list_position(segments, 'products'):], lambda s: s != ''), segments) AS path
    FROM pieces
)
SELECT line_id, list_id, array_to_string([lower(parts[1]), '', parts[3]] || path, '/') AS url,
       len(path) > 1 AND path[1] = 'products' AS is_product
FROM paths
"""


def dedupe_list_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each URL list by page and number the remaining URLs in input order."""
    return url_lists.dedupe_list_urls(read_table(spark, data_dir, "url_lines"))


DEDUPE_LIST_URLS_SQL = f"""
WITH firsts AS (
    SELECT *, count(*) OVER w AS copies FROM ({CANONICALIZE_URLS_SQL}) JOIN url_lines USING (line_id, list_id)
    WINDOW w AS (PARTITION BY list_id, rtrim(url, '/')) QUALIFY row_number() OVER (w ORDER BY from_file, line_id) = 1
)
SELECT line_id, list_id, row_number() OVER (PARTITION BY list_id ORDER BY from_file, line_id) AS pos, url, copies
FROM firsts
"""


def list_product_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product sitemaps of each whole-shop run, reporting runs with an unreadable sitemap index."""
    runs, documents = _load_sitemap_documents(spark, data_dir)
    report_aborted(sitemaps.index_faults(runs, documents))
    return sitemaps.list_product_sitemaps(runs, documents)


def extract_sitemap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct product URLs of each whole-shop run, reporting runs with an invalid or empty sitemap."""
    runs, documents = _load_sitemap_documents(spark, data_dir)
    return sitemaps.extract_sitemap_urls(
        _filter_runs_with_valid_sitemaps(runs, documents), documents
    )


def sitemap_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products in each shop's latest sitemap are tracked, and which tracked ones it no longer lists."""
    runs, documents = _load_sitemap_documents(spark, data_dir)
    products = read_table(spark, data_dir, "products")
    return sitemaps.sitemap_coverage(
        _filter_runs_with_valid_sitemaps(runs, documents), documents, products
    )


def _load_sitemap_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "scrape_runs").filter("all_products")
    return runs, parse_responses(
        runs, read_table(spark, data_dir, "responses"), "sitemap"
    )


def _filter_runs_with_valid_sitemaps(
    runs: DataFrame, documents: DataFrame
) -> DataFrame:
    return runs.join(
        report_aborted(sitemaps.sitemap_faults(runs, documents)), "run_id", "anti"
    )


def discover_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct same-shop product links from each fetched home or collection page."""
    return listings.discover_product_links(
        *read_tables(spark, data_dir, "scrape_runs", "responses")
    )


def aborted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that cannot start, each with the reason and the offending line or sitemap."""
    runs, lines, responses = read_tables(
        spark, data_dir, "scrape_runs", "url_lines", "responses"
    )
    return inputs.aborted_runs(runs, lines, parse_responses(runs, responses, "sitemap"))


def gather_run_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated, deduplicated input URLs of each run, reporting runs that cannot start."""
    discovery = discover(
        *read_tables(spark, data_dir, "scrape_runs", "url_lines", "responses"),
        "sitemap",
    )
    report_aborted(discovery.aborted)
    return discovery.inputs


def plan_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's inputs to distinct products and their JSON URLs."""
    runs, lines, responses = read_tables(
        spark, data_dir, "scrape_runs", "url_lines", "responses"
    )
    discovery = discover(runs, lines, responses, "sitemap", "links")
    return listings.product_requests(
        listings.plan_work(runs, discovery.inputs, discovery.documents)
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click depth from the home page for each URL in a run."""
    return click_depth.page_click_depth(
        *read_tables(spark, data_dir, "scrape_runs", "responses")
    )
