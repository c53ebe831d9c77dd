"""Queries for the scrape job and its final stages.

Queries that write use a dry-run store, so ``data_dir`` is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.summaries import report_headlines
from shelfwatch.plans import scraping
from shelfwatch.plans.exporting import scrape_and_export
from shelfwatch.plans.reporting import run_report_table
from shelfwatch.queries.storing import CAPTURE_COLUMNS
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_tables, table_path
from shelfwatch.sources.workspace import scratch_path

OUTCOME_COLUMNS = (
    *("run_id", "status", "capture_count", "name_duplicates"),
    *("error_count", "skipped_count", "first_error_url", "report_made"),
)
_SCRAPE_TABLES = ("scrape_runs", "url_lines", "responses")


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's products parsed from JSON or HTML, with a reason for each failed extraction."""
    runs, url_lines, responses = read_tables(spark, data_dir, *_SCRAPE_TABLES)
    work_units, _ = scraping.resolve(
        runs, scraping.discover(runs, url_lines, responses)
    )
    return work_units.filter("stage = 'extract'").drop("stage")


def split_errors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all runs' work units partitioned by outcome (successful, failed or skipped) and read them back."""
    runs, url_lines, responses = read_tables(spark, data_dir, *_SCRAPE_TABLES)
    work_units = scraping.extract(runs, scraping.discover(runs, url_lines, responses))
    folder = folder or scratch_path(spark, "outcomes")
    work_units.write.partitionBy("outcome").parquet(folder)
    written_df = spark.read.schema(work_units.schema).parquet(folder)
    return written_df.select(
        "run_id", "input_pos", "link_pos", "url", "stage", "outcome", "reason"
    )


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending runs on top of the stored history and return the catalog."""
    store = create_dry_run_store(spark, data_dir)
    scraping.ingest_runs(
        store, *read_tables(spark, data_dir, *_SCRAPE_TABLES), reports=False
    )
    return store.read("products")


def scrape_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the URL-list runs on top of the stored history and return the new captures."""
    runs, url_lines, responses = read_tables(spark, data_dir, *_SCRAPE_TABLES)
    store = create_dry_run_store(spark, data_dir)
    list_runs = runs.filter("NOT all_products")
    return scraping.ingest_runs(
        store, list_runs, url_lines, responses, reports=False
    ).select(*CAPTURE_COLUMNS)


def scrape_whole_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole-shop runs into an empty store and return the summary metrics from their reports."""
    runs, responses = read_tables(spark, data_dir, "scrape_runs", "responses")
    folder = scratch_path(spark, "reports")
    scraping.ingest_runs(
        create_dry_run_store(spark),
        runs.filter("all_products"),
        None,
        responses,
        folder,
    )
    return report_headlines(run_report_table(spark, folder).read()).drop(
        "in_stock_percentage"
    )


def scrape_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs into an empty store and return the outcome of each run."""
    store = create_dry_run_store(spark)
    scraping.ingest_runs(
        store, *read_tables(spark, data_dir, *_SCRAPE_TABLES), reports=False
    )
    return store.read("scrape_outcomes").select(*OUTCOME_COLUMNS)


def export_scrape_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending runs on top of the stored history, export their results and return the exported log."""
    store = create_dry_run_store(spark, data_dir)
    folder = scratch_path(spark, "scrape-results")
    scrape_and_export(store, folder, *read_tables(spark, data_dir, *_SCRAPE_TABLES))
    return spark.read.parquet(table_path(folder, "log")).drop("iteration")
