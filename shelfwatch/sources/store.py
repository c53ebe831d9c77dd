"""Persistent tracker state: catalogue, history, alerts, errors and the log of applied runs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.keys import Keys
from shelfwatch.sources.schemas import STORE_TABLES
from shelfwatch.sources.table_set import TableSet
from shelfwatch.sources.workspace import materialize, scratch_path

_TIME_COLUMNS = {
    "products": "last_seen_at",
    "captures": "captured_at",
    "alerts": "created_at",
}


class TrackerStore:
    """The tracker's tables under ``root``. The store is created on the first write.

    ``base`` is a folder of existing ``products``, ``captures`` or ``alerts`` tables to use as the initial state.
    It is never modified, and is only required until the first write.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    @property
    def report_folder(self) -> str:
        """The default output folder for summaries of whole-shop runs."""
        return f"{self.root}/reports"

    def open(self) -> TableSet:
        """Open a consistent snapshot of all tables, on which changes can be staged and committed."""
        return TableSet(self.spark, self.root, STORE_TABLES, self.base)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.open().read(name)

    def captures_with_archive(self) -> DataFrame:
        """Return every active and archived capture exactly once, even while archiving is in progress."""
        tables = self.open()
        return tables.read("captures").union(tables.read("archived_captures"))

    def recent(self, start: datetime) -> tuple[DataFrame, DataFrame]:
        """Return the captures at or after the time-zone-aware ``start``, and a superset of their products.

        Earlier date partitions are pruned. A large catalogue is filtered to the captured products on read, so joining
        the two results does not shuffle unrelated products.
        """
        tables = self.open()
        captures = tables.read_since("captures", start)
        if not tables.is_large("products"):
            return captures, tables.read("products")
        product_ids = materialize(
            captures.selectExpr("product_id AS id").distinct(), "sighted-products"
        )
        return captures, tables.read_by("products", Keys.of(product_ids, "id"))

    def describe(self) -> DataFrame:
        """Return the row count, next available id and time range of the products, captures and alerts tables."""
        tables = self.open()
        table_stats = (
            tables.read(name).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                (
                    F.coalesce(F.lit(tables.counters.get(name)), F.max("id"), F.lit(0))
                    + 1
                ).alias("next_id"),
                F.min(time_column).alias("first_at"),
                F.max(time_column).alias("last_at"),
            )
            for name, time_column in _TIME_COLUMNS.items()
        )
        return reduce(DataFrame.unionByName, table_stats)

    def product_totals(self) -> DataFrame:
        """Return each product's latest state with its capture and alert counts, read from one consistent snapshot."""
        tables = self.open()
        totals = tables.read("products").select(
            "id", "url", "last_price_cents", "last_available", "last_seen_at"
        )
        for name, count_column in (
            ("captures", "capture_count"),
            ("alerts", "alert_count"),
        ):
            counts = (
                tables.read(name).groupBy("product_id").count().toDF("id", count_column)
            )
            totals = totals.join(counts, "id", "left").fillna(0, [count_column])
        return totals


def create_dry_run_store(spark: SparkSession, base: str | None = None) -> TrackerStore:
    """Create a store in the shared scratch folder to preview a job's writes without modifying ``base``."""
    return TrackerStore(spark, scratch_path(spark, "store"), base)
