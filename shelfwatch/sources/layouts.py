"""Parquet table layouts: partitioning, sort order and Bloom filters for data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_utc_date
from shelfwatch.sources.tables import empty_table

DAY_COLUMN = "utc_day"

# Bloom filters skip whole row groups. At this row group size, the largest filter still has a false positive rate of
# only about 1%. Parquet tries several filter sizes, each half the previous one, and stores the smallest that suffices.
_ROW_GROUP_BYTES = 32 << 20
_MAX_BLOOM_FILTER_BYTES = 4 << 20
_NUM_BLOOM_FILTER_SIZES = 12


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table. By default, rows are written unsorted and unpartitioned."""

    keys: tuple[str, ...] = ()
    """The upsert key columns: newer rows replace older rows with the same key."""
    within: str | None = None
    """The column that identifies and sorts rows within a key, if a key can have multiple rows."""
    index: str | None = None
    """The lookup column. Files are sorted by it and include Bloom filters on it."""
    time: str | None = None
    """The timestamp column whose UTC date partitions the table."""

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition rows for long-term storage, to reduce the number of files written and scanned."""
        if self.time or self.within:
            return df
        # With non-overlapping ranges, min/max statistics alone narrow a key lookup to one file.
        return df.repartitionByRange(self.index) if self.index else df.hint("rebalance")

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet to a new directory using this layout."""
        partition_cols = [DAY_COLUMN] if self.time else []
        options = {}
        if self.time:
            # Rebalancing coalesces a low-volume day into one file and still splits a skewed day across many tasks.
            df = df.withColumn(DAY_COLUMN, to_utc_date(self.time)).hint(
                "rebalance", DAY_COLUMN
            )
        if self.index:
            secondary_sort_cols = [*self.keys, self.within] if self.within else []
            df = df.sortWithinPartitions(
                *partition_cols, self.index, *secondary_sort_cols
            )
            options = {
                "parquet.block.size": _ROW_GROUP_BYTES,
                "parquet.bloom.filter.max.bytes": _MAX_BLOOM_FILTER_BYTES,
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.enabled#{self.index}": True,
                f"parquet.bloom.filter.candidates.number#{self.index}": _NUM_BLOOM_FILTER_SIZES,
            }
        df.write.options(**options).partitionBy(*partition_cols).parquet(path)

    def scan(
        self,
        spark: SparkSession,
        schema: str,
        paths: Sequence[str],
        since: datetime | None = None,
    ) -> DataFrame:
        """Read ``paths``, optionally keeping only rows whose ``time`` column is at or after ``since``."""
        if not paths:
            return empty_table(spark, schema)
        if not self.time:
            return spark.read.schema(schema).parquet(*paths)
        # Partition discovery handles one root at a time. Imported tables are unpartitioned, so their day is null.
        df = reduce(
            DataFrame.union,
            (
                spark.read.schema(f"{schema}, {DAY_COLUMN} date").parquet(path)
                for path in paths
            ),
        )
        if since is not None:
            df = df.filter(
                (
                    F.isnull(DAY_COLUMN)
                    | (F.col(DAY_COLUMN) >= to_utc_date(F.lit(since)))
                )
                & (F.col(self.time) >= since)
            )
        return df.drop(DAY_COLUMN)


# Store, streaming and report tables that use a non-default layout.
LAYOUTS = {
    "products": TableLayout(keys=("url",), index="url"),
    "captures": TableLayout(index="product_id", time="captured_at"),
    "archived_captures": TableLayout(index="product_id", time="captured_at"),
    "latest_captures": TableLayout(keys=("product_id",), index="product_id"),
    "lowest_prices": TableLayout(keys=("product_id", "currency"), index="product_id"),
    "scrape_outcomes": TableLayout(index="run_id"),
    "scrape_series": TableLayout(keys=("series",), index="series"),
    "snapshot_outcomes": TableLayout(index="run_id"),
    "product_reports": TableLayout(
        keys=("report_name",), within="point_no", index="product_id"
    ),
    "run_reports": TableLayout(keys=("run_id",), index="run_id"),
    "catalog": TableLayout(keys=("url",)),
    "bursts": TableLayout(keys=("host", "period_start")),
}
