"""Streaming aggregations over rows that may arrive out of order.

No watermarks are set, because late rows must always be counted. Each batch writes only its changes.
The catalogue and session jobs keep their running aggregates in Spark's state store; use RocksDB for it on a cluster.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions.dates import floor_timestamp, shift_timestamp
from shelfwatch.functions.urls import extract_host
from shelfwatch.operators.fetches import is_http_error, with_shop
from shelfwatch.operators.picks import last_per_key
from shelfwatch.sources import schemas
from shelfwatch.sources.keys import Keys
from shelfwatch.sources.table_set import OutputTable, TableSet
from shelfwatch.streaming.batches import DEFAULT_INTERVAL_SECONDS, for_each_batch

SESSION_GAP = timedelta(minutes=30)
_FETCH_COUNTS = ("attempt_count", "no_connection_count", "http_error_count")


def _catalog_table(spark: SparkSession, folder: str) -> OutputTable:
    return OutputTable(spark, folder, "catalog", schemas.LIVE_CATALOG)


def stream_catalog(
    snapshots: DataFrame,
    folder: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain the latest state of each URL. Late or duplicate snapshots never overwrite newer state."""
    states = snapshots.drop("run_id", "source_url").withColumnsRenamed(
        {
            "price_cents": "last_price_cents",
            "available": "last_available",
            "captured_at": "last_seen_at",
        }
    )
    latest = last_per_key(
        states,
        ["url"],
        ["last_seen_at", "snapshot_id"],
        first_seen_at=F.min("last_seen_at"),
    )
    return for_each_batch(
        latest,
        _catalog_table(snapshots.sparkSession, folder).upsert,
        folder,
        interval_seconds,
    )


def read_live_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``stream_catalog``."""
    return _catalog_table(spark, folder).read()


def _fetch_tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder, schemas.FETCH_WINDOW_TABLES)


def stream_fetch_windows(
    responses: DataFrame,
    folder: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain hourly counts of attempts and failures, deduplicating redelivered responses.

    Counted responses are tracked in an on-disk table, from which each batch reads only its own id range.
    """

    def process_batch(batch: DataFrame) -> None:
        tables = _fetch_tables(batch.sparkSession, folder)
        counted = Keys.of(batch, "response_id").prune(tables.read("counted_responses"))
        new_responses = tables.append(
            "counted_responses", batch.distinct().join(counted, "response_id", "anti")
        )
        counts = new_responses.groupBy(
            "run_id", floor_timestamp("fetched_at", timedelta(hours=1))
        ).agg(F.count("*"), F.count_if(F.isnull("status")), F.count_if(is_http_error()))
        tables.append("run_hours", counts.toDF("run_id", "hour_start", *_FETCH_COUNTS))
        tables.commit()

    return for_each_batch(
        responses.drop("request_url", "body"), process_batch, folder, interval_seconds
    )


def read_fetch_windows(runs: DataFrame, folder: str) -> DataFrame:
    """Read the counts from ``stream_fetch_windows``, aggregated by shop and hour.

    Shops are joined at read time, so responses that arrive before their run is recorded are attributed to the
    correct shop once the run appears.
    """
    totals = [F.sum(name).alias(name) for name in _FETCH_COUNTS]
    run_hours = (
        _fetch_tables(runs.sparkSession, folder)
        .read("run_hours")
        .groupBy("run_id", "hour_start")
        .agg(*totals)
    )
    return with_shop(run_hours, runs).groupBy("shop_host", "hour_start").agg(*totals)


def _burst_table(spark: SparkSession, folder: str) -> OutputTable:
    return OutputTable(spark, folder, "bursts", schemas.POLLING_BURSTS)


def stream_polling_sessions(
    captures: DataFrame,
    folder: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Aggregate each shop's captures into tumbling windows of length ``SESSION_GAP``.

    A window this short cannot span two sessions, so these aggregates are all that ``read_polling_sessions`` needs.
    Unlike a session window, they allow partial aggregation before the shuffle and spread a busy shop over many tasks.
    """
    period_start = floor_timestamp("captured_at", SESSION_GAP).alias("period_start")
    bursts = captures.groupBy(
        extract_host("source_url").alias("host"), period_start
    ).agg(
        F.min("captured_at").alias("started_at"),
        F.max("captured_at").alias("ended_at"),
        F.count("*").alias("capture_count"),
        F.count_if(~F.col("available")).alias("sold_out_count"),
    )
    return for_each_batch(
        bursts,
        _burst_table(captures.sparkSession, folder).upsert,
        folder,
        interval_seconds,
    )


def read_polling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's sessions, including open ones. The window processes at most 48 rows per shop per day."""
    host_window = Window.partitionBy("host").orderBy("period_start")
    is_new_session = F.col("started_at") > shift_timestamp(
        F.lag("ended_at").over(host_window), SESSION_GAP
    )
    return (
        _burst_table(spark, folder)
        .read()
        .withColumn("session", F.count_if(is_new_session).over(host_window))
        .groupBy("host", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("capture_count").alias("capture_count"),
            F.sum("sold_out_count").alias("sold_out_count"),
        )
        .drop("session")
    )
