"""Generate alerts and record lows from a stream of captures that arrive in id order.

Per-product state never expires and is stored in a table committed atomically with the output. Keyed
streaming state would route all of a hot product's captures through one task; a table lets each batch use the
sliced scans of the batch operators. A batch reads and writes state only for its own products. Replaying a batch
is idempotent because the state already reflects it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.bargains import lowest_prices, record_lows
from shelfwatch.operators.changes import update_latest_captures, generate_live_alerts
from shelfwatch.sources import schemas
from shelfwatch.sources.table_set import TableSet
from shelfwatch.streaming.batches import DEFAULT_INTERVAL_SECONDS, for_each_batch


def alert_tables(spark: SparkSession, folder: str) -> TableSet:
    """Open the ``alerts`` output table and ``latest_captures`` state table of ``stream_alerts``."""
    return TableSet(spark, folder, schemas.LIVE_ALERT_TABLES)


def stream_alerts(
    captures: DataFrame,
    folder: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append an alert for every price and stock change as it arrives. Late captures are ignored."""

    def process_batch(batch: DataFrame) -> None:
        tables = alert_tables(batch.sparkSession, folder)
        latest_captures = tables.recall("latest_captures", batch)
        run_concurrently(
            tables.spark,
            lambda: tables.append(
                "alerts", generate_live_alerts(batch, latest_captures)
            ),
            lambda: tables.revise(
                "latest_captures", update_latest_captures(latest_captures, batch)
            ),
        )
        tables.commit()

    return for_each_batch(
        captures.drop("source_url", "currency"), process_batch, folder, interval_seconds
    )


def record_low_tables(spark: SparkSession, folder: str) -> TableSet:
    """Open the ``record_lows`` output table and ``lowest_prices`` state table of ``stream_record_lows``."""
    return TableSet(spark, folder, schemas.RECORD_LOW_TABLES)


def stream_record_lows(
    captures: DataFrame,
    folder: str,
    interval_seconds: int | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append every capture that sets a new lowest in-stock price for its product."""

    def process_batch(batch: DataFrame) -> None:
        tables = record_low_tables(batch.sparkSession, folder)
        previous_lows = tables.recall("lowest_prices", batch)
        run_concurrently(
            tables.spark,
            lambda: tables.append("record_lows", record_lows(batch, previous_lows)),
            lambda: tables.revise("lowest_prices", lowest_prices(batch, previous_lows)),
        )
        tables.commit()

    return for_each_batch(
        captures.drop("source_url"), process_batch, folder, interval_seconds
    )
