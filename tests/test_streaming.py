"""Check streaming queries against row-by-row reference results across micro-batches, restarts and a batch replay."""

import os
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from shelfwatch.sources.tables import read_table, stream_table, table_path
from shelfwatch.streaming import alerts, monitors
from tests import plain_documents as plain
from tests.plain_tracker import ReferenceScraper
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    collect_dicts,
    read_input_records,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table as three single-file micro-batches and replays the second on restart."""

    def run_stream(table_name, start_query):
        table = pq.read_table(table_path(awkward_dir, table_name))
        batch_size = len(table) // 3 + 1
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        landing_dir.mkdir()

        def write_and_process_batches(*batch_ids):
            for batch_id in batch_ids:
                path = landing_dir / f"{batch_id}.parquet"
                pq.write_table(table.slice(batch_id * batch_size, batch_size), path)
                os.utime(path, (batch_id + 1, batch_id + 1))
            stream_df = stream_table(
                spark, str(landing_dir), table_name, files_per_batch=1
            )
            start_query(
                stream_df, folder=str(output_dir), interval_seconds=None
            ).awaitTermination()

        write_and_process_batches(0, 1)
        # Simulate a crash after the output is written but before Spark commits the batch to the checkpoint.
        for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
            (output_dir / "_checkpoint" / "commits" / commit_file).unlink(
                missing_ok=commit_file != "1"
            )
        write_and_process_batches()
        write_and_process_batches(2)
        return str(output_dir)

    return run_stream


@pytest.fixture
def captures(awkward_dir):
    return read_input_records(awkward_dir, "captures")


def test_stream_alerts(spark, deliver, captures, slice_rows):
    slice_rows(20)
    latest_by_product, expected = {}, []
    for current in captures:
        previous = latest_by_product.get(current["product_id"], current)
        if current["captured_at"] >= previous["captured_at"]:
            latest_by_product[current["product_id"]] = current
            price_alert_type = (
                "price_drop"
                if current["price_cents"] < previous["price_cents"]
                else "price_increase"
            )
            for field, alert_type in (
                ("price_cents", price_alert_type),
                ("available", "availability_change"),
            ):
                if previous[field] != current[field]:
                    expected.append(
                        (
                            current["id"],
                            alert_type,
                            str(previous[field]),
                            str(current[field]),
                        )
                    )

    alerts_df = alerts.alert_tables(
        spark, deliver("captures", alerts.stream_alerts)
    ).read("alerts")
    assert collect_sorted_tuples(
        alerts_df, "capture_id", "alert_type", "old_value", "new_value"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("start", "open_tables", "state"),
    [
        (alerts.stream_alerts, alerts.alert_tables, "latest_captures"),
        (alerts.stream_record_lows, alerts.record_low_tables, "lowest_prices"),
    ],
)
def test_single_product_batch_writes_one_state_row(
    spark, tmp_path, start, open_tables, state
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for day, product_count in enumerate((500, 1)):
        rows = [
            (
                1000 * day + product_id,
                product_id,
                timestamp_at(days=day),
                9 - day,
                True,
                "EUR",
                "u",
            )
            for product_id in range(product_count)
        ]
        pq.write_table(
            create_arrow_table("captures", rows), landing_dir / f"{day}.parquet"
        )
        start(
            stream_table(spark, str(landing_dir), "captures"), output_dir, None
        ).awaitTermination()
    tables = open_tables(spark, output_dir)
    assert (
        spark.read.parquet(tables.folders(state)[-1]).count(),
        tables.read(state).count(),
    ) == (1, 500)


def test_stream_record_lows(spark, deliver, captures, slice_rows):
    slice_rows(20)
    lowest_prices, expected = {}, []
    for row in captures:
        key = (row["product_id"], row["currency"])
        cents = row["price_cents"]
        if row["available"] and 0 < cents < lowest_prices.setdefault(key, cents):
            expected.append((row["id"], lowest_prices[key], cents))
            lowest_prices[key] = cents

    record_lows_df = alerts.record_low_tables(
        spark, deliver("captures", alerts.stream_record_lows)
    ).read("record_lows")
    assert (
        collect_sorted_tuples(
            record_lows_df, "capture_id", "old_low_cents", "price_cents"
        )
        == expected
    )


def test_stream_catalog(spark, deliver, awkward_dir):
    expected = {}
    for row in sorted(
        read_input_records(awkward_dir, "snapshots"),
        key=itemgetter("captured_at", "snapshot_id"),
    ):
        state = expected.setdefault(row["url"], {"first_seen_at": row["captured_at"]})
        state.update(
            row, last_price_cents=row["price_cents"], last_available=row["available"]
        )
        state["last_seen_at"] = row["captured_at"]

    catalog_df = monitors.read_live_catalog(
        spark, deliver("snapshots", monitors.stream_catalog)
    )
    assert_same_rows(collect_dicts(catalog_df), list(expected.values()))


def test_stream_fetch_windows(spark, deliver, awkward_dir):
    scraper = ReferenceScraper(awkward_dir)
    host_by_run_id = {run["run_id"]: run["shop_host"] for run in scraper.runs}
    attempt_counts = Counter()
    no_response_counts = Counter()
    http_error_counts = Counter()
    for row in scraper.responses:
        key = host_by_run_id.get(row["run_id"], "unknown"), row["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )
        attempt_counts[key] += 1
        no_response_counts[key] += row["status"] is None
        http_error_counts[key] += row["status"] in range(400, 600)

    output_dir = deliver("responses", monitors.stream_fetch_windows)
    windows_df = monitors.read_fetch_windows(
        read_table(spark, awkward_dir, "scrape_runs"), output_dir
    )
    assert collect_sorted_tuples(windows_df) == sorted(
        (*key, count, no_response_counts[key], http_error_counts[key])
        for key, count in attempt_counts.items()
    )


def test_stream_polling_sessions(spark, deliver, captures):
    events = [
        (plain.extract_host(row["source_url"]), row["captured_at"], row["available"])
        for row in captures
    ]
    sessions = []
    for host, captured_at, available in sorted(events):
        if (
            not sessions
            or sessions[-1][0] != host
            or captured_at - sessions[-1][2] > timedelta(minutes=30)
        ):
            sessions.append((host, captured_at, captured_at, 0, 0))
        _, session_start, _, capture_count, sold_out_count = sessions.pop()
        sessions.append(
            (
                host,
                session_start,
                captured_at,
                capture_count + 1,
                sold_out_count + (not available),
            )
        )

    assert (
        collect_sorted_tuples(
            monitors.read_polling_sessions(
                spark, deliver("captures", monitors.stream_polling_sessions)
            )
        )
        == sessions
    )


def test_processing_time_trigger_keeps_query_active(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    pq.write_table(
        pq.read_table(table_path(awkward_dir, "snapshots")), landing_dir / "all.parquet"
    )
    query = monitors.stream_catalog(
        stream_table(spark, str(landing_dir), "snapshots"),
        output_dir,
        interval_seconds=-5,
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert not monitors.read_live_catalog(spark, output_dir).isEmpty()
    finally:
        query.stop()
