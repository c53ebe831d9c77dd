"""Tests that processing cost scales with batch size rather than state size. All responses are synthetic."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from shelfwatch.sources import keys, table_set, workspace
from shelfwatch.sources.keys import Keys
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import read_partitions, read_table, stream_table
from shelfwatch.streaming import alerts
from tests.support import (
    SHOP_URL,
    create_arrow_table,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
)

STATE_ROWS = 300_000
LATEST_CAPTURE_EXPRS = (
    "id AS product_id",
    "timestamp_seconds(0) AS captured_at",
    "id",
    "true AS available",
)
LOWEST_PRICE_EXPRS = ("id AS product_id", "'EUR' AS currency")
CATALOG_EXPRS = (
    "id",
    f"'{SHOP_URL}/products/p' || id AS url",
    "'h' AS handle",
    "'n' AS name",
    "'EUR' AS currency",
)
LAST_STATE_EXPRS = ("true AS last_available", "timestamp_seconds(0) AS last_seen_at")


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def write_base_and_updates(
    tables, table_name: str, exprs: tuple[str, ...], price_col: str
) -> None:
    """Write a large base folder, then a large update folder that lowers the price of even IDs from 900 to 800."""
    for step, cents in ((1, 900), (2, 800)):
        tables.revise(
            table_name,
            tables.spark.range(0, STATE_ROWS, step, 8).selectExpr(
                *exprs, f"{cents}L AS {price_col}"
            ),
        )


def write_landing_file(landing_dir, table_name: str, rows: list[tuple]) -> str:
    landing_dir.mkdir()
    pq.write_table(create_arrow_table(table_name, rows), landing_dir / "batch.parquet")
    return str(landing_dir)


@pytest.mark.parametrize("count", [1, 1000])
@pytest.mark.parametrize(
    ("start", "open_tables", "state", "output"),
    [
        (
            alerts.stream_alerts,
            alerts.alert_tables,
            ("latest_captures", LATEST_CAPTURE_EXPRS, "price_cents"),
            "alerts",
        ),
        (
            alerts.stream_record_lows,
            alerts.record_low_tables,
            ("lowest_prices", LOWEST_PRICE_EXPRS, "low_cents"),
            "record_lows",
        ),
    ],
    ids=["alerts", "record_lows"],
)
def test_capture_batch_shuffles_only_matching_state(
    spark, tmp_path, measure, start, open_tables, state, output, count
):
    output_dir = str(tmp_path / "output")
    product_ids = [10 + 299 * i for i in range(count)]
    tables = open_tables(spark, output_dir)
    write_base_and_updates(tables, *state)
    tables.commit()
    batch = [
        (
            STATE_ROWS + product_id,
            product_id,
            timestamp_at(),
            700,
            True,
            "EUR",
            SHOP_URL,
        )
        for product_id in product_ids
    ]
    landing_dir = write_landing_file(tmp_path / "landing", "captures", batch)

    with measure() as metrics:
        start(
            stream_table(spark, landing_dir, "captures"), output_dir, None
        ).awaitTermination()
    assert 0 < metrics.shuffled_rows < 20 + 12 * count
    assert metrics.read_rows < (STATE_ROWS / 5 if count == 1 else 4 * STATE_ROWS)
    old_prices = [
        int(row[4])
        for row in collect_sorted_tuples(open_tables(spark, output_dir).read(output))
    ]
    assert old_prices == [900 if product_id % 2 else 800 for product_id in product_ids]


def test_batch_over_broadcast_limit_shuffles_only_matching_state(
    spark, tmp_path, measure, monkeypatch
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 1000)
    output_dir = str(tmp_path / "output")
    product_ids = range(10, STATE_ROWS, 299)
    tables = alerts.alert_tables(spark, output_dir)
    write_base_and_updates(
        tables, "latest_captures", LATEST_CAPTURE_EXPRS, "price_cents"
    )
    tables.commit()
    batch = [
        (
            STATE_ROWS + product_id,
            product_id,
            timestamp_at(),
            700,
            True,
            "EUR",
            SHOP_URL,
        )
        for product_id in product_ids
    ]
    landing_dir = write_landing_file(tmp_path / "landing", "captures", batch)

    with measure() as metrics:
        alerts.stream_alerts(
            stream_table(spark, landing_dir, "captures"), output_dir, None
        ).awaitTermination()
    assert 0 < metrics.shuffled_rows < 15 * len(product_ids)
    old_prices = [
        int(row[4])
        for row in collect_sorted_tuples(
            alerts.alert_tables(spark, output_dir).read("alerts")
        )
    ]
    assert old_prices == [900 if product_id % 2 else 800 for product_id in product_ids]


@pytest.mark.parametrize(
    "broadcast_bytes", [workspace.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "filtered"]
)
def test_catalog_read_shuffles_only_upserted_rows(
    spark, measure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(table_set, "LARGE_FOLDER_BYTES", 0)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    tables = create_dry_run_store(spark).open()
    expected_prices = {}
    for stop, step, cents in (
        (STATE_ROWS, 1, 900),
        (STATE_ROWS + 900, 300, 800),
        (STATE_ROWS, 600, 700),
    ):
        updates_df = spark.range(0, stop, step, 4).selectExpr(
            *CATALOG_EXPRS, *LAST_STATE_EXPRS, f"{cents}L AS last_price_cents"
        )
        tables.revise("products", updates_df)
        expected_prices |= dict.fromkeys(range(0, stop, step), cents)

    with measure() as metrics:
        actual = collect_sorted_tuples(
            tables.read("products"), "id", "last_price_cents"
        )
    assert (
        actual == sorted(expected_prices.items())
        and metrics.shuffled_rows < STATE_ROWS / 30
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [workspace.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "filtered"]
)
def test_report_read_shuffles_only_upserted_reports(
    spark, tmp_path, measure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(table_set, "LARGE_FOLDER_BYTES", 0)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", broadcast_bytes)
    schema = "report_name string, product_id bigint, point_no bigint"
    reports = table_set.OutputTable(spark, str(tmp_path), "product_reports", schema)
    points_df = spark.range(0, STATE_ROWS, 1, 4).selectExpr(
        "id AS point_no", "if(id % 3 = 0, -1, id DIV 30) product_id"
    )
    reports.upsert(
        points_df.selectExpr(
            "*", "if(product_id < 0, 'hot', string(product_id)) AS report_name"
        )
    )
    reports.upsert(create_df(spark, schema, [("7", 7, 0), ("new", STATE_ROWS, 0)]))

    with measure() as metrics:
        row_counts = Counter(
            name for (name,) in collect_sorted_tuples(reports.read(), "report_name")
        )
    assert row_counts == dict.fromkeys(map(str, range(STATE_ROWS // 30)), 20) | {
        "hot": STATE_ROWS // 3,
        "7": 1,
        "new": 1,
    }
    assert metrics.shuffled_rows < 200


def test_read_partitions_prunes_or_falls_back_to_full_scan(
    spark, tmp_path, monkeypatch
):
    rows = [(i, i % 4, SHOP_URL, 200, "body", timestamp_at()) for i in range(8)]
    pq.write_to_dataset(
        create_arrow_table("responses", rows),
        tmp_path / "responses.parquet",
        ["run_id"],
    )

    def read_responses(*run_ids):
        batch_df = create_df(spark, "run_id bigint", [(run_id,) for run_id in run_ids])
        return collect_sorted_tuples(
            read_partitions(str(tmp_path), "responses", batch_df, "run_id")
        )

    assert (
        read_responses(1, 3, 3, 9, None) == rows[1::2]
        and read_responses(9) == read_responses() == []
    )
    monkeypatch.setattr("shelfwatch.sources.tables.MAX_NAMED_PARTITIONS", 1)
    assert read_responses(1, 3) == rows


@pytest.mark.parametrize(("listed", "broadcast"), [(9, 0), (0, 99), (0, 0)])
def test_key_lookup_strategies_select_same_rows(spark, monkeypatch, listed, broadcast):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast)
    df = spark.range(10).selectExpr("-id", "id")
    batch_df = create_df(spark, "id bigint", [(2,), (4,), (4,), (None,)])
    lookup_keys = Keys.of(batch_df, "id")
    assert collect_sorted_tuples(lookup_keys.select(df)) == [(-4, 4), (-2, 2)]
    assert collect_sorted_tuples(lookup_keys.prune(df), "id") == [(2,), (4,)]
    assert Keys.of(batch_df.filter("id IS NULL"), "id").select(df).isEmpty()
