"""Tests for skipping key ranges of a sorted table that contain none of a batch's keys."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwatch.sources import key_gaps, keys, table_set
from shelfwatch.sources.key_gaps import find_widest_gaps
from shelfwatch.sources.keys import Keys
from shelfwatch.sources.store import create_dry_run_store
from shelfwatch.sources.tables import stream_table
from shelfwatch.sources.workspace import materialize
from shelfwatch.streaming import alerts
from tests.support import (
    SHOP_URL,
    create_arrow_table,
    timestamp_at,
    create_df,
    collect_sorted_tuples,
)

STATE_ROWS = 1_000_000
LATEST_CAPTURE_EXPRS = (
    "id AS product_id",
    "timestamp_seconds(0) AS captured_at",
    "id",
    "id AS price_cents",
    "true AS available",
)


@pytest.fixture
def all_folders_are_large(monkeypatch):
    monkeypatch.setattr(table_set, "LARGE_FOLDER_BYTES", 0)


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("bigint", [1, 2, 2, 50, 51, 60, 900], [(2, 50), (60, 900)]),
        ("bigint", [-(2**63), 2**63 - 1], [(-(2**63), 2**63 - 1)]),
        (
            "string",
            ["a/1", "a/2", "a/22", "b/1", "b/2", "ñ/1"],
            [("a/22", "b/1"), ("b/2", "ñ/1")],
        ),
        ("string", ["", "a", "a"], [("", "a")]),
        ("string", ["a", "a"], []),
        ("string", list("abcdefgh"), []),
        ("bigint", range(0, 900, 100), []),
        ("bigint", [], []),
    ],
)
def test_finds_widest_gaps_unless_keys_are_evenly_distributed(
    spark, monkeypatch, kind, values, expected
):
    monkeypatch.setattr(key_gaps, "MAX_GAPS", 2)
    assert find_widest_gaps(create_df(spark, f"key {kind}", zip(values))) == expected


@pytest.mark.parametrize(
    ("listed", "broadcast"),
    [(999, 0), (0, 99_999), (0, 0)],
    ids=["list", "broadcast", "filter"],
)
def test_gap_pruning_preserves_keys_for_every_lookup_strategy(
    spark, monkeypatch, slice_rows, listed, broadcast
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", broadcast)
    slice_rows(25)
    rng = random.Random(1)
    # The last two characters sort in opposite orders in UTF-8 and UTF-16.
    urls = sorted(
        {
            "".join(rng.choices("abZñ\uffee\U0001f600", k=rng.randrange(5)))
            for _ in range(600)
        }
    )
    sampled_urls = sorted(rng.sample(urls, 80))
    lookup_keys = Keys.of(
        create_df(
            spark, "url string", zip([*sampled_urls, *sampled_urls[40:41] * 60, None])
        ),
        "url",
    ).with_gaps()
    assert len(lookup_keys.gaps) == key_gaps.MAX_GAPS and set(lookup_keys.gaps) <= set(
        pairwise(sampled_urls)
    )
    stored_df = materialize(create_df(spark, "url string", zip(urls)), "urls")
    assert collect_sorted_tuples(lookup_keys.select(stored_df)) == list(
        zip(sampled_urls)
    )


def test_batch_from_few_shops_skips_most_catalog_rows(
    spark, measure, all_folders_are_large
):
    catalog_df = spark.range(0, STATE_ROWS, 1, 4).selectExpr(
        *(
            "id",
            "'https://shop' || (100 + id DIV 2000) || '.example/products/' || id AS url",
            "'h' AS handle",
        ),
        *(
            "'n' AS name",
            "'EUR' AS currency",
            "id AS last_price_cents",
            "true AS last_available",
        ),
        "timestamp_seconds(0) AS last_seen_at",
    )
    tables = create_dry_run_store(spark).open()
    batch_df = materialize(catalog_df.filter("id DIV 2000 IN (0, 222, 499)"), "batch")
    tables.revise("products", catalog_df)
    with measure() as metrics:
        actual = collect_sorted_tuples(tables.read_for("products", batch_df))
    assert (
        actual == collect_sorted_tuples(batch_df)
        and metrics.read_rows < STATE_ROWS / 10
    )


def test_alerts_for_few_product_id_ranges_skip_most_state_rows(
    spark, tmp_path, measure, all_folders_are_large
):
    output_dir = str(tmp_path / "output")
    landing_path = str(tmp_path / "captures.parquet")
    tables = alerts.alert_tables(spark, output_dir)
    tables.revise(
        "latest_captures",
        spark.range(0, STATE_ROWS, 1, 4).selectExpr(*LATEST_CAPTURE_EXPRS),
    )
    tables.commit()
    product_ids = [
        start + offset
        for start in (1, 444_000, STATE_ROWS - 400)
        for offset in range(400)
    ]
    batch = [
        (STATE_ROWS + product_id, product_id, timestamp_at(), 0, True, "EUR", SHOP_URL)
        for product_id in product_ids
    ]
    pq.write_table(create_arrow_table("captures", batch), landing_path)

    with measure() as metrics:
        alerts.stream_alerts(
            stream_table(spark, landing_path, "captures"), output_dir, None
        ).awaitTermination()
    actual = collect_sorted_tuples(
        alerts.alert_tables(spark, output_dir).read("alerts"), "product_id", "old_value"
    )
    assert (
        actual == [(product_id, str(product_id)) for product_id in product_ids]
        and metrics.read_rows < STATE_ROWS / 10
    )


def test_compacted_files_have_disjoint_key_ranges(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 1)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = alerts.alert_tables(spark, str(tmp_path))
    for start in (0, 1):
        tables.revise(
            "latest_captures",
            spark.range(start, 4000, 2)
            .repartition(4)
            .selectExpr(*LATEST_CAPTURE_EXPRS),
        )
    tables.commit()
    (compacted_dir,) = tables.folders("latest_captures")
    ids_per_file = sorted(
        pq.read_table(path)["product_id"].to_pylist()
        for path in Path(compacted_dir).glob("part-*")
    )
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == list(range(4000))
