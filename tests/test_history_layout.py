"""Tests for capture history storage: data skipping by date or product, layout optimization and archiving."""

import re

import pytest

from shelfwatch.__main__ import main
from shelfwatch.operators.changes import build_alert_feed, latest_captures
from shelfwatch.plans.archiving import archive_old_captures
from shelfwatch.queries import history, reports
from shelfwatch.sources.store import TrackerStore
from shelfwatch.sources.table_set import TableSet
from tests.awkward_tables import write_tables
from tests.support import (
    SHOP_URL,
    timestamp_at,
    collect_store_tables,
    create_df,
    collect_sorted_tuples,
)

DAYS, PRODUCTS = 30, 90_000


@pytest.fixture
def steady(spark, tmp_path):
    """Store with one product and three unchanged periods. The highest-ID capture is a late arrival for the first."""
    states = [(500, "EUR")] * 4 + [(500, "eur")] * 2 + [(400, "eur")] * 5
    captures = [
        (day, 1, timestamp_at(days=day), cents, True, currency, SHOP_URL)
        for day, (cents, currency) in enumerate(states)
    ]
    tables = {
        "products": [
            (
                1,
                f"{SHOP_URL}/products/a",
                "a",
                "Tee",
                "eur",
                400,
                True,
                timestamp_at(days=10),
            )
        ],
        "captures": [
            *captures,
            (99, 1, timestamp_at(days=1), 500, True, "EUR", SHOP_URL),
        ],
    }
    return TrackerStore(spark, str(tmp_path / "store"), write_tables(tmp_path, tables))


def ids(store, table_name: str) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(store.read(table_name), "id")]


def test_archiving_preserves_alerts_and_latest_state(steady):
    def collect_alerts_and_state():
        captures_df = steady.read("captures")
        products_df = steady.read("products")
        return (
            collect_sorted_tuples(build_alert_feed(captures_df, products_df)),
            collect_sorted_tuples(latest_captures(captures_df)),
            collect_sorted_tuples(products_df),
        )

    before = collect_alerts_and_state()
    assert archive_old_captures(steady, timestamp_at(days=2)) == 2
    assert archive_old_captures(steady, timestamp_at(days=9)) == 3
    assert (ids(steady, "captures"), ids(steady, "archived_captures")) == (
        [0, 3, 4, 5, 6, 9, 10],
        [1, 2, 7, 8, 99],
    )
    assert collect_alerts_and_state() == before
    assert (
        archive_old_captures(steady, timestamp_at(days=9)) == 0
        and steady.open().version == 2
    )


@pytest.mark.parametrize("failing_step", ["append", "replace_where", "commit"])
def test_interrupted_archiving_does_not_lose_or_duplicate_rows(
    steady, monkeypatch, failing_step
):
    def raise_storage_error(*args):
        raise OSError("storage went away")

    before = collect_store_tables(steady)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(TableSet, failing_step, raise_storage_error)
        archive_old_captures(steady, timestamp_at(days=9))
    assert collect_store_tables(steady) == before
    assert archive_old_captures(steady, timestamp_at(days=9)) == 5
    assert (
        collect_sorted_tuples(
            steady.read("captures").union(steady.read("archived_captures"))
        )
        == before["captures"]
    )


def test_arrange_archive_history_and_summary_commands(
    spark, steady, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfwatch.__main__.build_session", lambda: spark)
    for command in (
        ("arrange",),
        ("archive", "--before", "2025-02-01"),
        ("history", "1", f"{tmp_path}/history"),
        ("history", "1", f"{tmp_path}/whole", "--with-archive"),
        ("summary", f"{tmp_path}/summary", "--since", "2025-01-11T01:00+01:00"),
    ):
        main(["--store", steady.root, "--base", steady.base, *command])
    history_df = spark.read.parquet(f"{tmp_path}/history")
    assert collect_sorted_tuples(history_df, "pos", "capture_id") == list(
        enumerate([0, 3, 4, 5, 6, 10], 1)
    )
    full_history_df = spark.read.parquet(f"{tmp_path}/whole")
    assert collect_sorted_tuples(full_history_df, "pos", "capture_id") == list(
        enumerate([0, 1, 99, *range(2, 11)], 1)
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/summary/run_summary.parquet")
    ) == [(1, 1, 0, 4.0)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/summary/top_priced_products.parquet")
    ) == [(1, "Tee", 4.0)]
