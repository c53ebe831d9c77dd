"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import slices
from shelfwatch.operators.documents import read_documents
from shelfwatch.queries import alerts, discovery, history, identity, reports
from shelfwatch.sources.tables import read_table, repartition_small_scan


@pytest.fixture
def nodes(spark, capsys):
    """Yield a function that lists a DataFrame's physical plan nodes, with auto-broadcast off to mimic large tables."""

    def get_plan_nodes(df, node_pattern: str = "") -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"^\(\d+\) ({node_pattern}.*?)\n\n",
            capsys.readouterr().out,
            re.MULTILINE | re.DOTALL,
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_plan_nodes
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_change_detection_reads_four_columns_and_shuffles_once(spark, data_dir, nodes):
    drops_df = alerts.detect_price_drops(spark, data_dir)
    assert len(nodes(drops_df, "Exchange")) == 1
    (scan,) = nodes(drops_df, "Scan")
    assert (
        "struct<id:bigint,product_id:bigint,captured_at:timestamp,price_cents:bigint>"
        in scan
    )


def test_alert_feed_shuffles_each_table_once(spark, data_dir, nodes):
    assert len(nodes(alerts.alert_feed(spark, data_dir), "Exchange")) == 2


@pytest.mark.parametrize(
    "query", [alerts.alert_feed, history.price_periods, reports.product_report_series]
)
def test_skewed_product_captures_are_partitioned_by_slice(
    spark, data_dir, nodes, slice_rows, query
):
    slice_rows(500)
    shuffles = [
        node
        for node in nodes(query(spark, data_dir), "Exchange")
        if "captured_at#" in node
    ]
    assert shuffles
    assert all(
        re.search(r"hashpartitioning\(product_id#\d+L, _slice", node)
        for node in shuffles
    )


@pytest.mark.parametrize("query", [alerts.alert_feed, history.price_periods])
def test_chained_scans_read_captures_only_twice(
    spark, data_dir, nodes, slice_rows, monkeypatch, query
):
    slice_rows(500)
    dfs, original_materialize = [], slices.materialize
    monkeypatch.setattr(
        slices,
        "materialize",
        lambda df, label: dfs.append(df) or original_materialize(df, label),
    )
    dfs.append(query(spark, data_dir))
    assert (
        sum("captures.parquet" in scan for df in dfs for scan in nodes(df, "Scan")) == 2
    )


def test_start_time_filter_is_pushed_down(spark, data_dir, nodes):
    scans = nodes(reports.run_summary(spark, data_dir), "Scan")
    assert any("GreaterThanOrEqual(captured_at" in scan for scan in scans)


def test_exchange_rate_join_is_broadcast_without_shuffle(spark, data_dir, nodes):
    converted_df = history.price_history_in_euros(spark, data_dir)
    assert nodes(converted_df, "BroadcastHashJoin") and not nodes(
        converted_df, "Exchange"
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, nodes):
    assert any(
        "Partial" in node
        for node in nodes(
            alerts.biggest_drops_per_shop(spark, data_dir), "WindowGroupLimit"
        )
    )
    assert nodes(reports.top_priced_products(spark, data_dir), "TakeOrderedAndProject")


def test_single_row_group_file_is_repartitioned_despite_multiple_splits(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    path = tmp_path / "table"
    if cores < 4:
        pytest.skip("One task is a fair share of so few cores.")
    spark.range(10_000, numPartitions=1).write.parquet(str(path))
    (file,) = path.glob("*.parquet")
    spark.conf.set(
        "spark.sql.files.maxPartitionBytes", file.stat().st_size // (cores - 1) + 1
    )
    try:
        df = spark.read.parquet(str(path))
        assert df.rdd.getNumPartitions() == cores - 1
        assert (
            repartition_small_scan(df).select(F.spark_partition_id()).distinct().count()
            == cores
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_response_bodies_are_read_once_and_never_shuffled(spark, data_dir, nodes):
    documents_df = read_documents(read_table(spark, data_dir, "responses"))
    assert len(nodes(documents_df, "Scan")) == 1
    (shuffle,) = nodes(documents_df, "Exchange")
    assert "body" not in shuffle


@pytest.mark.parametrize(
    "query",
    [
        identity.near_duplicate_names,
        history.catalog_as_of,
        history.overdue_products,
        discovery.discover_product_links,
    ],
)
def test_all_joins_are_equi_joins(spark, data_dir, nodes, query):
    assert not nodes(
        query(spark, data_dir), "(?:CartesianProduct|BroadcastNestedLoopJoin)"
    )
