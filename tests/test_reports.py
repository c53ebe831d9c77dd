"""Tests for report output directories and both search methods."""

import pyarrow.parquet as pq
from shelfwatch.queries.reports import SEARCH_PRODUCTS_SQL
from shelfwatch.sources import table_set
from tests.support import timestamp_at, create_df, collect_sorted_tuples


def test_compaction_keeps_latest_rows_per_key(spark, tmp_path, monkeypatch, slice_rows):
    slice_rows(10)
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    schema, expected = (
        "report_name string, product_id bigint, point_no bigint, value bigint",
        {},
    )
    table = table_set.OutputTable(spark, str(tmp_path), "product_reports", schema)
    for revision, (names, point_count) in enumerate(
        [("abc", 50), ("bc", 2), ("c", 3), ("ad", 5000), ("b", 1), ("a", 4)]
    ):
        expected |= {
            name: [(name, ord(name), point, revision) for point in range(point_count)]
            for name in names
        }
        table.upsert(
            create_df(spark, schema, [row for name in names for row in expected[name]])
        )
        assert (
            collect_sorted_tuples(table.read()) == sum(expected.values(), [])
            and len(table.folders()) <= 3
        )
