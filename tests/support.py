"""Helpers for building test DataFrames and comparing results."""

import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources.schemas import INPUT_TABLES, STORE_TABLES
from shelfwatch.sources.tables import table_path

SHOP_URL = "https://shop.example"


def timestamp_at(**offset) -> datetime:
    """Return the timestamp at the given ``timedelta`` offset from 2025-01-01 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows=()):
    """Create a DataFrame from tuples."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=_sort_key)


def read_input_records(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_capture_histories(data_dir: str) -> dict[int, list[dict]]:
    """Read each product's captures in chronological order without Spark."""
    by_product = {}
    for row in sorted(
        read_input_records(data_dir, "captures"),
        key=lambda row: (row["captured_at"], row["id"]),
    ):
        by_product.setdefault(row["product_id"], []).append(row)
    return by_product


def collect_store_tables(store) -> dict[str, list[tuple]]:
    """Collect the rows of every store table, keyed by table name."""
    return {name: collect_sorted_tuples(store.read(name)) for name in STORE_TABLES}


def evaluate_column_function(
    spark, function, values, data_type: str = "string"
) -> dict:
    """Apply a column function to ``values`` and return a mapping from input to result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return {
        row["value"]: row["result"]
        for row in collect_dicts(df.withColumn("result", function(df.value)))
    }


def _sort_key(values) -> list:
    return [(value is None, value) for value in values]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the columns of ``actual``, ignoring row order and with a tolerance for floats."""
    assert len(actual) == len(expected)
    if not actual:
        return
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=float_columns.__contains__)
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(map(row.get, columns)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        within_tolerance = {
            name: actual_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], abs_tol=1e-7)
        }
        assert (
            actual_row
            == {name: expected_row[name] for name in actual_row} | within_tolerance
        )


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(query))
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
