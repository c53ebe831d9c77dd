"""Check that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from shelfwatch.operators.sketches import estimate_distinct_products
from shelfwatch.queries.history import approx_distinct_products, approx_price_quantiles
from tests import plain_documents as plain
from tests.support import collect_dicts, read_input_records


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, any_dir):
    prices_by_group = defaultdict(list)
    for row in read_input_records(any_dir, "captures"):
        if row["price_cents"] > 0:
            prices_by_group[
                plain.extract_host(row["source_url"]), row["currency"]
            ].append(row["price_cents"])

    estimates = collect_dicts(approx_price_quantiles(spark, any_dir))
    assert len(estimates) == len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row["host"], row["currency"]]
        assert row["capture_count"] == len(prices)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}_cents"]
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (percentile + 0.5) / 100 * len(prices) + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (percentile - 0.5) / 100 * len(prices) - 1
            )


def test_distinct_counts_are_within_tolerance(spark, any_dir):
    captures_by_day = defaultdict(list)
    for row in read_input_records(any_dir, "captures"):
        captures_by_day[row["captured_at"].date()].append(row)

    def approx_distinct_count(rows):
        count = len({row["product_id"] for row in rows})
        return pytest.approx(count, rel=0.05, abs=3) if count else 0

    estimates = collect_dicts(approx_distinct_products(spark, any_dir))
    assert len(estimates) == len(captures_by_day)
    for estimate in estimates:
        day = estimate["capture_day"]
        assert estimate == {
            "capture_day": day,
            "capture_count": len(captures_by_day[day]),
            "day_products": approx_distinct_count(captures_by_day[day]),
            "sold_out_products": approx_distinct_count(
                row for row in captures_by_day[day] if not row["available"]
            ),
            "week_products": approx_distinct_count(
                row
                for days_ago in range(7)
                for row in captures_by_day.get(day - timedelta(days=days_ago), [])
            ),
        }


def test_distinct_counts_are_within_tolerance_in_sketch_estimation_mode(spark):
    captures = spark.range(1_000_000).selectExpr(
        "id AS product_id",
        "timestamp_seconds(id % 2 * 86400) AS captured_at",
        "true AS available",
    )
    second_day = collect_dicts(
        estimate_distinct_products(captures).orderBy("capture_day")
    )[1]
    assert second_day["day_products"] == pytest.approx(500_000, rel=0.02)
    assert second_day["week_products"] == pytest.approx(1_000_000, rel=0.02)
    assert second_day["sold_out_products"] == 0
