"""Small test cases with hand-computed results, mostly covering boundary conditions."""

from datetime import date

import pytest

from shelfwatch.queries import alerts, history, reports, storing
from tests.awkward_tables import write_tables
from tests.support import SHOP_URL, timestamp_at, collect_sorted_tuples

# The summary period starts 83 days into the year.
SUMMARY_DAY = 83


def product(product_id: int, name: str = "Tee", origin: str = SHOP_URL) -> tuple:
    return (
        product_id,
        f"{origin}/products/{product_id}",
        str(product_id),
        name,
        "EUR",
        100,
        True,
        timestamp_at(),
    )


def capture(
    capture_id: int,
    product_id: int,
    captured_at,
    cents: int,
    available: bool = True,
    currency: str = "EUR",
) -> tuple:
    return capture_id, product_id, captured_at, cents, available, currency, SHOP_URL


def snapshot(
    snapshot_id: int, run_id: int, product_id: int, name: str, cents: int = 100
) -> tuple:
    return (
        snapshot_id,
        run_id,
        f"{SHOP_URL}/products/{product_id}",
        "h",
        name,
        cents,
        "EUR",
        True,
        SHOP_URL,
        timestamp_at(),
    )


@pytest.fixture(scope="module")
def changes(tmp_path_factory):
    """Write tables where capture 5 arrives late, captures 2 and 3 share a timestamp, and product 2 is not in the catalog."""
    captures = [
        capture(1, 1, timestamp_at(days=0), 123450),
        capture(5, 1, timestamp_at(days=1), 123449, currency="USD"),
        capture(2, 1, timestamp_at(days=3), -5, False),
        capture(3, 1, timestamp_at(days=3), -5, False),
        capture(4, 1, timestamp_at(days=4), 0),
        capture(6, 2, timestamp_at(days=0), 100, False),
        capture(7, 2, timestamp_at(days=1), 101, False),
    ]
    snapshots = [
        snapshot(1, 1, 1, "a"),
        snapshot(1, 1, 1, "a"),
        snapshot(2, 1, 2, "b"),
        snapshot(3, 1, 3, "c"),
    ]
    tables = {
        "products": [product(1, "Gorra negro"), product(3)],
        "captures": captures,
        "snapshots": snapshots,
    }
    return write_tables(tmp_path_factory.mktemp("changes"), tables)


def test_alert_feed(spark, changes):
    feed_df = alerts.alert_feed(spark, changes)
    assert collect_sorted_tuples(
        feed_df, "product_id", "alert_no", "capture_id", "old_value", "message"
    ) == [
        (1, 1, 5, "123450", "Bajada de precio para Gorra negro: €1234.50 -> €1234.49"),
        (1, 2, 2, "123449", "Bajada de precio para Gorra negro: €1234.49 -> €-0.05"),
        (1, 3, 2, "True", "Cambio de stock para Gorra negro: disponible -> agotado"),
        (1, 4, 4, "-5", "Subida de precio para Gorra negro: €-0.05 -> €0.00"),
        (1, 5, 4, "False", "Cambio de stock para Gorra negro: agotado -> disponible"),
        (2, 1, 7, "100", None),
    ]


def test_detects_price_and_availability_changes(spark, changes):
    assert collect_sorted_tuples(alerts.detect_price_drops(spark, changes)) == [
        (2, 1, timestamp_at(days=3), timestamp_at(days=1), 123449, -5),
        (5, 1, timestamp_at(days=1), timestamp_at(days=0), 123450, 123449),
    ]
    assert collect_sorted_tuples(
        alerts.detect_price_increases(spark, changes), "capture_id", "old_cents"
    ) == [(4, -5), (7, 100)]
    assert collect_sorted_tuples(
        alerts.detect_availability_changes(spark, changes)
    ) == [
        (2, 1, timestamp_at(days=3), timestamp_at(days=1), False),
        (4, 1, timestamp_at(days=4), timestamp_at(days=3), True),
    ]


def test_alert_digest_and_late_capture_repairs(spark, changes):
    digest = collect_sorted_tuples(
        alerts.alert_digest(spark, changes),
        "week_start",
        "alert_type",
        "alert_count",
        "product_count",
    )
    expected_counts = [
        ("all", 6, 2),
        ("availability_change", 2, 1),
        ("price_drop", 2, 1),
        ("price_increase", 2, 2),
    ]
    assert digest == [(date(2024, 12, 30), *row) for row in expected_counts]
    assert collect_sorted_tuples(
        alerts.repair_alerts_after_late_captures(spark, changes),
        "capture_id",
        "repair",
        "old_value",
    ) == [
        (2, "add", "123449"),
        (2, "retract", "123450"),
        (5, "add", "123450"),
    ]


def test_history_series_and_previous_capture(spark, changes):
    assert collect_sorted_tuples(
        history.product_history(spark, changes), "pos", "capture_id"
    ) == list(enumerate([1, 5, 2, 3, 4], 1))
    assert collect_sorted_tuples(
        reports.product_report_series(spark, changes),
        "capture_id",
        "price_eur",
        "stock",
        "valid_to",
    ) == [
        (1, 1234.5, 1, timestamp_at(days=1)),
        (2, -0.05, 0, timestamp_at(days=3)),
        (3, -0.05, 0, timestamp_at(days=4)),
        (4, 0.0, 1, None),
        (5, 1234.49, 1, timestamp_at(days=3)),
    ]
    with_previous_df = storing.attach_previous_capture(spark, changes)
    assert collect_sorted_tuples(
        with_previous_df, "snapshot_id", "product_id", "previous_capture_id"
    ) == [
        (1, 1, 4),
        (2, None, None),
        (3, 3, None),
    ]


def test_price_periods_stockout_episodes_and_daily_bars(spark, changes):
    periods_df = history.price_periods(spark, changes).filter("product_id = 1")
    assert collect_sorted_tuples(
        periods_df, "first_capture_id", "capture_count", "valid_to"
    ) == [
        (1, 1, timestamp_at(days=1)),
        (2, 2, timestamp_at(days=4)),
        (4, 1, None),
        (5, 1, timestamp_at(days=3)),
    ]
    assert collect_sorted_tuples(history.stockout_episodes(spark, changes)) == [
        (2, 1, timestamp_at(days=3), 2, 123449, timestamp_at(days=4), 0),
        (6, 2, timestamp_at(days=0), 2, None, None, None),
    ]
    bars_df = history.daily_price_bars(spark, changes).filter("product_id = 1")
    expected_closes = [(123450, 1), (123449, 1), (123449, 0), (-5, 2), (0, 1)]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            bars_df, "capture_day", "close_cents", "capture_count"
        )
    ] == expected_closes


def test_time_weighted_averages_and_table_audit(spark, changes):
    assert collect_sorted_tuples(
        history.time_weighted_price_and_stock(spark, changes)
    ) == [
        (1, 4 * 86400, 0.75, pytest.approx((123450 + 2 * 123449 - 5) / 4)),
        (2, 86400, 0, 100),
    ]
    assert collect_sorted_tuples(history.audit_tracker_tables(spark, changes)) == [
        (1, "late_captures", 1),
        (1, "non_positive_price", 3),
        (1, "same_instant", 1),
        (1, "stale_state", 1),
        (2, "orphan_captures", 2),
        (3, "no_captures", 1),
    ]


def test_summaries_group_by_exact_name(spark, tmp_path):
    captures = [
        capture(1, 4, timestamp_at(days=SUMMARY_DAY, microseconds=-1), 9000),
        capture(2, 3, timestamp_at(days=SUMMARY_DAY), 500),
        capture(3, 1, timestamp_at(days=SUMMARY_DAY), 9000),
        capture(4, 2, timestamp_at(days=SUMMARY_DAY), 500, False),
        capture(5, 5, timestamp_at(days=400), -100),
        capture(6, 99, timestamp_at(days=400), 9000),
    ]
    products = [
        product(product_id, name)
        for product_id, name in enumerate(["Tee", "Tee", "tee", "Old", ""], 1)
    ]
    input_dir = write_tables(tmp_path, {"products": products, "captures": captures})
    named_captures = collect_sorted_tuples(
        reports.named_captures_since(spark, input_dir), "capture_id", "name"
    )
    assert named_captures == [(2, "tee"), (3, "Tee"), (4, "Tee"), (5, "")]
    latest_rows = collect_sorted_tuples(
        reports.latest_per_name(spark, input_dir),
        "name",
        "product_id",
        "price_cents",
        "first_capture_id",
    )
    assert latest_rows == [("", 5, -100, 5), ("Tee", 2, 500, 3), ("tee", 3, 500, 2)]
    assert collect_sorted_tuples(reports.run_summary(spark, input_dir)) == [
        (3, 2, 1, 3.0)
    ]
    assert collect_sorted_tuples(reports.stock_distribution(spark, input_dir)) == [
        ("Agotado", 1, pytest.approx(100 / 3)),
        ("Disponible", 2, pytest.approx(200 / 3)),
    ]
    assert collect_sorted_tuples(reports.top_priced_products(spark, input_dir)) == [
        (1, "tee", 5.0),
        (2, "Tee", 5.0),
        (3, "", -1.0),
    ]


def test_run_capture_counts_and_catalog_diff(spark, tmp_path):
    first_run_snapshots = [
        snapshot(1, 1, 1, "Straße"),
        snapshot(2, 1, 1, "other"),
        snapshot(3, 1, 2, " STRASSE "),
    ]
    later_snapshots = [
        snapshot(4, 2, 1, "Straße", 90),
        snapshot(5, 2, 3, "new"),
        snapshot(6, 9, 1, "unlisted run"),
    ]
    runs = [
        (1, "a", timestamp_at()),
        (2, "a", timestamp_at()),
        (3, "b", timestamp_at()),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "snapshot_runs": runs,
            "snapshots": [
                *first_run_snapshots,
                first_run_snapshots[0],
                *later_snapshots,
            ],
        },
    )
    counts = collect_sorted_tuples(storing.count_run_captures(spark, input_dir))
    assert counts == [(1, "a", 3, 1, 1, 1), (2, "a", 2, 0, 0, 2), (3, "b", 0, 0, 0, 0)]
    diff_rows = collect_sorted_tuples(
        storing.run_catalog_diff(spark, input_dir),
        "change_type",
        "old_cents",
        "new_cents",
    )
    assert diff_rows == [
        ("added", None, 100),
        ("changed", 100, 90),
        ("removed", 100, None),
    ]


def test_30_day_low_lookback_is_exactly_720_hours(spark, tmp_path):
    captures = [
        capture(10 * product_id + index, product_id, captured_at, cents)
        for product_id, last_captured_at in (
            (1, timestamp_at(hours=720)),
            (2, timestamp_at(hours=720, microseconds=1)),
        )
        for index, (captured_at, cents) in enumerate(
            [(timestamp_at(), 50), (timestamp_at(hours=1), 100), (last_captured_at, 50)]
        )
    ]
    discounts_df = alerts.discount_against_30_day_low(
        spark, write_tables(tmp_path, {"captures": captures})
    )
    assert collect_sorted_tuples(
        discounts_df, "product_id", "low_cents", "real_discount"
    ) == [(1, 50, False), (2, 100, True)]


def test_outlier_threshold_is_factor_of_ten_from_lower_median(spark, tmp_path):
    captures = [
        capture(capture_id, 1, timestamp_at(), cents)
        for capture_id, cents in enumerate([0, 10, 11, 100, 200, 999, 1000])
    ]
    outliers_df = history.price_outliers(
        spark, write_tables(tmp_path, {"captures": captures})
    )
    assert collect_sorted_tuples(
        outliers_df, "price_cents", "median_cents", "reason"
    ) == [
        (0, 100, "non_positive"),
        (10, 100, "too_low"),
        (1000, 100, "too_high"),
    ]


def test_sale_day_requires_three_products_and_one_third_of_shop_discounted(
    spark, tmp_path
):
    products, captures = [], []
    for host, product_count, discounted_count in (
        ("A.example", 9, 3),
        ("b.example", 10, 3),
        ("c.example", 2, 2),
    ):
        for index in range(product_count):
            product_id = len(products)
            products.append(product(product_id, origin=f"https://{host}"))
            captures += [
                capture(
                    2 * product_id + day,
                    product_id,
                    timestamp_at(days=day),
                    9 - day * (index < discounted_count),
                )
                for day in (0, 1)
            ]
    input_dir = write_tables(tmp_path, {"products": products, "captures": captures})
    assert collect_sorted_tuples(history.shop_sale_days(spark, input_dir)) == [
        ("a.example", date(2025, 1, 2), 9, 3, 1 / 3)
    ]
    tied_drops_df = alerts.biggest_drops_per_shop(spark, input_dir).filter(
        "host = 'a.example'"
    )
    assert collect_sorted_tuples(tied_drops_df, "pos", "product_id") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_price_trends_price_index_and_catalog_as_of(spark, tmp_path):
    observations = [
        (timestamp_at(days=17), 100),
        (timestamp_at(days=24), 170),
        (timestamp_at(days=31), 999),
        (timestamp_at(days=31, microseconds=1), 240),
    ]
    captures = [
        capture(capture_id, 1, *observation)
        for capture_id, observation in enumerate(observations)
    ]
    input_dir = write_tables(tmp_path, {"products": [product(1)], "captures": captures})
    assert collect_sorted_tuples(history.price_trends(spark, input_dir)) == [
        (1, "EUR", 3, pytest.approx(10), pytest.approx(240))
    ]
    price_index_rows = collect_sorted_tuples(
        history.shop_price_index(spark, input_dir), "price_index"
    )
    assert [value for (value,) in price_index_rows] == pytest.approx([100, 170, 240])
    assert collect_sorted_tuples(
        history.catalog_as_of(spark, input_dir), "as_of", "price_cents"
    ) == [
        (timestamp_at(days=31), 999),
        (timestamp_at(days=59), 240),
        (timestamp_at(days=90), 240),
    ]


def test_product_is_overdue_after_more_than_three_typical_intervals(spark, tmp_path):
    observations = [(1, 1), (1, 2), (2, 0), (2, 1), (3, 5)]
    captures = [
        capture(capture_id, product_id, timestamp_at(hours=hour), 1)
        for capture_id, (product_id, hour) in enumerate(observations)
    ]
    overdue_df = history.overdue_products(
        spark, write_tables(tmp_path, {"captures": captures})
    )
    assert collect_sorted_tuples(overdue_df) == [
        (2, timestamp_at(hours=1), 3600, 4 * 3600)
    ]


def test_euro_conversion_uses_latest_valid_rate_as_of_capture_date(spark, tmp_path):
    rates = [
        (1, "USD", 2, 4.0),
        (2, "usd", 2, 2.0),
        (3, "USD", 2, None),
        (4, "USD", 3, 0.0),
        (0, "USD", 20, 5.0),
    ]
    rates += [
        (5, "EUR", 1, 9.0),
        (6, "USD", 4, float("nan")),
        (7, "USD", 5, float("inf")),
    ]
    observations = [
        (0, "USD"),
        (1, "Usd"),
        (18.99, "USD"),
        (19, "USD"),
        (19, "USD "),
        (19, "eur"),
    ]
    tables = {
        "exchange_rates": [
            (rate_id, currency, date(2025, 1, day), rate)
            for rate_id, currency, day, rate in rates
        ],
        "captures": [
            capture(capture_id, 1, timestamp_at(days=day), -1000, True, currency)
            for capture_id, (day, currency) in enumerate(observations)
        ],
    }
    converted_df = history.price_history_in_euros(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(
        converted_df, "capture_id", "rate_day", "units_per_eur", "price_eur"
    ) == [
        (0, None, None, None),
        (1, date(2025, 1, 2), 2, -5),
        (2, date(2025, 1, 2), 2, -5),
        (3, date(2025, 1, 20), 5, -2),
        (4, None, None, None),
        (5, None, 1, -10),
    ]
