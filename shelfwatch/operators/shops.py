"""Shop-level aggregations: sale days, price indices, alert volumes and cross-shop price comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_utc_date, week_start
from shelfwatch.functions.text import name_key
from shelfwatch.functions.urls import bare_host, extract_host
from shelfwatch.operators.changes import (
    generate_alerts,
    slice_by_product_and_time,
    with_previous,
)
from shelfwatch.operators.history import closing_prices


def product_hosts(products: DataFrame) -> DataFrame:
    """Return the ``host`` for each ``product_id``."""
    return products.select(
        F.col("id").alias("product_id"), extract_host("url").alias("host")
    )


def detect_sale_days(
    captures: DataFrame,
    products: DataFrame,
    min_reduced: int = 3,
    share_denominator: int = 3,
) -> DataFrame:
    """Return the days on which a shop reduced the price of at least ``min_reduced`` products.

    These must also make up at least ``1 / share_denominator`` of the shop's products captured that day.
    """
    product_days = (
        with_previous(captures)
        .groupBy("product_id", to_utc_date("captured_at").alias("sale_day"))
        .agg(F.expr("bool_or(price_cents < previous_cents) AS reduced"))
    )
    reduced_count = F.col("reduced_count")
    product_count = F.col("product_count")
    return (
        product_days.join(product_hosts(products), "product_id")
        .groupBy("host", "sale_day")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if("reduced").alias("reduced_count"),
        )
        .filter(
            (reduced_count >= min_reduced)
            & (reduced_count * share_denominator >= product_count)
        )
        .withColumn("reduced_share", reduced_count / product_count)
    )


def price_index(captures: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a weekly chained Jevons index per shop and currency, starting at 100.

    Each week-over-week ratio uses only products priced in both weeks, so assortment changes do not affect the index.
    Both windows operate on weekly aggregates.
    """
    product_window = Window.partitionBy("product_id").orderBy("currency", "week_start")
    previous_close = F.lag(F.struct("currency", "week_start", "cents")).over(
        product_window
    )
    is_comparable = F.expr(
        "before.currency = currency AND datediff(week_start, before.week_start) = 7"
    )
    weekly_log_ratios = (
        closing_prices(captures, week_start("captured_at").alias("week_start"))
        .withColumn("before", previous_close)
        .withColumn(
            "log_ratio", F.when(is_comparable, F.expr("ln(cents / before.cents)"))
        )
        .join(product_hosts(products), "product_id")
        .groupBy("host", "currency", "week_start")
        .agg(
            F.count("log_ratio").alias("matched_count"),
            F.expr("coalesce(avg(log_ratio), 0) AS log_ratio"),
        )
    )
    shop_window = Window.partitionBy("host", "currency").orderBy("week_start")
    return weekly_log_ratios.withColumns(
        {
            "week_ratio": F.exp("log_ratio"),
            "price_index": 100 * F.exp(F.sum("log_ratio").over(shop_window)),
        }
    ).drop("log_ratio")


def build_alert_digest(captures: DataFrame) -> DataFrame:
    """Count alerts and affected products per shop, week and alert type, with totals under the type ``all``."""
    # Extract the host first to avoid shuffling full URLs.
    captures_with_previous = with_previous(
        captures.withColumn("host", extract_host("source_url")),
        slice_by_product_and_time(captures),
    )
    return (
        generate_alerts(captures_with_previous, "previous_cents", "previous_available")
        .withColumn("alert_type", F.explode(F.array("alert_type", F.lit("all"))))
        .groupBy("host", week_start("captured_at").alias("week_start"), "alert_type")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def compare_prices(products: DataFrame) -> DataFrame:
    """Return the price range and cheapest offer per normalized name and currency in stock at two or more shops."""
    offers = products.filter("last_available AND last_price_cents > 0").select(
        name_key("name").alias("name_key"),
        "currency",
        "last_price_cents",
        "id",
        bare_host("url").alias("host"),
    )
    return (
        offers.groupBy("name_key", "currency")
        .agg(
            F.count_distinct("host").alias("shop_count"),
            F.count("*").alias("product_count"),
            F.max("last_price_cents").alias("max_cents"),
            F.min(F.struct("last_price_cents", "id", "host")).alias("cheapest"),
        )
        .filter("shop_count >= 2 AND name_key != ''")
        .selectExpr(
            "name_key",
            "currency",
            "shop_count",
            "product_count",
            "cheapest.last_price_cents AS min_cents",
            "max_cents",
            "cheapest.id AS cheapest_product_id",
            "cheapest.host AS cheapest_host",
        )
    )
