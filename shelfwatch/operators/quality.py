"""Data quality checks on the capture history: price outliers, freshness and cross-table consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import MICROS_PER_SECOND, micros_between
from shelfwatch.operators.changes import slice_by_product_and_time, with_previous
from shelfwatch.operators.slices import (
    Slices,
    skew_join,
    min_after,
    overall_sum,
    running_sum,
)
from shelfwatch.sources.workspace import materialize


def lower_medians(value_counts: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute each key's exact lower ``median`` from a materialized table with a ``count`` per key and value."""
    cumulative_counts = Slices.of(value_counts, [key_col], [value_col]).scan(
        value_counts, reached=running_sum("count"), total=overall_sum("count")
    )
    return (
        cumulative_counts.filter("2 * reached >= total")
        .groupBy(key_col)
        .agg(F.min(value_col).alias("median"))
    )


def detect_price_outliers(captures: DataFrame, factor: int = 10) -> DataFrame:
    """Return captures whose price is non-positive, or at least ``factor`` times above or below the product's median."""
    price_counts = materialize(
        captures.filter("price_cents > 0").groupBy("product_id", "price_cents").count(),
        "prices",
    )
    medians = lower_medians(price_counts, "product_id", "price_cents")
    # Integer division gives the same bounds as multiplication and cannot overflow.
    reason = F.expr(f"""
        CASE WHEN price_cents <= 0 THEN 'non_positive'
             WHEN price_cents <= median DIV {factor:d} THEN 'too_low'
             WHEN price_cents DIV {factor:d} >= median THEN 'too_high' END
    """)
    return (
        skew_join(captures, medians, on=["product_id"], spread_by="id", how="left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "id AS capture_id",
            "product_id",
            "captured_at",
            "price_cents",
            "median AS median_cents",
            "reason",
        )
    )


def find_overdue_products(captures: DataFrame, gap_multiplier: int = 3) -> DataFrame:
    """Return products with no capture for more than ``gap_multiplier`` times their median polling interval.

    Staleness is measured against the latest capture of any product, so results on historical data are reproducible.
    """
    gaps = materialize(
        with_previous(captures)
        .groupBy(
            "product_id", micros_between("previous_at", "captured_at").alias("gap")
        )
        .agg(F.count("*").alias("count"), F.max("captured_at").alias("captured_at")),
        "gaps",
    )
    as_of = gaps.agg(F.max("captured_at")).scalar()
    return (
        gaps.groupBy("product_id")
        .agg(F.max("captured_at").alias("last_captured_at"))
        .join(lower_medians(gaps.filter("gap > 0"), "product_id", "gap"), "product_id")
        .withColumn("silence", micros_between("last_captured_at", as_of))
        .filter(F.col("silence") > gap_multiplier * F.col("median"))
        .select(
            "product_id",
            "last_captured_at",
            (F.col("median") / MICROS_PER_SECOND).alias("usual_gap_seconds"),
            (F.col("silence") / MICROS_PER_SECOND).alias("silent_seconds"),
        )
    )


def audit_tables(products: DataFrame, captures: DataFrame) -> DataFrame:
    """Count orphaned, missing, stale, duplicate, out-of-order and non-positive-price rows per product.

    The result is empty if all checks pass.
    """
    with_lookahead = slice_by_product_and_time(captures).scan(
        captures, least_later_id=min_after("id"), next_at=min_after("captured_at")
    )
    capture_stats = with_lookahead.groupBy("product_id").agg(
        F.count("*").alias("stored"),
        F.expr("count_if(next_at = captured_at) AS same_instant"),
        F.expr("count_if(least_later_id < id) AS late_captures"),
        F.expr("count_if(price_cents <= 0) AS non_positive_price"),
        F.expr(
            "max(if(next_at IS NULL, struct(price_cents, available, currency), NULL)) AS latest"
        ),
    )
    return (
        capture_stats.join(
            products.withColumn("product_id", F.col("id")), "product_id", "full"
        )
        .selectExpr(
            "product_id",
            "if(id IS NULL, stored, 0) AS orphan_captures",
            "bigint(stored IS NULL) AS no_captures",
            """bigint(latest.price_cents != last_price_cents OR latest.available != last_available
                      OR latest.currency != currency) AS stale_state""",
            "same_instant",
            "late_captures",
            "non_positive_price",
        )
        .unpivot("product_id", None, "issue", "row_count")
        .filter("row_count > 0")
    )
