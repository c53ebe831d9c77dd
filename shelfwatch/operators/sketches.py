"""Approximate aggregates over the full history, using mergeable sketches that shuffle only kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_utc_date
from shelfwatch.functions.urls import extract_host

_PERCENTILES = (10, 50, 90, 99)
_DAYS_PER_WEEK = 7


def estimate_price_quantiles(
    captures: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of positive prices per shop and currency. Each estimate is an observed price."""
    estimates = F.percentile_approx(
        "price_cents",
        [percentile / 100 for percentile in _PERCENTILES],
        int(1 / rank_error),
    )
    return (
        captures.filter("price_cents > 0")
        .groupBy(extract_host("source_url").alias("host"), "currency")
        .agg(F.count("*").alias("capture_count"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percentile}_cents": F.col("estimates")[index]
                for index, percentile in enumerate(_PERCENTILES)
            }
        )
        .drop("estimates")
    )


def estimate_distinct_products(
    captures: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate the number of distinct products captured per day and trailing week, and sold out per day.

    Weekly counts come from the union of daily HyperLogLog sketches, so the captures are read once.
    The default precision has a standard error of about 0.6%.
    """
    daily_sketches = captures.groupBy(to_utc_date("captured_at").alias("day")).agg(
        F.count("*").alias("captures"),
        F.hll_sketch_agg("product_id", precision_bits).alias("seen"),
        F.hll_sketch_agg(
            F.expr("if(available, NULL, product_id)"), precision_bits
        ).alias("sold_out"),
    )
    is_capture_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("capture_day"))
        .agg(
            F.max(F.when(is_capture_day, F.col("captures"))).alias("capture_count"),
            F.max(F.when(is_capture_day, F.hll_sketch_estimate("seen"))).alias(
                "day_products"
            ),
            F.max(F.when(is_capture_day, F.hll_sketch_estimate("sold_out"))).alias(
                "sold_out_products"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("week_products"),
        )
        .filter("capture_count IS NOT NULL")
    )
