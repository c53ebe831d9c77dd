"""Forecasts from the capture history: time to restock and recommended polling intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from shelfwatch.operators.changes import with_previous
from shelfwatch.operators.history import sold_out_stretches
from shelfwatch.operators.shops import product_hosts


def estimate_restock_probability(captures: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each shop's probability of restocking within a given number of ``days`` (Kaplan and Meier, 1958).

    Averaging only completed stockouts would bias the result in favour of shops that never restock. Ongoing stockouts
    are right-censored instead: they stay in the risk set (``waiting``) for as long as they were observed. Stockouts
    whose start was not observed are excluded.
    """
    duration = micros_between(
        "captured_at", F.coalesce("next.captured_at", "last_seen_at")
    )
    stockout_counts = (
        sold_out_stretches(captures)
        .filter("previous_available")
        .groupBy("product_id", F.ceil(duration / MICROS_PER_DAY).alias("days"))
        .agg(F.count("*").alias("spells"), F.count("next").alias("restocked"))
    )
    # Window partitions stay small: the input has one row per shop and duration in days.
    shop_window = Window.partitionBy("host")
    return (
        stockout_counts.join(product_hosts(products), "product_id")
        .groupBy("host", "days")
        .agg(F.sum("spells").alias("spells"), F.sum("restocked").alias("restocked"))
        .withColumn(
            "waiting", F.sum("spells").over(shop_window.orderBy(F.desc("days")))
        )
        .withColumn(
            "restocked_share",
            1
            - F.product(F.expr("1 - restocked / waiting")).over(
                shop_window.orderBy("days")
            ),
        )
        .select("host", "days", "waiting", "restocked", "restocked_share")
    )


def polling_intervals(
    captures: DataFrame,
    polls_per_change: int = 4,
    min_interval: timedelta = timedelta(hours=1),
    max_interval: timedelta = timedelta(days=7),
) -> DataFrame:
    """Estimate the change rate and suggest a polling interval for each product with multiple capture times.

    A poll detects at most one change however many occurred, so the raw fraction of polls with a change underestimates
    the rate. This uses the bias-corrected estimator from Cho and Garcia-Molina (2003).
    """
    gap_seconds = micros_between("previous_at", "captured_at") / MICROS_PER_SECOND
    changes_per_second = F.expr(
        "ln((polls + 0.5D) / (polls - changes + 0.5D)) / mean_gap_seconds"
    )
    target_interval = F.try_divide(F.lit(1), polls_per_change * changes_per_second)
    clamped_interval = F.greatest(
        F.least(target_interval, F.lit(max_interval.total_seconds())),
        F.lit(min_interval.total_seconds()),
    )
    return (
        with_previous(captures)
        .filter(gap_seconds > 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("polls"),
            F.expr(
                "count_if(price_cents != previous_cents OR available != previous_available) AS changes"
            ),
            F.avg(gap_seconds).alias("mean_gap_seconds"),
        )
        .withColumn(
            "changes_per_day", changes_per_second * timedelta(days=1).total_seconds()
        )
        .withColumn("suggested_gap_seconds", clamped_interval)
    )
