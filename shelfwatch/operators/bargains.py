"""Detect discounts, the largest price drops and record-low prices."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import periods_since_epoch, shift_timestamp
from shelfwatch.functions.urls import extract_host
from shelfwatch.operators.changes import TIME_ORDER, with_previous
from shelfwatch.operators.picks import last_per_key, top_n_per_key
from shelfwatch.operators.slices import Slices, min_after, min_before

_PRICE_KEYS = ("product_id", "currency")
_MIN_ID_SENTINEL = -(2**63)


def discounts_against_recent_low(
    captures: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return each price drop with the minimum price over the preceding ``lookback``.

    ``real_discount`` is true when the new price is below that minimum.

    A sliding window would take quadratic time on a frequently polled product. Instead, time is bucketed into
    blocks of length ``lookback``, so each window spans a suffix of one block and a prefix of the next, and two
    running minima cover both (van Herk, 1992). Only the last capture before each price change is needed.
    """
    priced = captures.filter("price_cents > 0")
    slices = Slices.of(priced, _PRICE_KEYS, TIME_ORDER)
    changes = with_previous(priced, slices).filter("price_cents != previous_cents")

    # Each change emits a marker row at the old price's last capture. A drop emits another at its lookback start.
    previous_capture = F.expr(
        "struct(previous_at AS captured_at, previous_id AS id, previous_cents AS cents)"
    )
    lookback_start = F.struct(
        shift_timestamp("captured_at", -lookback).alias("captured_at"),
        F.lit(_MIN_ID_SENTINEL).alias("id"),
        F.lit(None).cast("bigint").alias("cents"),
    )
    is_drop = F.expr("price_cents < previous_cents")
    price_drop = F.expr(
        "struct(id AS capture_id, captured_at, previous_cents AS old_cents, price_cents AS new_cents)"
    )
    markers = changes.select(
        *_PRICE_KEYS,
        F.when(is_drop, price_drop).alias("drop"),
        F.inline(
            F.when(is_drop, F.array(previous_capture, lookback_start)).otherwise(
                F.array(previous_capture)
            )
        ),
    ).withColumn("block", periods_since_epoch("captured_at", lookback))

    # The structs sort by block first, so the minimum comes from the nearest block in either direction.
    scanned = slices.scan(
        markers,
        head=min_before(
            F.expr("if(cents IS NULL, NULL, struct(-block AS distance, cents))")
        ),
        tail=min_after(
            F.expr("if(cents IS NULL, NULL, struct(block AS distance, cents))")
        ),
    )
    partial_min = F.when(
        F.isnull("cents"), F.expr("if(tail.distance = block, tail.cents, NULL)")
    ).when(
        -F.col("head.distance") == periods_since_epoch("drop.captured_at", lookback),
        F.col("head.cents"),
    )
    return (
        scanned.filter("drop IS NOT NULL")
        .select(*_PRICE_KEYS, "drop.*", partial_min.alias("low_of_part"))
        .groupBy(
            "capture_id",
            "product_id",
            "captured_at",
            "currency",
            "old_cents",
            "new_cents",
        )
        .agg(F.min(F.least("low_of_part", "old_cents")).alias("low_cents"))
        .withColumn("real_discount", F.expr("new_cents < low_cents"))
    )


def biggest_drops_per_shop(
    captures: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per shop and currency, ranked by their largest single price drop while in stock."""
    price_drops = (
        with_previous(captures)
        .filter(
            "available AND price_cents > 0 AND price_cents < previous_cents AND currency = previous_currency"
        )
        .selectExpr(
            *_PRICE_KEYS,
            "captured_at",
            "id AS capture_id",
            "previous_cents AS old_cents",
            "price_cents AS new_cents",
            "previous_cents - price_cents AS drop_cents",
        )
    )
    sort_columns = ("drop_cents", "captured_at", "capture_id")
    enriched = last_per_key(price_drops, _PRICE_KEYS, sort_columns).join(
        products.select(
            F.col("id").alias("product_id"), "name", extract_host("url").alias("host")
        ),
        "product_id",
    )
    return top_n_per_key(
        enriched, ["host", "currency"], [F.desc(name) for name in sort_columns], top_n
    ).select(
        "host",
        "currency",
        "pos",
        "product_id",
        "name",
        "capture_id",
        "old_cents",
        "new_cents",
        "drop_cents",
    )


def _filter_purchasable(captures: DataFrame) -> DataFrame:
    return captures.filter("available AND price_cents > 0")


def lowest_prices(captures: DataFrame, stored_lows: DataFrame) -> DataFrame:
    """Return ``low_cents`` per product and currency: the minimum over purchasable ``captures`` and ``stored_lows``."""
    prices = _filter_purchasable(captures).selectExpr(
        *_PRICE_KEYS, "price_cents AS low_cents"
    )
    return (
        prices.unionByName(stored_lows)
        .groupBy(*_PRICE_KEYS)
        .agg(F.min("low_cents").alias("low_cents"))
    )


def record_lows(captures: DataFrame, stored_lows: DataFrame) -> DataFrame:
    """Return purchasable captures priced below ``stored_lows`` and all previously ingested purchasable captures."""
    purchasable = _filter_purchasable(captures)
    slices = Slices.of(purchasable, _PRICE_KEYS, ["id"])
    scanned = slices.scan(
        slices.label(purchasable), earlier_cents=min_before("price_cents")
    )
    return (
        slices.join(scanned, stored_lows, "left")
        .withColumn("old_low_cents", F.least("earlier_cents", "low_cents"))
        .filter("price_cents < old_low_cents")
        .selectExpr(
            "id AS capture_id",
            "product_id",
            "captured_at",
            "currency",
            "old_low_cents",
            "price_cents",
        )
    )
