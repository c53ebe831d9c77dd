"""Convert prices to euros at the exchange rate in effect on the capture date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import to_utc_date
from shelfwatch.functions.text import fold_ascii
from shelfwatch.operators.slices import broadcast_or_skew_join
from shelfwatch.sources.workspace import materialize

_EURO = "eur"


def convert_to_euros(captures: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each capture with its ``price_eur``, using the latest valid rate on or before its UTC date.

    A rate is valid if it is finite and positive, and a later rate for the same day supersedes an earlier one. Euro
    prices need no rate. Other captures with no matching rate are kept, with nulls.
    """
    dated = captures.withColumns(
        {"code": fold_ascii("currency"), "day": to_utc_date("captured_at")}
    )
    effective_rates = materialize(
        _get_effective_rates(dated.select("code", "day"), rates), "daily-rates"
    )
    units_per_eur = F.when(F.col("code") == _EURO, 1.0).otherwise(
        F.col("units_per_eur")
    )
    return broadcast_or_skew_join(
        dated, effective_rates, on=["code", "day"], spread_by="id", how="left"
    ).select(
        F.col("id").alias("capture_id"),
        *(
            "product_id",
            "captured_at",
            "price_cents",
            "currency",
            "available",
            "rate_day",
        ),
        units_per_eur.alias("units_per_eur"),
        (F.col("price_cents") / 100 / units_per_eur).alias("price_eur"),
    )


def _get_effective_rates(currency_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Run the as-of join per currency and day rather than per capture, so each window has at most one row per day."""
    valid_rates = rates.filter(
        (F.col("units_per_eur") > 0) & (F.col("units_per_eur") < float("inf"))
    ).select(
        fold_ascii("currency").alias("code"),
        F.col("rate_day").alias("day"),
        F.struct("rate_day", "rate_id", "units_per_eur").alias("rate"),
    )
    return (
        valid_rates.unionByName(currency_days.distinct(), allowMissingColumns=True)
        .filter(F.col("code") != _EURO)
        .groupBy("code", "day")
        .agg(F.max("rate").alias("rate"))
        .withColumn(
            "rate", F.max("rate").over(Window.partitionBy("code").orderBy("day"))
        )
        .select("code", "day", "rate.rate_day", "rate.units_per_eur")
    )
