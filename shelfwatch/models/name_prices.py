"""Estimate prices from product names alone, as a sanity check for products with no price history."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import name_key, words
from shelfwatch.models.ridge import predict_held_out
from shelfwatch.sources.workspace import materialize

_RIDGE_PENALTY = 0.3
_MAX_ITERATIONS = 40
# The fallback estimate when there is no training data, and the upper bound on log price.
_FALLBACK_PRICE_CENTS = 2000
_MAX_LOG_CENTS = 44


class PriceEstimates(NamedTuple):
    """Out-of-fold estimates, with the mean absolute log error of the model and of a median-price baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def estimate_prices(
    products: DataFrame, currency: str = "EUR", n_folds: int = 3
) -> PriceEstimates:
    """Estimate prices in one currency using ridge regression of log price on all words in the product name.

    Products are assigned to folds by name, and each fold is scored by a model trained on the other folds. This
    prevents target leakage from the product itself or from products with the same name.
    """
    examples = products.filter(
        (F.col("currency") == currency) & (F.col("last_price_cents") > 0)
    ).select(
        F.monotonically_increasing_id().alias("example"),
        F.col("id").alias("product_id"),
        F.col("last_price_cents").alias("price_cents"),
        F.ln("last_price_cents").alias("label"),
        words("name").alias("words"),
        F.pmod(F.xxhash64(name_key("name")), n_folds).alias("fold"),
    )
    examples = materialize(examples, "priced-names")
    predictions = _predict_out_of_fold(examples, n_folds)

    median = examples.agg(F.percentile_approx("price_cents", 0.5)).scalar()
    errors = predictions.select(
        F.abs(F.ln(F.col("estimated_cents") / F.col("price_cents"))),
        F.abs(F.ln(median / F.col("price_cents"))),
    )
    return PriceEstimates(
        predictions,
        *errors.toDF("model", "median").agg(F.avg("model"), F.avg("median")).first(),
    )


def _predict_out_of_fold(examples: DataFrame, n_folds: int) -> DataFrame:
    """Return out-of-fold price estimates, fitting a model only for folds whose training prices vary.

    Other folds use their constant training price, or the fallback price if they have no training data.
    """
    train_prices = (
        F.when(F.col("fold") != fold, F.col("price_cents")) for fold in range(n_folds)
    )
    train_stats = examples.agg(
        *(
            F.struct(F.min(price), F.max(price), F.avg(F.ln(price)))
            for price in train_prices
        )
    ).first()
    estimate = F.lit(
        [float(min_price or _FALLBACK_PRICE_CENTS) for min_price, _, _ in train_stats]
    )[F.col("fold")]
    if means := {
        fold: mean
        for fold, (min_price, max_price, mean) in enumerate(train_stats)
        if min_price != max_price
    }:
        examples = examples.join(
            predict_held_out(examples, means, _RIDGE_PENALTY, _MAX_ITERATIONS).hint(
                "merge"
            ),
            "example",
        )
        model_estimate = F.exp(
            F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_CENTS))
        )
        estimate = F.when(F.isnull("prediction"), estimate).otherwise(model_estimate)
    return examples.select(
        "product_id", "price_cents", estimate.alias("estimated_cents")
    )
