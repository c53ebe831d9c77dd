"""Forecasting and segmentation queries. Each forecast is evaluated on held-out data and logs its metrics.

The metrics indicate how reliable the predictions are, so they are logged at WARNING level to be visible by default.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import name_prices, price_drops, segments, stockouts
from shelfwatch.sources.tables import read_table

logger = logging.getLogger(__name__)

# Default cutoffs for the training periods.
STOCKOUT_CUTOFF = datetime(2025, 3, 4, tzinfo=UTC)
PRICE_DROP_CUTOFF = datetime(2025, 3, 18, tzinfo=UTC)


def predict_stockout(
    spark: SparkSession, data_dir: str, cutoff: datetime = STOCKOUT_CUTOFF
) -> DataFrame:
    """For each in-stock capture from ``cutoff`` on, predict the probability that the next capture is out of stock."""
    forecast = stockouts.predict_stockout(
        read_table(spark, data_dir, "captures"), cutoff
    )
    logger.warning("Stock-out forecast on held-out captures: %s", forecast.quality)
    return forecast.predictions


def predict_price_drop(
    spark: SparkSession, data_dir: str, cutoff: datetime = PRICE_DROP_CUTOFF
) -> DataFrame:
    """Predict each product's probability of a price drop in the two weeks starting at ``cutoff``."""
    forecast = price_drops.predict_price_drop(
        read_table(spark, data_dir, "captures"), cutoff
    )
    logger.warning("Price-drop forecast on the held-out weeks: %s", forecast.quality)
    return forecast.predictions


def price_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each euro price together with the price predicted from the product's name."""
    estimates = name_prices.estimate_prices(read_table(spark, data_dir, "products"))
    logger.warning(
        "Held-out log error: %s, against %s for the median price",
        estimates.error,
        estimates.baseline_error,
    )
    return estimates.predictions


def pricing_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments, ordered from least to most volatile."""
    return segments.cluster_by_behaviour(read_table(spark, data_dir, "captures"))
