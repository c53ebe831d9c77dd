"""Predict the probability that an in-stock product is out of stock at its next capture."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.models.classifier import Forecast, fit_and_predict
from shelfwatch.operators.changes import slice_by_product_and_time, with_previous
from shelfwatch.operators.slices import next_value, max_before, position, running_sum
from shelfwatch.sources.workspace import materialize

# Features use only a product's captures up to the example, to avoid leakage. The constants smooth short histories.
_FEATURES = {
    "sell_out_rate": "ln((sell_outs + 0.2D) / (in_stock + 4))",
    "sold_out_share": "ln((seen - in_stock + 0.5D) / (seen + 4))",
    "streak": "ln(seen - coalesce(last_sold_out, 0))",
    "just_restocked": "double(previous_available <=> false)",
    "just_reduced": "double((price_cents < previous_cents) <=> true)",
    "newness": "1 / sqrt(seen)",
}


def predict_stockout(captures: DataFrame, cutoff: datetime) -> Forecast:
    """Train on outcomes known before ``cutoff`` and score the captures at or after it."""
    slices = slice_by_product_and_time(captures)
    histories = with_previous(
        slices.label(captures),
        slices,
        seen=position(),
        in_stock=running_sum(F.col("available").cast("int")),
        next_at=next_value("captured_at"),
        sold_out_next=next_value(~F.col("available")),
    )
    histories = slices.scan(
        histories,
        sell_outs=running_sum(
            F.expr("int(previous_available <=> true AND NOT available)")
        ),
        last_sold_out=max_before(F.expr("if(available, NULL, seen)")),
    )
    examples = histories.filter("available AND next_at IS NOT NULL").select(
        F.col("id").alias("capture_id"),
        "product_id",
        "sold_out_next",
        (F.col("next_at") < cutoff).alias("is_training"),
        (F.col("captured_at") >= cutoff).alias("is_held_out"),
        *(F.expr(formula).alias(name) for name, formula in _FEATURES.items()),
    )
    examples = materialize(examples, "stockout-examples")
    held_out = examples.filter("is_held_out").drop("is_training", "is_held_out")
    return fit_and_predict(
        examples.filter("is_training"), held_out, list(_FEATURES), "sold_out_next"
    )
