"""Predict the probability that a product's price drops within a forecast horizon."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import MICROS_PER_DAY, micros_between
from shelfwatch.models.classifier import Forecast, fit_and_predict
from shelfwatch.operators.changes import with_previous
from shelfwatch.sources.workspace import materialize

# Per-product aggregates over the days before a forecast origin; ``age`` is days before the origin, starting at 1.
_HISTORY_AGGREGATES = {
    "captures": "sum(captures)",
    "drops": "sum(drops)",
    "drop_days": "count_if(drops > 0)",
    "recent_drops": "sum(if(age <= 28, drops, 0))",
    "days_known": "max(age)",
    "days_silent": "min(age)",
    "days_since_drop": "min(if(drops > 0, age, NULL))",
    "days_since_rise": "min(if(rises > 0, age, NULL))",
}
_FEATURES = {
    "drop_days_per_day": "ln((drop_days + 0.5D) / (days_known + 14))",
    "drops_per_capture": "ln((drops + 0.5D) / (captures + 5))",
    "recent_activity": "log1p(recent_drops)",
    "calm": "ln(coalesce(days_since_drop, days_known))",
    "still_reduced": "double((days_since_drop < coalesce(days_since_rise, days_known)) <=> true)",
    "missed_polls": "log1p(greatest(days_silent * captures / (days_known - days_silent + 1) - 2, 0))",
}


def predict_price_drop(
    captures: DataFrame,
    cutoff: datetime,
    horizon_days: int = 14,
    n_train_windows: int = 3,
) -> Forecast:
    """Predict the probability of a price drop within the horizon for every product known at ``cutoff``.

    Training uses rolling forecast origins 1 to ``n_train_windows`` horizons earlier, so all training labels
    predate the cutoff. Later captures only supply the ``dropped`` label used for evaluation.
    """
    day_offset = F.floor(micros_between(F.lit(cutoff), "captured_at") / MICROS_PER_DAY)
    daily_stats = (
        with_previous(
            captures.filter(
                F.col("captured_at") < cutoff + timedelta(days=horizon_days)
            )
        )
        .groupBy("product_id", day_offset.alias("day"))
        .agg(
            F.count("*").alias("captures"),
            F.expr("count_if(price_cents < previous_cents) AS drops"),
            F.expr("count_if(price_cents > previous_cents) AS rises"),
        )
    )
    examples = (
        daily_stats.withColumn(
            "horizons_back", F.explode(F.sequence(F.lit(0), F.lit(n_train_windows)))
        )
        .withColumn("age", -F.col("day") - F.col("horizons_back") * horizon_days)
        .groupBy("product_id", "horizons_back")
        .agg(
            F.bool_or(
                (F.col("drops") > 0) & F.col("age").between(1 - horizon_days, 0)
            ).alias("dropped"),
            *(
                F.expr(f"{agg_expr} FILTER (WHERE age > 0)").alias(name)
                for name, agg_expr in _HISTORY_AGGREGATES.items()
            ),
        )
        .filter("captures > 0")
        .withColumns(
            {name: F.expr(feature_expr) for name, feature_expr in _FEATURES.items()}
        )
        .drop(*_HISTORY_AGGREGATES)
    )
    examples = materialize(examples, "price-drop-examples")
    test_df = examples.filter("horizons_back = 0").drop("horizons_back")
    return fit_and_predict(
        examples.filter("horizons_back > 0"), test_df, list(_FEATURES), "dropped"
    )
