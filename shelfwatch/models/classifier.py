"""Training and judging the yes-or-no forecasts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCORE_BINS = 10_000


class ClassificationMetrics(NamedTuple):
    """How a forecast did on held-out examples. A figure is None where the examples cannot define it."""

    examples: int
    area_under_roc: float | None
    squared_error: float | None
    baseline_squared_error: float | None
    """The mean squared error of always predicting the rate seen in training."""


class Forecast(NamedTuple):
    """Held-out examples with their ``probability``, and the quality of those probabilities."""

    predictions: DataFrame
    quality: ClassificationMetrics


def fit_and_predict(
    training: DataFrame, held_out: DataFrame, features: Sequence[str], label: str
) -> Forecast:
    """Fit a logistic regression for a boolean ``label``, and apply it to ``held_out``. Pass stored tables.

    Training data that lack either outcome give a constant probability.
    """
    examples, positives = training.agg(F.count("*"), F.count_if(label)).first()
    if 0 < positives < examples:
        rate = positives / examples
        probability = _fit(training, features, label)
    else:
        rate = (positives + 1) / (examples + 2)
        probability = F.lit(rate)
    # The last digits depend on the order in which tasks finish.
    predictions = held_out.withColumn("probability", F.bround(probability, 6)).drop(
        *features
    )
    return Forecast(predictions, evaluate_predictions(predictions, label, rate))


def _fit(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """The fitted model as a plain expression, which scores rows inside generated code."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training
    )
    labelled = vectors.select("features", F.col(label).cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(labelled)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients.toArray(), features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def evaluate_predictions(
    predictions: DataFrame, label: str, baseline: float
) -> ClassificationMetrics:
    """Measure probabilities against outcomes in one pass. The ROC curve is traced over fixed, narrow bins."""
    outcome = F.col(label).cast("double")
    bins = predictions.groupBy(
        F.floor(F.col("probability") * _SCORE_BINS).alias("bin")
    ).agg(
        F.count("*").alias("examples"),
        F.sum(outcome).alias("positives"),
        F.sum(1 - outcome).alias("negatives"),
        F.sum((F.col("probability") - outcome) ** 2).alias("error"),
        F.sum((baseline - outcome) ** 2).alias("baseline_error"),
    )
    figures = bins.withColumn(
        "negatives_so_far", F.sum("negatives").over(Window.orderBy("bin"))
    ).selectExpr(
        "coalesce(sum(examples), 0)",
        "try_divide(sum(positives * (negatives_so_far - negatives / 2)), sum(positives) * sum(negatives))",
        "sum(error) / sum(examples)",
        "sum(baseline_error) / sum(examples)",
    )
    return ClassificationMetrics(*figures.first())
