"""Ridge regression on bag-of-words features, storing one row per word instead of a weight vector.

The normal equations are solved with the Jacobi-preconditioned conjugate gradient (CG) method. Each iteration makes
one pass over the word occurrences and updates the models of all folds. Only four sums per model are collected, so
driver memory does not depend on vocabulary size.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.slices import Slices, skew_join
from shelfwatch.sources.workspace import materialize, short_lived_tables

# A model has converged once its gradient norm falls to this fraction of its initial value.
_TOLERANCE = 1e-3
# Sentinel word added to every example; its weight is the intercept.
_INTERCEPT = ""


def predict_held_out(
    examples: DataFrame, means: Mapping[int, float], penalty: float, max_iter: int
) -> DataFrame:
    """Return the out-of-fold ``prediction`` for each ``example``.

    ``examples`` must be materialized, with a unique ``example``, a ``fold``, a ``label`` and distinct ``words``.
    ``means`` maps each fold to predict to the mean label of the other folds; folds not in ``means`` get a null
    prediction. Out-of-vocabulary words have zero weight.
    """
    with short_lived_tables(examples.sparkSession) as persist_result:
        occurrences = _get_shared_word_occurrences(examples, penalty)
        word_slices = Slices.of(occurrences, ["word"], ["example"])

        def join_occurrences(state: DataFrame) -> DataFrame:
            return word_slices.join(occurrences, state.hint("merge"))

        fitted = _solve(
            _init_solver_state(occurrences, means, penalty),
            join_occurrences,
            means,
            max_iter,
        )
        per_fold = (
            F.when(F.col("fold") == fold, mean + F.sum(f"weight_{fold}"))
            for fold, mean in means.items()
        )
        predictions = (
            join_occurrences(fitted)
            .groupBy("example", "fold")
            .agg(F.coalesce(*per_fold).alias("prediction"))
        )
        return persist_result(predictions.drop("fold"), "predictions")


def _get_shared_word_occurrences(examples: DataFrame, penalty: float) -> DataFrame:
    """Return the occurrences of words found in multiple examples, with each example's sample weight as ``influence``.

    A word unique to one example never contributes to a held-out prediction and only absorbs part of that example's
    error. Eliminating such words first gives an exactly equivalent regression on the remaining words, with that
    example down-weighted.
    """
    exploded = examples.withColumn(
        "word", F.explode(F.array_append(F.coalesce("words", F.array()), _INTERCEPT))
    )
    words = exploded.selectExpr("example", "fold", "label", "xxhash64(word) AS word")
    singleton_flags = words.groupBy("word").agg((F.count("*") == 1).alias("is_lone"))
    shared = (
        skew_join(
            words, singleton_flags.hint("merge"), on=["word"], spread_by="example"
        )
        .withColumn(
            "influence",
            penalty
            / (penalty + F.count_if("is_lone").over(Window.partitionBy("example"))),
        )
        .filter("NOT is_lone")
    )
    return materialize(shared.drop("is_lone"), "shared-words")


def _training_sum(value: Column, fold: int) -> Column:
    return F.sum(
        F.when(F.col("fold") != fold, F.col("influence") * value).otherwise(0.0)
    )


def _init_solver_state(
    occurrences: DataFrame, means: Mapping[int, float], penalty: float
) -> DataFrame:
    """Build the per-word solver state with zero weights, so each model starts by predicting its training mean."""
    state = occurrences.groupBy("word").agg(
        *(_training_sum(F.lit(1.0), fold).alias(f"diagonal_{fold}") for fold in means),
        *(
            _training_sum(F.col("label") - mean, fold).alias(f"residual_{fold}")
            for fold, mean in means.items()
        ),
    )
    state = state.withColumn(
        "penalty",
        F.when(F.col("word") == F.xxhash64(F.lit(_INTERCEPT)), 0.0).otherwise(penalty),
    )
    for fold in means:
        diagonal = F.col(f"diagonal_{fold}") + F.col("penalty")
        direction = F.col(f"residual_{fold}") / diagonal
        state = _update_fold_columns(
            state, fold, diagonal=diagonal, weight=F.lit(0.0), direction=direction
        )
    return state


def _solve(
    state: DataFrame,
    join_occurrences: Callable[[DataFrame], DataFrame],
    folds: Collection[int],
    max_iter: int,
) -> DataFrame:
    """Run CG until every fold's model converges or ``max_iter`` is reached.

    Convergence is checked per model, so held-out labels cannot leak in through the iteration count.
    """
    active, thresholds = list(folds), {}
    for _ in range(max_iter):
        state = materialize(
            _with_matvec_products(state, join_occurrences(state), active), "weights"
        )
        for fold, (norm, curvature, cross_term, matvec_norm) in zip(
            [*active], state.agg(*map(_sums, active)).first()
        ):
            threshold = thresholds.setdefault(fold, _TOLERANCE**2 * norm)
            next_norm = 0.0
            if curvature > 0:
                step_size = norm / curvature
                next_norm = (
                    norm - 2 * step_size * cross_term + step_size**2 * matvec_norm
                )
                state = _apply_cg_step(state, fold, step_size, next_norm / norm)
            if next_norm <= threshold:
                active.remove(fold)
        if not active:
            break
    return state


def _with_matvec_products(
    state: DataFrame, occurrences: DataFrame, folds: Collection[int]
) -> DataFrame:
    """Add each model's ``image`` column: the product of its normal-equations matrix and its search direction."""
    window = Window.partitionBy("example")
    scored = occurrences.withColumns(
        {f"score_{fold}": F.sum(f"direction_{fold}").over(window) for fold in folds}
    )
    totals = (
        _training_sum(F.col(f"score_{fold}"), fold).alias(f"total_{fold}")
        for fold in folds
    )
    return (
        state.join(scored.groupBy("word").agg(*totals).hint("merge"), "word")
        .withColumns(
            {
                f"image_{fold}": F.expr(f"total_{fold} + penalty * direction_{fold}")
                for fold in folds
            }
        )
        .drop(*(f"total_{fold}" for fold in folds))
    )


def _sums(fold: int) -> Column:
    diagonal, residual, direction, matvec = _get_fold_columns(
        fold, "diagonal", "residual", "direction", "image"
    )
    terms = (
        residual * residual / diagonal,
        direction * matvec,
        residual * matvec / diagonal,
        matvec * matvec / diagonal,
    )
    return F.array(*map(F.sum, terms))


def _apply_cg_step(
    state: DataFrame, fold: int, step_size: float, beta: float
) -> DataFrame:
    diagonal, residual, direction, matvec = _get_fold_columns(
        fold, "diagonal", "residual", "direction", "image"
    )
    weight = F.col(f"weight_{fold}") + step_size * direction
    residual = residual - step_size * matvec
    return _update_fold_columns(
        state,
        fold,
        weight=weight,
        residual=residual,
        direction=residual / diagonal + beta * direction,
    )


def _get_fold_columns(fold: int, *names: str) -> list[Column]:
    return [F.col(f"{name}_{fold}") for name in names]


def _update_fold_columns(state: DataFrame, fold: int, **values: Column) -> DataFrame:
    return state.withColumns(
        {f"{name}_{fold}": value for name, value in values.items()}
    )
