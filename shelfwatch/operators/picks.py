"""Selection of the first, last or top N rows per key.

Rows are reduced map-side, so a hot key shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with any ``aggregates`` computed over all of the key's rows."""
    return _select_row_per_key("min_by", df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, with any ``aggregates`` computed over all of the key's rows."""
    return _select_row_per_key("max_by", df, keys, order_by, aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by``, with the row number in ``pos``.

    Spark plans a limit on ``row_number`` as a ``WindowGroupLimit`` on both sides of the shuffle, for ``n``
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("pos") <= n)


def _select_row_per_key(
    agg_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = F.expr(
        f"{agg_name}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS picked"
    )
    return (
        df.groupBy(*keys)
        .agg(
            selected_row,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .selectExpr(
            *(name if name in keys else f"picked.{name}" for name in df.columns),
            *aggregates,
        )
    )
