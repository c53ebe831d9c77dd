"""Data skipping for the ranges of a sorted table that contain none of a batch's keys.

A batch's keys are clustered: a shop's URLs share a prefix, and its product IDs were assigned together. The min/max key
range may therefore span the whole table even when the batch matches very few rows. Excluding the widest gaps in the
scan predicate lets Parquet skip the row groups and pages that fall inside them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwatch.operators.slices import Slices, previous

# The predicate is evaluated for every scanned row, and its generated code gets much slower as it grows.
MAX_GAPS = 31
_MIN_SKIPPED_FRACTION = 0.5

type Gap = tuple[int, int] | tuple[str, str]


def find_widest_gaps(keys: DataFrame) -> list[Gap]:
    """Return up to ``MAX_GAPS`` pairs of adjacent keys that are furthest apart, sorted by key.

    ``keys`` must have a single integer or string column without nulls. The distance between two strings halves with
    each character of their common prefix. Returns no gaps if the keys are too evenly distributed for the predicate to
    be worth its cost.
    """
    keys = keys.toDF("after")
    adjacent_keys = (
        Slices.of(keys, [], ["after"])
        .scan(keys.distinct(), before=previous("after"))
        .dropna()
    )
    if isinstance(keys.schema["after"].dataType, StringType):
        char_matches = F.zip_with(
            F.split("before", ""), F.split("after", ""), lambda x, y: x.eqNullSafe(y)
        )
        width = F.pow(0.5, F.array_position(char_matches, False))
    else:
        width = F.col("after").cast("double") - F.col("before")
    gaps = adjacent_keys.select("before", "after", width.alias("width"))
    gaps = gaps.withColumn(
        "share", F.zeroifnull(F.try_divide("width", gaps.agg(F.sum("width")).scalar()))
    )
    widest_gaps = gaps.orderBy(F.desc("width"), "after").take(MAX_GAPS)
    if sum(gap.share for gap in widest_gaps) < _MIN_SKIPPED_FRACTION:
        return []
    return sorted((gap.before, gap.after) for gap in widest_gaps)


def is_outside_gaps(key: Column, gaps: Sequence[Gap]) -> Column:
    """Return whether ``key`` is outside all sorted ``gaps``, as a binary search that can be pushed down to Parquet."""
    if not gaps:
        return F.lit(True)
    mid = len(gaps) // 2
    lower, upper = gaps[mid]
    return ((key <= lower) & is_outside_gaps(key, gaps[:mid])) | (
        (key >= upper) & is_outside_gaps(key, gaps[mid + 1 :])
    )
