"""Window functions and joins that stay parallel under data skew.

``Window.partitionBy(key)`` and a shuffle join both send all rows of a key to one task. ``Slices`` splits
each hot key into contiguous ranges (slices) of its sort order, and partitions by key and slice instead:

* ``scan`` evaluates a window within each slice, then adjusts the result using one summary row per slice of a hot key;
* ``join`` replicates each row of the other side to every slice of its key.

Slice boundaries are estimated by sampling, as in Spark's range partitioner. They only affect load balancing:
every row is processed, and any choice of boundaries gives the same result. Without hot keys there are no
boundaries, and the plan is a regular window or join.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwatch.sources.workspace import count_rows, fits_broadcast, materialize

SLICE_ROWS_SETTING = "spark.shelfwatch.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# The slice size grows to stay within this count, which limits the size of the boundaries and broadcast summaries.
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split into slices."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be evaluated per slice and merged across slices."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Computes the partial aggregate that other slices need from this one, given the sort key of its rows."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the summaries of its key's slices."""
    merge: Callable[[Column, Column], Column]
    """Combines the slice-local value with the carried value, which may be null."""
    backwards: bool = False


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's ``value`` (lag). ``value`` must not be null."""
    return _adjacent_value(value, F.lag, F.max_by)


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's ``value`` (lead). ``value`` must not be null."""
    return _adjacent_value(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def position() -> SlicedWindowFunction:
    """Return the 1-based row number as a 64-bit integer."""
    return running_sum(F.lit(1))


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum ``value`` over the preceding rows."""
    return _running_extreme(value, F.max, F.greatest)


def min_before(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum ``value`` over the preceding rows."""
    return _running_extreme(value, F.min, F.least)


def min_after(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum ``value`` over the following rows.

    The sort order is reversed because Spark recomputes unbounded following frames for every row.
    """
    return replace(min_before(value), backwards=True)


def overall_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of ``value`` over all rows of the key."""
    return _unbounded_aggregate(value, F.sum)


def overall_min(value: Column | str) -> SlicedWindowFunction:
    """Return the minimum ``value`` over all rows of the key."""
    return _unbounded_aggregate(value, F.min)


def max_per_key(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum ``value`` over all rows of the key."""
    return _unbounded_aggregate(value, F.max)


def _unbounded_aggregate(
    value: Column | str, aggregate: Callable[..., Column]
) -> SlicedWindowFunction:
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return SlicedWindowFunction(
        within=lambda window: aggregate(value).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        merge=lambda local, carried: F.coalesce(carried, local),
    )


def _adjacent_value(
    value: Column | str,
    shift: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: shift(value).over(window),
        summary=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, window: shift(summary).over(window),
        merge=F.coalesce,
    )


def _running_extreme(
    value: Column | str, aggregate: Callable[..., Column], merge: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: aggregate(value).over(_preceding_frame(window)),
        summary=lambda sort_key: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(_preceding_frame(window)),
        merge=merge,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_window(
    keys: Sequence[str], order_by: Sequence[str], func: SlicedWindowFunction
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(F.desc, order_by) if func.backwards else order_by)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    points: Column
    """A constant, sorted array of the key and order values at which a new slice starts."""
    point_keys: Column
    """The same array with only the key columns."""
    count: int
    is_cut: Column
    """A predicate that matches the split keys and can be pushed down to a Parquet scan."""

    def with_rank(
        self,
        df: DataFrame,
        name: str,
        columns: Sequence[str],
        boundaries: Column,
        compare: Callable[..., Column],
    ) -> DataFrame:
        """Add a column counting the ``boundaries`` that a row's ``columns`` lie past, or 0 if its key is not split.

        This is a binary search, unrolled into one projection per step so that it runs as generated code.
        """
        df = df.withColumns(
            {"_place": F.when(self.is_cut, F.struct(*columns)), name: F.lit(0)}
        )
        search_key, rank = F.col("_place"), F.col(name)
        for bit in reversed(range(self.count.bit_length())):
            candidate_rank = rank + (1 << bit)
            is_past_boundary = compare(
                search_key, F.try_element_at(boundaries, candidate_rank)
            )
            df = df.withColumn(
                name, F.when(is_past_boundary, candidate_rank).otherwise(rank)
            )
        # The optimizer inlines a join key through projections, which here would triple the expression size per step.
        # The explode acts as an optimization barrier.
        return df.drop("_place").withColumn(name, F.explode(F.array(name)))


@dataclass(frozen=True)
class Slices:
    """A partitioning of rows by ``keys`` and, within a hot key, by ranges of ``order``.

    Without keys, the whole table is one ordered sequence. A partitioning computed on one DataFrame can be applied to
    any other with the same key and order columns, such as a filtered or deduplicated version of it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None
    tie_breakers: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        size: int | None = None,
    ) -> "Slices":
        """Compute a partitioning that splits keys with more than about ``size`` rows.

        This reads the named columns eagerly, so ``df`` should be a materialized table or a cheap view of one.
        Pass a known ``row_count``, or an upper bound on it, to skip the count.
        """
        row_count = count_rows(df) if row_count is None else row_count
        size = max(
            size or get_slice_rows(df.sparkSession), math.ceil(row_count / MAX_SLICES)
        )
        return cls(
            tuple(keys),
            tuple(order_by),
            (
                _find_slice_boundaries(df, keys, order_by, size)
                if row_count > size
                else None
            ),
        )

    def then_by(self, *columns: str) -> "Slices":
        """Return the same partitioning with ``columns`` as tie-breakers for ``order``."""
        return replace(self, tie_breakers=columns)

    def label(self, df: DataFrame) -> DataFrame:
        """Add a slice id column so that consecutive scans and joins share one shuffle.

        Callers should omit this column from their final ``select``.
        """
        if self.cuts is None or self._mark in df.columns:
            return df
        return self.cuts.with_rank(
            df, self._mark, (*self.keys, *self.order), self.cuts.points, operator.ge
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize a small result between scans if any key is split, since a scan then reads its input twice."""
        return df if self.cuts is None else materialize(df, "scanned")

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort each partition by key and order. This adds no cost on labelled rows that have just been scanned."""
        return (
            self.label(df)
            .sortWithinPartitions(*self._partition, *self.order)
            .select(df.columns)
        )

    def scan(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, evaluated over each key's rows in order."""
        order_by = (*self.order, *self.tie_breakers)
        partition_cols = self._partition
        labelled = self.label(df)
        windowed = labelled.withColumns(
            {
                name: func.within(_build_window(partition_cols, order_by, func))
                for name, func in window_funcs.items()
            }
        )
        if self.cuts is None:
            return windowed

        summaries = (
            labelled.filter(self.cuts.is_cut)
            .groupBy(*partition_cols)
            .agg(
                *(
                    func.summary(F.struct(*order_by)).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        carried = summaries.select(
            *partition_cols,
            *(
                func.carry(
                    F.col(name), _build_window(self.keys, [self._mark], func)
                ).alias(f"_inherited_{name}")
                for name, func in window_funcs.items()
            ),
        )
        return windowed.join(F.broadcast(carried), partition_cols, "left").select(
            *df.columns,
            *(
                func.merge(F.col(name), F.col(f"_inherited_{name}")).alias(name)
                for name, func in window_funcs.items()
            ),
        )

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to ``other`` on the keys, with an inner, left, semi or anti join."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"A {how} join would report the repeated rows of the other side as unmatched."
            )
        joined = self.label(df).join(self._repeat(other), self._partition, how)
        return joined if self._mark in df.columns else joined.drop(self._mark)

    def join_many(
        self,
        df: DataFrame,
        other: DataFrame,
        spread_other_by: str,
        other_row_count: int | None = None,
    ) -> DataFrame:
        """Perform a many-to-many inner join with the materialized table ``other``.

        The output per key is the Cartesian product of both sides, so ``other`` is also split, into much smaller slices.
        Each pair of slices is then joined independently. Pass an upper bound as ``other_row_count`` to skip the count.
        """
        spark = df.sparkSession
        other_slices = Slices.of(
            other,
            self.keys,
            [spread_other_by],
            other_row_count,
            size=math.isqrt(get_slice_rows(spark)),
        )
        if other_slices.cuts is None:
            return self.join(df, other)
        join_keys = [*self._partition, other_slices._mark]
        # AQE sizes partitions by their input and would coalesce these without an explicit partition count.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        left = other_slices._repeat(self.label(df)).repartition(
            num_partitions, *join_keys
        )
        right = self._repeat(other_slices.label(other)).repartition(
            num_partitions, *join_keys
        )
        return left.join(right, join_keys).drop(self._mark, other_slices._mark)

    def _repeat(self, other: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key."""
        if self.cuts is None:
            return other
        slice_ranges = self.cuts.with_rank(
            other, "_first", self.keys, self.cuts.point_keys, operator.gt
        )
        slice_ranges = self.cuts.with_rank(
            slice_ranges, "_last", self.keys, self.cuts.point_keys, operator.ge
        )
        return slice_ranges.select(
            *other.columns, F.explode(F.sequence("_first", "_last")).alias(self._mark)
        )

    @property
    def _partition(self) -> list[str]:
        return [*self.keys] if self.cuts is None else [*self.keys, self._mark]

    @property
    def _mark(self) -> str:
        return "_".join([_SLICE_COLUMN, *self.keys, "by", *self.order])


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], size: int
) -> _SliceBoundaries | None:
    """Sort a sample of about ``_SAMPLES_PER_SLICE`` rows per slice, and split wherever one key fills a whole slice."""
    stride = min(_SAMPLES_PER_SLICE, size)
    sample = df.select(*keys, *order_by).dropna().sample(stride / size, seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("probe")
    )

    def is_boundary(point: Column, index: Column) -> Column:
        same_key = (F.get("probe", index - stride)[key] == point[key] for key in keys)
        return reduce(operator.and_, same_key, (index > 0) & (index % stride == 0))

    hashes = F.transform(
        "points", lambda point: F.xxhash64(F.lit(0), *(point[key] for key in keys))
    )
    boundary_table = (
        sorted_sample.select(F.filter("probe", is_boundary).alias("points"))
        .withColumn("hashes", hashes)
        .toArrow()
    )
    points = boundary_table["points"][0].values
    if len(points) == 0:
        return None

    # Scalar subqueries send the arrays to each task once. Literals would be printed and hashed with every plan.
    points_df = df.sparkSession.createDataFrame(boundary_table.select(["points"]))
    point_keys = F.transform(
        "points", lambda point: F.struct(*(point[key].alias(key) for key in keys))
    )
    predicates = [
        F.col(key).isin(points.field(key).unique().to_pylist()) for key in keys
    ]
    if len(keys) > 1:
        # Hash collisions are harmless: a colliding key is treated as split into a single slice.
        key_hash = F.xxhash64(
            F.lit(0),
            *(F.col(key).try_cast(sample.schema[key].dataType) for key in keys),
        )
        predicates.append(
            key_hash.isin(boundary_table["hashes"][0].values.unique().to_pylist())
        )
    is_split = reduce(operator.and_, predicates, F.lit(True))
    return _SliceBoundaries(
        points_df.scalar(), points_df.select(point_keys).scalar(), len(points), is_split
    )


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join a materialized, possibly skewed table to ``other``, splitting hot keys by ranges of ``spread_by``."""
    return Slices.of(df, on, [spread_by], row_count).join(df, other, how)


def broadcast_or_skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the materialized table ``other`` is small enough, and ``skew_join`` otherwise.

    Broadcasting avoids sampling and shuffling ``df``.
    """
    if fits_broadcast(other):
        return df.join(F.broadcast(other), list(on), how)
    return skew_join(df, other, on, spread_by, how)
