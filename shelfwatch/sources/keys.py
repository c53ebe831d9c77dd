"""Prune scans of a large table using a batch's join keys.

Spark does not push a join's filter down into a Parquet scan or below another join. Instead, statistics on the batch's
keys are computed once, and each scan uses the cheapest strategy that the size of the key set allows:

* Small sets become an *IN list* in the scan predicate, which skips row groups using their statistics and Bloom filters.
* Larger sets use a range filter followed by a *broadcast* semi join, so the large table is still not shuffled.
* Sets too large to broadcast use a *Bloom filter*, so only matching rows and a few false positives are shuffled.

With any strategy, a scan of a sorted table can also skip the widest gaps between the keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.key_filter import KeyFilter
from shelfwatch.sources.key_gaps import Gap, is_outside_gaps, find_widest_gaps
from shelfwatch.sources.workspace import MAX_BROADCAST_BYTES, materialize

MAX_LISTED_KEYS = 256
_ROW_BYTES = 16


@dataclass(frozen=True)
class Keys:
    """The non-null ``values`` of a batch's key ``column``, deduplicated unless the set is already small."""

    column: str
    values: DataFrame
    least: int | str | None
    greatest: int | str | None
    listed: list | None
    bloom_filter: KeyFilter | None = None
    """Used in place of the keys when they are too large to broadcast."""
    gaps: Sequence[Gap] = ()

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> "Keys":
        """Compute key statistics. This runs eagerly, so ``batch`` should be a stored table or a cheap view of one."""
        values = batch.select(column).dropna()
        size_expr = F.sum(F.octet_length(F.col(column).cast("string")) + _ROW_BYTES)
        agg_exprs = (
            F.approx_count_distinct(column, rsd=0.15),
            size_expr,
            F.min(column),
            F.max(column),
        )
        approx_count, size_bytes, min_key, max_key = values.agg(*agg_exprs).first()
        if min_key == max_key:
            return cls(column, values, min_key, max_key, [min_key])
        if (
            approx_count <= MAX_LISTED_KEYS
            and len(rows := values.distinct().take(MAX_LISTED_KEYS + 1))
            <= MAX_LISTED_KEYS
        ):
            return cls(
                column, values, min_key, max_key, sorted(value for (value,) in rows)
            )
        if size_bytes > MAX_BROADCAST_BYTES:
            values = values.distinct()
            size_bytes, count = values.agg(size_expr, F.count("*")).first()
            if size_bytes > MAX_BROADCAST_BYTES:
                return cls(
                    column, values, min_key, max_key, None, KeyFilter.of(values, count)
                )
        return cls(column, values, min_key, max_key, None)

    @property
    def is_small(self) -> bool:
        """Whether the keys fit in an IN list or a broadcast."""
        return self.bloom_filter is None

    def with_gaps(self) -> "Keys":
        """Return these keys with their widest gaps populated. This triggers a few small Spark jobs."""
        return (
            self
            if self.least == self.greatest
            else replace(self, gaps=find_widest_gaps(self.values))
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` by the keys without a shuffle. The result has all matches but may include false positives."""
        key = F.col(self.column)
        in_range_df = df.filter(
            key.between(self.least, self.greatest) & is_outside_gaps(key, self.gaps)
        )
        if self.listed is not None:
            return in_range_df.filter(key.isin(self.listed))
        if self.is_small:
            return self._matching(in_range_df, F.broadcast(self.values))
        return self.bloom_filter.passing(in_range_df)

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the keys."""
        return (
            self.prune(df)
            if self.is_small
            else self._matching(self.prune(df), self.values)
        )

    def in_ranges(self) -> Iterator["Keys"]:
        """Split integer keys into consecutive broadcastable ranges, to select any number of rows without a shuffle."""
        if self.is_small:
            return iter([self])
        return replace(
            self, values=materialize(self.values.orderBy(self.column), "keys")
        )._halves()

    def _halves(self) -> Iterator["Keys"]:
        in_lower_half = F.col(self.column) <= (self.least + self.greatest) // 2
        for predicate in (in_lower_half, ~in_lower_half):
            half = Keys.of(self.values.filter(predicate), self.column)
            yield from [half] if half.is_small else half._halves()

    def _matching(self, df: DataFrame, values: DataFrame) -> DataFrame:
        return df.join(values, self.column, "semi").select(df.columns)
