"""External merge sort of index lines: locally sorted runs are k-way merged with one loser tree per key range.

A single tree over all runs would execute in one task. Instead, the runs are range-partitioned at shared boundaries,
each range is merged in one task, and the resulting shards form a single global order. The boundaries are whole lines
rather than URL keys, so even a heavily skewed URL with many captures can be spread over many shards.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tasks import map_partitions
from shelfwatch.sources.workspace import materialize

DEFAULT_SHARD_LINES = 20_000
# At this limit, shards grow in size instead of number. This bounds the boundary list and the shard offset table.
MAX_SHARDS = 1 << 16
_SAMPLES_PER_SHARD = 10


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree. The merge is stable: equal values keep the order of their runs.

    Each internal node stores the loser of the comparison at that node. After the winner's value is emitted, only the
    path from its leaf to the root is recomputed. This takes one comparison per level, whereas a heap needs two.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(iterators)

    def read_next(run_index: int) -> tuple:
        for value in iterators[run_index]:
            return False, value, run_index
        return True, None, run_index

    winners = [None] * n_runs + [read_next(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if n_runs else (True,)
    while not winner[0]:
        _, value, run_index = winner
        yield value
        winner = read_next(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_lines(
    lines: DataFrame, lines_per_shard: int = DEFAULT_SHARD_LINES
) -> DataFrame:
    """Assign each ``line`` of a materialized table its zero-based ``position`` in code point order.

    Each input partition is sorted into one run.
    """
    boundaries = lines.sparkSession.sparkContext.broadcast(
        _sample_shard_boundaries(lines, lines_per_shard)
    )

    def split_run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        run_id = TaskContext.get().partitionId()
        for batch_index, batch in enumerate(batches):
            shard_ids = [
                bisect_left(boundaries.value, line)
                for line in batch["line"].to_pylist()
            ]
            starts = [bisect_left(shard_ids, shard) for shard in sorted(set(shard_ids))]
            parts = pa.ListArray.from_arrays([*starts, len(shard_ids)], batch["line"])
            yield [
                [shard_ids[start] for start in starts],
                [run_id] * len(starts),
                [batch_index] * len(starts),
                parts,
            ]

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = chain.from_iterable(
            zip(batch["shard"].to_pylist(), batch["run"].to_pylist(), batch["lines"])
            for batch in batches
        )
        for shard, shard_parts in groupby(parts, itemgetter(0)):
            runs = [
                _iter_lines([part for *_, part in run_parts])
                for _, run_parts in groupby(shard_parts, itemgetter(1))
            ]
            for merged in batched(enumerate(merge_runs(runs)), 10_000):
                yield [[shard] * len(merged), *map(list, zip(*merged))]

    schema = "shard int, run int, number int, lines array<string>"
    parts = map_partitions(
        lines.select("line").sortWithinPartitions("line"), split_run, schema
    )
    shuffled = parts.repartition("shard").sortWithinPartitions("shard", "run", "number")
    shards = materialize(
        map_partitions(shuffled, merge_shards, "shard int, place bigint, line string"),
        "shards",
    )

    shard_offset = F.sum("count").over(
        Window.partitionBy(F.lit(0)).orderBy("shard")
    ) - F.col("count")
    offsets = (
        shards.groupBy("shard").count().select("shard", shard_offset.alias("earlier"))
    )
    return shards.join(F.broadcast(offsets), "shard").selectExpr(
        "earlier + place AS position", "line"
    )


def _sample_shard_boundaries(lines: DataFrame, lines_per_shard: int) -> list[str]:
    """Sample roughly evenly spaced lines as shard boundaries. They affect only shard balance, not the sort order."""
    n_lines = lines.count()
    n_shards = min(math.ceil(n_lines / lines_per_shard), MAX_SHARDS)
    if n_shards < 2:
        return []
    stride = min(_SAMPLES_PER_SHARD, n_lines // n_shards)
    sample = lines.sample(n_shards * stride / n_lines, seed=0).agg(
        F.sort_array(F.collect_list("line")).alias("probe")
    )
    return sample.select(
        F.filter("probe", lambda _, index: index % stride == stride - 1)
    ).first()[0]


def _iter_lines(parts: list[pa.ListScalar]) -> Iterator[str]:
    """Yield a run's lines lazily, keeping them in Arrow buffers until just before they are merged."""
    for part in parts:
        for start, stop in pairwise([*range(0, len(part), 256), len(part)]):
            yield from part.values[start:stop].to_pylist()
