"""Running NumPy and Arrow code in tasks, on pieces of a partition whose size is bounded in bytes."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources import files
from shelfwatch.sources.workspace import scratch_path

# Working on a text takes some tens of times its size, and a few workers share an executor's spare memory.
CHUNK_BYTES = 2 << 20
# What the planner assumes of a table that it cannot measure.
_UNKNOWN_SIZE = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()
# In a worker: the step that it ran last, and what that step keeps from one task to the next.
_worker_cache: dict = {}


def ship_package(spark: SparkSession) -> None:
    """Send the library to the executors, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(spark, scratch_path(spark, "library") + ".zip")
    files.write_bytes_atomically(spark, path, content.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)


def estimate_num_partitions(rows: DataFrame, piece_bytes: int) -> int:
    """How many pieces of a size the tables under ``rows`` make as stored, and at least as many as a shuffle has."""
    tables = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(tables.apply(number).stats().sizeInBytes()))
        for number in range(tables.size())
    )
    pieces = sum(size for size in sizes if size < _UNKNOWN_SIZE) // piece_bytes
    return max(pieces, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a list of columns in SQL."""
    return to_arrow_schema(StructType.fromDDL(columns))


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Hand each partition to ``function`` in chunks. It yields lists of columns, in the order of ``schema``."""
    ship_package(rows.sparkSession)
    if rows.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # A batch is held several times over, outside the heap and in the worker, and the default is far larger.
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _reset_cache_on_step_change(function.__name__)
        for columns in function(_iter_chunks(batches)):
            yield pa.RecordBatch.from_arrays(list(columns), schema=fields)

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def map_chunks(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Turn each chunk of rows into a list of columns, in the order of ``schema``."""

    def run(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return map(function, chunks)

    run.__name__ = function.__name__
    return map_partitions(rows, run, schema)


def map_chunks_with_passthrough(
    rows: DataFrame,
    carried: Sequence[str],
    inputs: Sequence[str],
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Like ``map_chunks`` on the ``inputs``, where each row gives one row, with the ``carried`` columns put first.

    Those pass through untouched, whatever their names and types. One that is named like a result gives way to it.
    """
    results = StructType.fromDDL(schema).names
    carried = [
        name
        for name in dict.fromkeys(carried)
        if name.lower() not in map(str.lower, results)
    ]

    def run(chunk: pa.RecordBatch) -> list:
        return [*chunk.columns[: len(carried)], *function(chunk)]

    run.__name__ = function.__name__
    # Columns travel under their numbers, since Spark would take a dot in a name for a path.
    numbered = [
        f"`{name.replace('`', '``')}` AS carried_{number}"
        for number, name in enumerate(carried)
    ]
    own_schema = rows.selectExpr(*numbered).schema.toNullable().toDDL()
    narrow = rows.selectExpr(
        *numbered, *(f"`{name}`" for name in dict.fromkeys(inputs))
    )
    return map_chunks(narrow, run, ", ".join(filter(None, (own_schema, schema)))).toDF(
        *carried, *results
    )


def map_groups(
    rows: DataFrame,
    order: Sequence[str],
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Like ``map_chunks``, for sorted chunks of whole groups. Many tiny groups then cost one call, not one each.

    The first column of ``order`` names the group and is an integer. The caller bounds the size of a group.
    """

    def run(chunks: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return map(function, whole_groups(chunks, order[0]))

    run.__name__ = function.__name__
    return map_partitions(
        rows.repartition(order[0]).sortWithinPartitions(*order), run, schema
    )


def whole_groups(
    chunks: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in chunks that never part consecutive rows with an equal integer ``key``."""
    unfinished: list[pa.RecordBatch] = []
    for chunk in chunks:
        keys = chunk[key].to_numpy()
        last_start = run_bounds(keys)[-2]
        if last_start or (unfinished and unfinished[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*unfinished, chunk.slice(0, last_start)])
            unfinished = []
        unfinished.append(chunk.slice(last_start))
    if unfinished:
        yield pa.concat_batches(unfinished)


def get_or_create_cached[T](key: Hashable, make: Callable[[], T]) -> T:
    """An object that outlives the running task, until its worker turns to another step and needs the memory."""
    if key not in _worker_cache:
        _worker_cache[key] = make()
    return _worker_cache[key]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def _reset_cache_on_step_change(name: str) -> None:
    if _worker_cache.get("step") != name:
        _worker_cache.clear()
        _worker_cache["step"] = name


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about ``CHUNK_BYTES`` of text, plus one row."""
    for batch in filter(len, batches):
        sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in pairwise(run_bounds(np.cumsum(sizes) // CHUNK_BYTES)):
            yield batch.slice(start, stop - start)
        # Arrow would otherwise hold on to its peak for as long as the worker lives.
        pa.default_memory_pool().release_unused()
