"""Intermediate tables, stored in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources import files

MAX_BROADCAST_BYTES = 32 << 20
_MIN_ROWS_PER_FILE = 20_000

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_write_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subdirectory of ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/shelfwatch-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str, about: int | None = None) -> DataFrame:
    """Write rows to an intermediate table for reuse, truncating their lineage.

    Unlike ``checkpoint()``, a Parquet table lets each reader prune columns and gives the planner its true size.
    ``about`` is an optional row count estimate. If given, a small table is coalesced to one file per core rather than
    one per shuffle partition, even when adaptive query execution does not coalesce them.
    """
    if about is not None:
        rows = rows.coalesce(
            max(
                rows.sparkSession.sparkContext.defaultParallelism,
                about // _MIN_ROWS_PER_FILE,
            )
        )
    path = scratch_path(rows.sparkSession, label)
    observation = Observation()
    materialized_df = write_and_read(rows.observe(observation, F.count("*")), path)
    _scoped_scratch_paths.get([]).append(path)
    _write_observations[materialized_df] = observation
    return materialized_df


def materialize_parts(parts: Iterable[DataFrame], label: str) -> DataFrame:
    """Materialize the union of one or more DataFrames, computing each only after the previous one is written."""
    remaining = iter(parts)
    first = next(remaining)
    path = scratch_path(first.sparkSession, label)
    first.write.parquet(path)
    _scoped_scratch_paths.get([]).append(path)
    for part in remaining:
        part.write.mode("append").parquet(path)
    return first.sparkSession.read.schema(first.schema).parquet(path)


def count_rows(rows: DataFrame) -> int:
    """Return the row count. For a result of ``materialize``, reuse the count observed on write to avoid a job."""
    # The count arrives in a listener event that Spark may drop under load. ``Observation.get`` would then block
    # forever, so query the underlying JVM object instead, if there is one.
    jvm_observation = getattr(_write_observations.get(rows), "_jo", None)
    if (
        jvm_observation is not None
        and (metrics := jvm_observation.getRowOrEmpty()).isDefined()
        and metrics.get().size()
    ):
        return metrics.get().getLong(0)
    return rows.count()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table without nested columns fits in ``MAX_BROADCAST_BYTES`` as in-memory rows."""
    remaining_bytes = MAX_BROADCAST_BYTES - 8 * (len(df.columns) + 1) * count_rows(df)
    text_bytes = [
        F.sum(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    if remaining_bytes >= 0 and text_bytes:
        remaining_bytes -= sum(filter(None, df.agg(*text_bytes).first()))
    return remaining_bytes >= 0


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete only the tables that ``materialize`` created inside the block.

    This prevents successive jobs from filling the shared folder. Yields a variant of ``materialize`` bound to the
    enclosing scope, for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    created_paths: list[str] = []
    token = _scoped_scratch_paths.set(created_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_scratch_paths.reset(token)
        for path in created_paths:
            filesystem, hadoop_path = files.get_filesystem_and_path(spark, path)
            filesystem.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()
