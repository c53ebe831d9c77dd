"""Parquet tables with atomic multi-table commits.

Parquet has no transactions, and an overwrite deletes the old data before the new data exists. Every write
therefore goes to a new folder, and a small versioned manifest, published last, lists the folders that make up
each table. A job that fails partway leaves only unreferenced folders; nothing is ever deleted.

    root/manifests/00000002.json
    root/alerts/00000001-<unique>/part-*.parquet
    root/alerts/00000002-<unique>/part-*.parquet

The cost of a batch scales with its size. It reads only the rows matching its keys from each folder and writes only
its own rows. In a keyed table, these supersede all rows with the same key in older folders (merge-on-read). When a
table has many folders, adjacent ones of similar size are compacted, so a row is rewritten a logarithmic number of
times and small batches do not trigger a rewrite of a large folder. A full table read also avoids shuffling that
folder, except for the rows that may have been superseded.

Only one job may write to a root at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.slices import skew_join
from shelfwatch.sources import files
from shelfwatch.sources.key_filter import KeyFilter
from shelfwatch.sources.keys import Keys
from shelfwatch.sources.layouts import LAYOUTS, TableLayout
from shelfwatch.sources.tables import table_path
from shelfwatch.sources.workspace import fits_broadcast, materialize

MAX_FOLDERS = 16
# Compaction is worthwhile if the output is at least this many times the size of its largest input folder.
_MIN_GROWTH_FACTOR = 1.5
# Avoiding a shuffle of the oldest folder takes extra jobs, which pay off if it is large and much larger than the rest.
LARGE_FOLDER_BYTES = 32 << 20
_MIN_LEAD = 3
_REVISIONS = "revisions"


class TableSet:
    """A snapshot of the tables under ``root`` at the latest manifest, plus the changes staged for the next commit.

    Before the first commit, the plain ``<name>.parquet`` tables in ``base`` (or ``root`` by default) are used.
    They are referenced in place as external folders, not copied. A missing table reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        base: str | None = None,
        layouts: Mapping[str, TableLayout] = LAYOUTS,
    ):
        self.spark = spark
        self.root = root
        self._schemas = schemas
        self._layouts = {name: layouts.get(name, TableLayout()) for name in schemas}
        self.version = self._newest_version()
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._manifest_path(self.version))
            )
        else:
            base_paths = {name: table_path(base or root, name) for name in schemas}
            existing = {
                name: [files.qualify_path(spark, path)]
                for name, path in base_paths.items()
                if files.exists(spark, path)
            }
            manifest = {"tables": existing, "counters": {}}
        self._folders: dict[str, list[str]] = manifest["tables"]
        self.counters: dict[str, int] = manifest["counters"]

    def folders(self, name: str) -> list[str]:
        """Return a table's folder paths, oldest first."""
        return [self._path(folder) for folder in self._folders.get(name, [])]

    def is_large(self, name: str) -> bool:
        """Return whether a table is large enough to justify the extra jobs needed to prune reads."""
        return any(
            files.size(self.spark, path) >= LARGE_FOLDER_BYTES
            for path in self.folders(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including changes staged on this instance."""
        return self._current(name, self.folders(name))

    def read_for(self, name: str, batch: DataFrame) -> DataFrame:
        """Read the rows that match a materialized ``batch`` on the table's index column."""
        return (
            self.read_by(name, self.keys_for(name, batch))
            if self.folders(name)
            else self.read(name)
        )

    def read_by(self, name: str, lookup_keys: Keys) -> DataFrame:
        """Read the rows matching ``lookup_keys``. The lookup column must not change between revisions of a row.

        Each folder is filtered before the folders are merged, so the rest of the table is never shuffled.
        """
        return self._current(name, self.folders(name), lookup_keys)

    def keys_for(self, name: str, batch: DataFrame) -> Keys:
        """Return a materialized batch's index column values, with key gaps if the table is large enough to benefit."""
        lookup_keys = Keys.of(batch, self._layouts[name].index)
        return lookup_keys.with_gaps() if self.is_large(name) else lookup_keys

    def recall(self, name: str, batch: DataFrame) -> DataFrame:
        """Materialize the result of ``read_for`` for reuse by multiple readers."""
        df = self.read_for(name, batch)
        return materialize(df, name) if self.folders(name) else df

    def read_since(self, name: str, start: datetime) -> DataFrame:
        """Read the rows at or after ``start`` from a table partitioned by day, pruning earlier partitions."""
        if not self._layouts[name].time:
            raise ValueError(f"The table {name} is not partitioned by day.")
        return self._layouts[name].scan(
            self.spark, self._schemas[name], self.folders(name), start
        )

    def read_from_version(self, name: str, version: int) -> DataFrame:
        """Read at least the rows written in ``version`` or later, even if superseded. Older folders are not listed."""
        managed = [
            folder
            for folder in self._folders.get(name, [])
            if folder.startswith(f"{name}/")
        ]
        return self._scan(
            name,
            [
                self._path(folder)
                for folder in managed
                if folder >= _folder_prefix(name, version)
            ],
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Stage an append to a table and return the written rows."""
        return self._stage(name, df, older=self._folders.get(name, []))

    def revise(self, name: str, df: DataFrame) -> DataFrame:
        """Stage an upsert that replaces all rows with matching keys, and return the written rows."""
        if not self._layouts[name].keys:
            raise ValueError(f"The table {name} has no key.")
        return self._stage(name, df, older=self._folders.get(name, []))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a full overwrite of a table and return the written rows."""
        return self._stage(name, df, older=[])

    def replace_where(self, name: str, condition: Column, df: DataFrame) -> None:
        """Stage an overwrite of the rows matching ``condition`` in an unkeyed table. Only affected folders change."""
        if self._layouts[name].keys:
            raise ValueError(f"The table {name} is changed by key.")
        scans = {
            folder: self._scan(name, [self._path(folder)])
            for folder in self._folders.get(name, [])
        }
        unchanged = [
            folder for folder, scan in scans.items() if scan.filter(condition).isEmpty()
        ]
        retained = (
            scan.filter(~condition.eqNullSafe(True))
            for folder, scan in scans.items()
            if folder not in unchanged
        )
        self._stage(
            name,
            reduce(DataFrame.union, retained, self._shaped(name, df)),
            older=unchanged,
        )

    def take_over(self, name: str) -> bool:
        """Stage a copy of a table's external folder in the table's layout. Return whether it had such a folder."""
        folders = self._folders.get(name, [])
        if not (folders and _is_external_folder(folders[0])):
            return False
        self._stage(
            name,
            self._layouts[name].gather(self._scan(name, folders[:1])),
            older=[],
            newer=folders[1:],
        )
        return True

    def commit(self) -> None:
        """Atomically publish all staged changes and ``counters``."""
        for name in self._folders:
            while len(self._folders[name]) > MAX_FOLDERS:
                self._merge(name)
        manifest = json.dumps(
            {"tables": self._folders, "counters": self.counters}, indent=1
        )
        files.write_bytes_atomically(
            self.spark, self._manifest_path(self.version + 1), manifest.encode()
        )
        self.version += 1

    def _stage(
        self, name: str, df: DataFrame, older: Sequence[str], newer: Sequence[str] = ()
    ) -> DataFrame:
        folder = _folder_prefix(name, self.version + 1) + uuid.uuid4().hex
        self._layouts[name].write(self._shaped(name, df), self._path(folder))
        self._folders[name] = [*older, folder, *newer]
        return self._scan(name, [self._path(folder)])

    def _merge(self, name: str) -> None:
        folders = self._folders[name]
        paths = self.folders(name)
        to_compact = select_folders_to_compact(
            [files.size(self.spark, path) for path in paths]
        )
        compacted_df = self._layouts[name].gather(
            self._current(name, paths[to_compact])
        )
        self._stage(
            name, compacted_df, folders[: to_compact.start], folders[to_compact.stop :]
        )

    def _current(
        self, name: str, paths: list[str], lookup_keys: Keys | None = None
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_keys.select(df) if lookup_keys else df

        keys = list(self._layouts[name].keys)
        within = self._layouts[name].within
        if not keys or len(paths) < 2:
            return filter_by_keys(self._scan(name, paths))
        scans = [
            self._scan(name, [path]).withColumn("revision", F.lit(index))
            for index, path in enumerate(paths)
        ]
        all_revisions, updates = (
            filter_by_keys(reduce(DataFrame.union, scans[start:])) for start in (0, 1)
        )
        # The oldest folder is usually the largest. It supersedes no rows, so its keys need not be aggregated.
        latest_revisions = updates.groupBy(*keys).agg(F.max("revision").alias("newest"))

        def join_latest_revisions(df: DataFrame) -> DataFrame:
            return (
                skew_join(df, latest_revisions, keys, within, "left")
                if within
                else df.join(latest_revisions, keys, "left")
            )

        # With one row per key per folder, the updates give a tight upper bound on the keys' size without a shuffle.
        upper_bound_df = (
            latest_revisions if within else updates.select(*keys, "revision")
        )
        if lookup_keys or not self._oldest_dominates(paths):
            joined = join_latest_revisions(all_revisions)
        elif fits_broadcast(upper_bound_df):
            joined = all_revisions.join(F.broadcast(latest_revisions), keys, "left")
        else:
            updated_key_filter = KeyFilter.of(
                upper_bound_df.select(keys), upper_bound_df.count()
            )
            possibly_updated = join_latest_revisions(
                updated_key_filter.passing(scans[0]).union(updates)
            )
            joined = possibly_updated.unionByName(
                updated_key_filter.failing(scans[0]), allowMissingColumns=True
            )
        return joined.filter("revision = coalesce(newest, 0)").select(
            all_revisions.drop("revision").columns
        )

    def _oldest_dominates(self, paths: list[str]) -> bool:
        sizes = (files.size(self.spark, path) for path in paths)
        oldest_size = next(sizes)
        return oldest_size >= LARGE_FOLDER_BYTES and oldest_size >= _MIN_LEAD * sum(
            sizes
        )

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        return self._layouts[name].scan(self.spark, self._schemas[name], paths)

    def _shaped(self, name: str, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self._schemas[name]))

    def _path(self, folder: str) -> str:
        return folder if _is_external_folder(folder) else f"{self.root}/{folder}"

    def _newest_version(self) -> int:
        """Find the latest manifest version by exponential search. Versions are consecutive, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}.json"


def _is_external_folder(folder: str) -> bool:
    """Return whether a manifest entry is external (a full URI) rather than managed (relative to the root)."""
    return ":" in folder


def _folder_prefix(name: str, version: int) -> str:
    return f"{name}/{version:08d}-"


def select_folders_to_compact(sizes: Sequence[int]) -> slice:
    """Select the adjacent folders with the lowest cost per folder saved, preferring those meeting the growth factor."""

    def compaction_cost(candidate: slice) -> tuple[bool, float]:
        input_sizes = sizes[candidate]
        return sum(input_sizes) < _MIN_GROWTH_FACTOR * max(input_sizes), sum(
            input_sizes
        ) / (len(input_sizes) - 1)

    return min(
        (slice(first, last + 1) for first, last in combinations(range(len(sizes)), 2)),
        key=compaction_cost,
    )


@dataclass(frozen=True)
class OutputTable:
    """A single keyed table, such as a report, backed by a ``TableSet`` under ``folder/name``."""

    spark: SparkSession
    folder: str
    name: str
    schema: str

    def upsert(self, df: DataFrame, counters: Mapping[str, int] | None = None) -> None:
        """Upsert ``df``, replacing all rows with matching keys. This operation is idempotent.

        If given, ``counters`` replaces the table's counters in the same commit.
        """
        tables = self._open()
        tables.revise(_REVISIONS, df)
        if counters is not None:
            tables.counters = dict(counters)
        tables.commit()

    def counters(self) -> dict[str, int]:
        """Return the counters most recently passed to ``upsert``."""
        return self._open().counters

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._open().read(_REVISIONS)

    def read_for(self, batch: DataFrame) -> DataFrame:
        """Read the current rows that match a batch. See ``TableSet.read_for``."""
        return self._open().read_for(_REVISIONS, batch)

    def folders(self) -> list[str]:
        """Return the table's folder paths, oldest first."""
        return self._open().folders(_REVISIONS)

    def _open(self) -> TableSet:
        root = f"{self.folder}/{self.name}"
        layouts = {_REVISIONS: LAYOUTS[self.name]}
        return TableSet(self.spark, root, {_REVISIONS: self.schema}, layouts=layouts)
