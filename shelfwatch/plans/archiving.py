"""Maintenance jobs that keep history reads fast: archive old unchanged captures and migrate external tables."""

from datetime import datetime

from pyspark.sql import functions as F

from shelfwatch.concurrency import run_concurrently
from shelfwatch.operators.history import mark_redundant
from shelfwatch.plans.storing import adopt_history
from shelfwatch.sources.schemas import STORE_TABLES
from shelfwatch.sources.store import TrackerStore
from shelfwatch.sources.workspace import materialize, short_lived_tables


def archive_old_captures(store: TrackerStore, cutoff: datetime) -> int:
    """Move redundant captures older than ``cutoff`` to ``archived_captures`` and return the number moved.

    The first and last capture of each unchanged period are kept, so the compacted history yields the same alerts and
    latest states. Both tables are updated in one atomic commit, so each capture is in exactly one of them even if the
    job fails. The job is idempotent and does not rewrite partitions that contain only newer captures.
    """
    tables = store.open()
    with short_lived_tables(store.spark):
        old_captures = materialize(
            mark_redundant(tables.read("captures"), cutoff), "old-captures"
        )
        if archived_count := old_captures.filter("redundant").count():
            # Record the maximum id first, since its row may be archived.
            adopt_history(tables)
            run_concurrently(
                store.spark,
                lambda: tables.append(
                    "archived_captures", old_captures.filter("redundant")
                ),
                lambda: tables.replace_where(
                    "captures",
                    F.col("captured_at") < cutoff,
                    old_captures.filter("NOT redundant"),
                ),
            )
            tables.commit()
    return archived_count


def migrate_external_tables(store: TrackerStore) -> list[str]:
    """Copy external tables into the store's own layout and return their names.

    Queries that filter by date or product can then skip most of the migrated history too. The store no longer depends
    on the source tables, which are left untouched. No rows are modified, and data the store has already written is not
    rewritten. All copies are published in one atomic commit, so the job is safe to interrupt. It is also idempotent.
    """
    tables = store.open()
    if migrated_names := [name for name in STORE_TABLES if tables.take_over(name)]:
        tables.commit()
    return migrated_names
