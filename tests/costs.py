"""Capture Spark input and shuffle metrics for a block of code from the event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """Metrics aggregated over all tasks, and the physical plans of all queries."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_rows_read_by_a_task: int = 0
    most_bytes_returned_by_a_task: int = 0
    plans: list[str] = field(default_factory=list)

    def add(self, event: dict) -> None:
        if event["Event"].endswith("SQLExecutionStart"):
            self.plans.append(event["physicalPlanDescription"])
        elif metrics := event.get("Task Metrics"):
            records_read = metrics["Input Metrics"]["Records Read"]
            shuffle_write = metrics["Shuffle Write Metrics"]
            self.read_rows += records_read
            self.most_rows_read_by_a_task = max(
                self.most_rows_read_by_a_task, records_read
            )
            self.most_bytes_returned_by_a_task = max(
                self.most_bytes_returned_by_a_task, metrics["Result Size"]
            )
            self.shuffled_rows += shuffle_write["Shuffle Records Written"]
            self.shuffled_bytes += shuffle_write["Shuffle Bytes Written"]


@contextmanager
def measured(spark, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to `folder`, which must be empty. The yielded metrics are populated when the block exits."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with open(folder / "events", encoding="utf-8") as event_log:
        for line in event_log:
            metrics.add(json.loads(line))
