"""Collect task input and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TaskMetrics:
    rows_read: int
    rows_shuffled: int
    most_shuffled_to_a_task: int


def collect_task_metrics(spark: SparkSession, job: Callable[[], object]) -> TaskMetrics:
    """Run `job` and return the input and shuffle record counts of its tasks."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = get_log_size()
    job()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        lines = log_file.read(get_log_size() - start_offset).splitlines()
    task_end_prefix = b'{"Event":"SparkListenerTaskEnd"'
    task_end_events = (
        json.loads(line) for line in lines if line.startswith(task_end_prefix)
    )
    task_metrics = [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
    return TaskMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
    )
