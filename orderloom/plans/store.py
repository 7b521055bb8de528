"""Access to the tables and job run log at a warehouse location."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder
from orderloom.sources.scratch import new_scratch_location
from orderloom.sources.tables import VersionedTable

logger = logging.getLogger(__name__)

# Tables shared by multiple jobs.
SYNCED_ORDERS = "synced_orders"
QUARANTINE = "order_quarantine"
FACT_EXPIRY = "fact_expiry"
KPI_HISTORY = "kpi_historie"

# Table properties recording the source location and the last applied change batch.
COPIED_FROM = "copied_from"
APPLIED_BATCH = "applied_batch"

RUN_LOG_SCHEMA = (
    "entry bigint, run_id string, job string, as_of date, stage string, outcome string, "
    "seconds double, counts map<string, bigint>, error string"
)


class Store:
    """A collection of versioned tables at `<location>/<name>`, accessed as `store[name]`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._tables: dict[str, VersionedTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_location(spark, label))

    def __getitem__(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.location}/{name}")
        return self._tables[name]

    def start_run(self, job: str, as_of: date) -> JobRun:
        """Start a job run that records its stages in this store's `run_log`."""
        return JobRun(Folder(self.spark, f"{self.location}/run_log"), job, as_of)

    def run_log(self) -> DataFrame:
        """Read the run log, with one row per completed or failed job stage."""
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(f"{self.location}/run_log")


class JobRun:
    """A single job execution that logs the outcome of each stage when it ends."""

    def __init__(self, log_dir: Folder, job: str, as_of: date):
        self._log = log_dir
        self._identity = {"run_id": uuid4().hex, "job": job, "as_of": as_of.isoformat()}

    @contextmanager
    def stage(self, name: str) -> Iterator[dict[str, int]]:
        """Yield a dict for the stage's row counts. Exceptions are logged and re-raised."""
        counts: dict[str, int] = {}
        start_time = time.monotonic()
        try:
            yield counts
        except Exception as error:
            self._record(name, start_time, counts, outcome="FAILED", error=str(error))
            raise
        self._record(name, start_time, counts, outcome="OK")

    def _record(
        self, stage: str, start_time: float, counts: dict[str, int], **result: str
    ) -> None:
        latest_files = self._log.names("*.json", last=1)
        entry_id = int(latest_files[0].removesuffix(".json")) + 1 if latest_files else 1
        seconds = round(time.monotonic() - start_time, 3)
        record = {
            **self._identity,
            "stage": stage,
            "seconds": seconds,
            "counts": counts,
            **result,
        }
        self._log.create_text(
            f"{entry_id:010d}.json", json.dumps({"entry": entry_id, **record})
        )
        logger.info("%s", record)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
