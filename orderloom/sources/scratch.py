"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the lineage of an iterative job and, unlike cached blocks, the
files survive executor loss.
"""

from __future__ import annotations

import atexit
import tempfile
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without one. It gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="orderloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orderloom/{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns and the sort columns within each file."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


def write_with_metrics(
    rows: DataFrame,
    location: str,
    layout: TableLayout = TableLayout(),
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a new folder and return `row_count` and `metrics` from the same pass."""
    observation = Observation()
    all_metrics = {"row_count": F.count(F.lit(1)), **metrics}
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in all_metrics.items())
    )
    if layout.sort_by:
        observed_df = observed_df.sortWithinPartitions(
            *layout.partition_by, *layout.sort_by
        )
    observed_df.write.partitionBy(*layout.partition_by).parquet(location)
    return observation.get


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    name: str

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]


class Scratch:
    """Storage for one job's intermediate tables.

    As a context manager, it deletes them on exit. Otherwise they remain available to the lazy
    DataFrames that read them until the checkpoint directory's retention policy removes them.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = Folder(spark, new_scratch_location(spark, prefix))

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize `rows` as Parquet and return a table backed by the written files."""
        name = self._folder.reserve()
        location = f"{self._folder.location}/{name}"
        metric_values = write_with_metrics(rows, location, **metrics)
        return MaterializedTable(
            self._spark.read.schema(rows.schema).parquet(location), metric_values, name
        )

    def discard(self, table: MaterializedTable) -> None:
        """Delete an intermediate table. It must no longer be in use."""
        self._folder.release(table.name)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        for name in self._folder.reserved:
            self._folder.release(name)
