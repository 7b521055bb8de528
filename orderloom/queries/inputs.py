"""Input helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import history, logs
from orderloom.operators.skew import repartition_if_few_files
from orderloom.plans.history import create_history
from orderloom.plans.store import Store
from orderloom.sources.readers import Sources


def read_snapshots(
    spark: SparkSession, location: str, origin: str = history.WAREHOUSE_ORIGIN
) -> DataFrame:
    """Read the KPI snapshots produced by the `origin` system."""
    return history.filter_snapshots_by_origin(
        Sources(spark, location)["kpi_historie"], origin
    )


def create_store_with_history(spark: SparkSession, location: str, label: str) -> Store:
    """Create a temporary store and seed its KPI history with the existing warehouse snapshots."""
    store = Store.temporary(spark, label)
    create_history(store, read_snapshots(spark, location))
    return store


def read_metric_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read well-formed metric lines from all hosts, repartitioning if needed to parse in parallel."""
    return logs.extract_metric_lines(
        repartition_if_few_files(Sources(spark, location)["host_log"])
    )
