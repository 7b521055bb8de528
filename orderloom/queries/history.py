"""Queries that analyze and maintain the KPI history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import dashboard, history
from orderloom.plans import history as jobs
from orderloom.plans.store import KPI_HISTORY
from orderloom.plans.warehouse import Warehouse
from orderloom.queries.inputs import read_snapshots, create_store_with_history
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch

# The daily snapshot is written in the morning and updated at this time.
AFTERNOON_RUN_TIME = time(14)


def history_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in the daily KPI snapshots."""
    return history.find_history_gaps(Sources(spark, location)["kpi_historie"])


def history_trends(spark: SparkSession, location: str) -> DataFrame:
    """Compute the day-over-day change, seven-day moving average and recency of each KPI."""
    return history.history_trends(read_snapshots(spark, location))


def kpi_week_over_week(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each KPI on the last working day with its value a week earlier."""
    return history.compare_kpis_week_over_week(read_snapshots(spark, location), rules)


def kpi_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compute KPI drift between the warehouse and the legacy system during their parallel run."""
    return history.compute_kpi_drift(
        read_snapshots(spark, location, history.LEGACY_ORIGIN),
        read_snapshots(spark, location),
    )


def dashboard_status(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored snapshot with formatted numbers, backlog status and status colour."""
    return dashboard.dashboard_status(read_snapshots(spark, location))


def snapshot_kpis(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the morning snapshot and its afternoon update, then return the KPI history."""
    store = create_store_with_history(spark, location, "snapshot")
    afternoon_rules = replace(
        rules, run_at=datetime.combine(rules.as_of, AFTERNOON_RUN_TIME)
    )
    with Scratch(spark, "dashboard") as scratch:
        dashboard_df = scratch.save(
            Warehouse.over(spark, location, rules).kpi_dashboard
        ).rows
        for run_rules in (rules, afternoon_rules):
            jobs.snapshot_kpis(dashboard_df, store, run_rules)
    return store[KPI_HISTORY].read()


def cleanup_history(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the history retention period and summarize the deleted and retained rows."""
    store = create_store_with_history(spark, location, "cleanup")
    cleanup_result = jobs.cleanup_history(store, rules)
    retained_snapshots = store[KPI_HISTORY].read()
    return retained_snapshots.agg(
        F.lit(cleanup_result.cutoff).alias("cutoff"),
        F.lit(cleanup_result.deleted_rows).cast("bigint").alias("deleted_rows"),
        F.count("*").alias("kept_rows"),
        F.min("snapshot_date").alias("oldest_snapshot"),
        F.max("snapshot_date").alias("newest_snapshot"),
    )


def backfill_history(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill the history from legacy snapshots and return it with the outcome for each date."""
    store = create_store_with_history(spark, location, "backfill")
    legacy_snapshots = read_snapshots(spark, location, history.LEGACY_ORIGIN)
    backfill_result = jobs.backfill_history(legacy_snapshots, store, rules)
    legacy_dates = legacy_snapshots.select(
        "snapshot_date", F.lit(True).alias("offered")
    )
    outcome = (
        F.when(F.col("snapshot_date").isin(backfill_result.conflicts), "conflict")
        .when(F.col("offered"), "imported")
        .otherwise("kept")
    )
    history_df = store[KPI_HISTORY].read().join(legacy_dates, "snapshot_date", "left")
    return history_df.withColumn("outcome", outcome).drop("offered")
