"""Nightly pipeline: ingest order changes, refresh expiry, then store and validate daily KPIs.

Every stage publishes atomically and is idempotent, so an interrupted job can simply be
rerun.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataQualityError
from orderloom.operators import changes
from orderloom.operators.shaping import union_by_name
from orderloom.plans.deployment import get_current_sources, open_warehouse
from orderloom.plans.expiry import update_expiry
from orderloom.plans.history import cleanup_history, snapshot_kpis
from orderloom.plans.store import (
    QUARANTINE,
    SYNCED_ORDERS,
    JobRun,
    Store,
    run_concurrently,
)
from orderloom.plans.validation import get_failed_checks, validate_warehouse
from orderloom.rules import Rules
from orderloom.sources.readers import Sources
from orderloom.sources.tables import cluster_by_key, filter_by_keys

ACCEPTED_CHANGES = "order_changes"
DASHBOARD = "kpi_dashboard"


@dataclass(frozen=True)
class ExportLoadResult:
    """Counts of distinct, accepted and rejected changes in an export."""

    changes: int
    accepted: int
    rejected: int


def load_order_export(export: DataFrame, store: Store) -> ExportLoadResult:
    """Quarantine the export's malformed changes and store the valid ones.

    Accepted changes are published only if accepted plus rejected counts reconcile with the export.
    """
    converted_df = changes.convert_export(export)
    change_count, rejected_count = run_concurrently(
        store.spark,
        export.select("change_id").distinct().count,
        lambda: store[QUARANTINE].upsert(
            changes.rejected_changes(converted_df), ["change_id"]
        ),
    )

    def validate_change_count(accepted: DataFrame) -> None:
        if accepted.count() + rejected_count != change_count:
            raise DataQualityError("Export rows that share a change id are not copies")

    valid_df = changes.accepted_changes(converted_df).distinct()
    accepted_count = store[ACCEPTED_CHANGES].replace(
        valid_df, check=validate_change_count
    )
    return ExportLoadResult(change_count, accepted_count, rejected_count)


def merge_orders(
    initial_orders: DataFrame, accepted: DataFrame, store: Store
) -> dict[str, int]:
    """Upsert changes into the synced order table, seeded from `initial_orders` on the first run.

    The merge is published only if order IDs are unique and row counts reconcile. The initial load
    validates all IDs. Later runs validate only changed IDs, and total counts need no shuffle.
    """
    table = store[SYNCED_ORDERS]
    merge_keys = ["order_id"]
    is_initial_load = not table.exists()
    before = (
        changes.initial_order_snapshot(initial_orders)
        if is_initial_load
        else table.read()
    )
    changed_ids = accepted.select(*merge_keys).distinct()

    def filter_affected_orders(orders: DataFrame) -> DataFrame:
        return (
            orders
            if is_initial_load
            else filter_by_keys(orders, changed_ids, merge_keys)
        )

    existing_df = filter_affected_orders(before)
    counts: dict[str, int] = {}

    def validate_merge(after: DataFrame) -> None:
        reconciliation_df = _reconcile_merge(
            existing_df, changed_ids, filter_affected_orders(after)
        )
        counts["rows_before"], counts["rows_after"], merge_metrics = run_concurrently(
            store.spark, before.count, after.count, reconciliation_df.first
        )
        counts.update(merge_metrics.asDict())
        expected_count = counts["rows_before"] + counts["inserts"]
        if counts["repeated_ids"] or counts["rows_after"] != expected_count:
            raise DataQualityError(f"The merged order table does not add up: {counts}")

    if is_initial_load:
        merged_df = changes.merge_changes(existing_df, accepted)
        table.replace(cluster_by_key(merged_df, merge_keys), check=validate_merge)
    else:
        table.upsert(
            changes.get_latest_changes(existing_df, accepted),
            merge_keys,
            check=validate_merge,
        )
    return counts


def _reconcile_merge(
    before: DataFrame, accepted: DataFrame, after: DataFrame
) -> DataFrame:
    sides = {"before": before, "changed": accepted, "after": after}
    counts_by_order = (
        union_by_name(
            df.select("order_id", F.lit(side).alias("side"))
            for side, df in sides.items()
        )
        .groupBy("order_id")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    return counts_by_order.agg(
        F.count_if((F.col("before") == 0) & (F.col("changed") > 0)).alias("inserts"),
        F.count_if(F.col("after") > 1).alias("repeated_ids"),
    )


def daily_sync(
    sources: Sources,
    store: Store,
    rules: Rules,
    incremental: bool = False,
    also_queue: DataFrame | None = None,
) -> None:
    """Convert the export, merge it into the stored orders and refresh the expiry fact."""
    run = store.start_run("daily_sync", rules.as_of)
    _run_sync_stages(sources, store, rules, incremental, also_queue, run)


def _run_sync_stages(
    sources: Sources,
    store: Store,
    rules: Rules,
    incremental: bool,
    also_queue: DataFrame | None,
    run: JobRun,
) -> None:
    with run.stage("convert_export") as counts:
        counts.update(asdict(load_order_export(sources["order_export"], store)))
    with run.stage("merge_orders") as counts:
        counts.update(
            merge_orders(sources["order_doc"], store[ACCEPTED_CHANGES].read(), store)
        )
    with run.stage("refresh_expiry") as counts:
        synced_sources = get_current_sources(sources, store)
        counts.update(
            update_expiry(synced_sources, store, rules, incremental, also_queue)
        )


def daily_cycle(
    sources: Sources,
    store: Store,
    rules: Rules,
    incremental: bool = False,
    also_queue: DataFrame | None = None,
) -> DataFrame:
    """Run the daily sync, dashboard refresh, KPI snapshot, history cleanup and acceptance checks.

    Returns the stored validation report.
    """
    run = store.start_run("daily_cycle", rules.as_of)
    _run_sync_stages(sources, store, rules, incremental, also_queue, run)
    with run.stage("compute_dashboard") as counts:
        warehouse = open_warehouse(store, rules, sources)
        counts["rows"] = store[DASHBOARD].replace(warehouse.kpi_dashboard)
    dashboard = store[DASHBOARD].read()
    with run.stage("snapshot_kpis") as counts:
        counts[snapshot_kpis(dashboard, store, rules).lower()] = 1
    with run.stage("cleanup_history") as counts:
        cleanup = cleanup_history(store, rules)
        counts.update(
            deleted=cleanup.deleted_rows, folders_left=len(cleanup.unused_folders)
        )
    with run.stage("validate") as counts:
        report = validate_warehouse(store, rules, dashboard)
        counts["failed"] = len(get_failed_checks(report))
    return report
