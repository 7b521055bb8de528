"""Streaming queries that maintain the order table, expiry dates and backlog KPIs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import backlog, changes, expiry, facts, intake
from orderloom.operators.skew import lookup_join
from orderloom.plans.store import QUARANTINE, SYNCED_ORDERS, Store, run_concurrently
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import Rules
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import (
    cluster_by_key,
    filter_by_key_range,
    null_safe_filter_join,
    filter_by_keys,
)
from orderloom.streaming.runner import BatchWriter, Pace, start_foreach_batch

LIVE_EXPIRY = "live_expiry"
LIVE_SORTING = "live_order_sorting"
LIVE_SLOTS = "live_slot_totals"
LIVE_CAPTURE_STATUS = "live_capture_status"
OPEN_LINES = "open_order_lines"
ELECTRONIC_SLOTS = "electronic_slots"

# State grows with the data, so use RocksDB to keep it on disk instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_order_sync(
    sources: Sources, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Merge export files into the synced order table as they arrive; quarantine invalid changes."""
    orders = store[SYNCED_ORDERS]
    quarantine = store[QUARANTINE]
    change_stream = changes.convert_export(
        sources.stream("order_export", pace.source_options)
    )
    if not orders.exists():
        orders.replace(
            cluster_by_key(
                changes.initial_order_snapshot(sources["order_doc"]), ["order_id"]
            )
        )
    quarantine.create(change_stream.schema)

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        with Scratch(store.spark, "export") as scratch:
            batch = scratch.save(batch).rows
            accepted = changes.accepted_changes(batch)
            rejected = changes.rejected_changes(batch)
            changed_ids = accepted.select("order_id").distinct()
            affected_orders = filter_by_keys(orders.read(), changed_ids, ["order_id"])
            latest_changes = changes.get_latest_changes(affected_orders, accepted)
            run_concurrently(
                store.spark,
                lambda: writer.upsert(quarantine, rejected, ["change_id"]),
                lambda: writer.upsert(orders, latest_changes, ["order_id"]),
            )

    return start_foreach_batch(change_stream, process_batch, store, "order_sync", pace)


def start_expiry(
    sources: Sources, store: Store, rules: Rules, pace: Pace = Pace()
) -> StreamingQuery:
    """Update each open order's last service date and expiry date as service events arrive."""
    table = store[LIVE_EXPIRY]
    orders = Warehouse(sources, rules).open_orders.select("order_id", "provider_id")
    # Materialize at each startup so that micro-batches do not rescan all orders and lines.
    store[OPEN_LINES].replace(
        lookup_join(sources["order_line"], orders, "order_id", "inner")
    )
    open_lines = store[OPEN_LINES].read()
    events = expiry.filter_rendered_services(
        sources.stream("appointment", pace.source_options), rules
    )
    with_expiry = partial(expiry.with_expiry, rules=rules)

    def aggregate_services(batch: DataFrame) -> DataFrame:
        return expiry.last_service(open_lines, batch, rules, carry=("provider_id",))

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        aggregates = {
            "provider_id": F.max,
            "last_service_date": F.max,
            "event_count": F.sum,
        }
        writer.accumulate(table, aggregate_services(batch), aggregates, with_expiry)

    table.create(with_expiry(aggregate_services(events)).schema)
    return start_foreach_batch(
        events.drop("erstellt_am"), process_batch, store, "expiry", pace
    )


def start_order_sorting(
    sources: Sources, store: Store, rules: Rules, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain running totals of received orders and manual sorting work per intake day."""
    table = store[LIVE_SORTING]
    providers = Warehouse(sources, rules).dim_provider
    store[ELECTRONIC_SLOTS].replace(
        intake.find_electronic_slots(sources["order_doc"], rules)
    )
    electronic_slots = store[ELECTRONIC_SLOTS].read()
    intake_batches = facts.fact_order_intake(
        sources.stream("order_intake", pace.source_options), rules
    )

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        daily_totals = intake.kpi_order_sorting(batch, providers, electronic_slots)
        aggregates = dict.fromkeys(("eingang", "of_which_sentinel", "sorting"), F.sum)
        writer.accumulate(table, daily_totals, aggregates)

    table.create(
        intake.kpi_order_sorting(intake_batches, providers, electronic_slots).schema
    )
    intake_counts = intake_batches.select(
        *intake.SLOT_KEY_COLUMNS, "intake_date", "count_orders"
    )
    return start_foreach_batch(
        intake_counts, process_batch, store, "order_sorting", pace
    )


def start_capture_status(
    sources: Sources, store: Store, rules: Rules, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the backlog ledger from two streams: intake batches and their orders.

    Instead of a stream-stream join, both feed one running aggregate per slot, so either side can
    arrive first. Only the due dates affected by a micro-batch are recomputed.
    """
    slots_table = store[LIVE_SLOTS]
    status_table = store[LIVE_CAPTURE_STATUS]
    providers = Warehouse(sources, rules).dim_provider
    intake_batches = facts.fact_order_intake(
        sources.stream("order_intake", pace.source_options), rules
    )
    orders = sources.stream("order_doc", pace.source_options)
    totals = backlog.slot_totals(intake_batches, orders, sources["counterparty"], rules)

    def compute_capture_status(slot_totals: DataFrame) -> DataFrame:
        return backlog.kpi_capture_status(
            backlog.slot_ledger(slot_totals, providers), rules
        )

    def process_batch(changed_slots: DataFrame, writer: BatchWriter) -> None:
        with Scratch(store.spark, "slots") as scratch:
            # Spark requires a stateful micro-batch to be fully consumed, even on replay.
            changed_slots = scratch.save(changed_slots).rows
            # Changes are concentrated on a few due dates, so the date is the leading key column.
            due_date_key = ["invoice_print_date"]
            writer.upsert(slots_table, changed_slots, [*due_date_key, "provider_id"])
            # Safe to broadcast: at most one row per calendar day, however many slots have changed.
            changed_dates = F.broadcast(changed_slots.select(*due_date_key).distinct())
            slots_in_range = filter_by_key_range(
                slots_table.read(), changed_slots, due_date_key
            )
            writer.upsert(
                status_table,
                compute_capture_status(
                    null_safe_filter_join(slots_in_range, changed_dates, due_date_key)
                ),
                due_date_key,
            )

    slots_table.create(totals.schema)
    status_table.create(compute_capture_status(slots_table.read()).schema)
    with _with_default_settings(store.spark, _ROCKSDB_STATE_CONFIG):
        return start_foreach_batch(
            totals, process_batch, store, "capture_status", pace, "update"
        )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session; a started query retains them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
