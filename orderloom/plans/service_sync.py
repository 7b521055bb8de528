"""Apply change logs to the stored order lines, service events and expiry fact.

New entries are first journaled under the next batch number. They are considered applied once
their table is published with that number, and merged once the expiry fact has been refreshed.
This makes the job idempotent: a restart after any failure, or a replay, does only pending work.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataQualityError
from orderloom.operators import service_changes as changes
from orderloom.operators.quality import validate_primary_keys
from orderloom.operators.shaping import union_by_name
from orderloom.plans.deployment import get_current_sources
from orderloom.plans.expiry import (
    service_versions_match,
    refresh_expiry,
    refresh_expiry_incrementally,
)
from orderloom.plans.store import (
    APPLIED_BATCH,
    COPIED_FROM,
    FACT_EXPIRY,
    Store,
    run_concurrently,
)
from orderloom.rules import Rules
from orderloom.sources.readers import Sources
from orderloom.sources.schemas import PRIMARY_KEYS
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import VersionedTable, filter_by_key_range, filter_by_keys

SERVICE_QUEUE = "service_queue"

# All columns of each table, in the clustering order used for rewritten files.
_TABLE_COLUMNS = {
    "order_line": ["order_line_id", "order_id"],
    "appointment": ["datum", "order_line_id", "event_id", "erstellt_am"],
}
_MERGED_BATCH = "merged_batch"


def store_services(sources: Sources, store: Store) -> None:
    """Copy order lines and events into the store, unless already loaded from these sources."""

    def copy_table(name: str) -> None:
        table = store[name]
        if sources.location not in (store.location, table.properties.get(COPIED_FROM)):
            table.replace(sources[name], {COPIED_FROM: sources.location})

    run_concurrently(
        store.spark, *(partial(copy_table, name) for name in _TABLE_COLUMNS)
    )


def sync_service_changes(
    log_location: str,
    sources: Sources,
    store: Store,
    rules: Rules,
    also_queue: DataFrame | None = None,
    changed_orders: DataFrame | None = None,
) -> DataFrame:
    """Apply a change log, recompute affected orders, and return the `diff_expiry_facts` result.

    `log_location` contains `order_line.parquet` and `appointment.parquet`, with the schemas from
    `get_change_log_schema`. Entries are identified by `change_id` and may arrive in any order.
    If a log is malformed or deletes a nonexistent row, the job fails and that table is unchanged.
    See `refresh_expiry_incrementally` for `also_queue` and `changed_orders`.
    """
    spark = store.spark
    run = store.start_run("sync_service_changes", rules.as_of)
    with run.stage("store_services"):
        store_services(sources, store)
        stored_sources = _with_stored_services(sources, store)
        if not store[FACT_EXPIRY].exists():
            refresh_expiry(stored_sources, store, rules)
    previous_fact = store[FACT_EXPIRY].read()
    # If the fact is up to date with the stored tables, only the logged changes need merging.
    queue_is_complete = service_versions_match(stored_sources, store)
    with run.stage("apply_changes") as counts:
        tasks = (
            partial(_apply_change_log, log_location, store, name)
            for name in _TABLE_COLUMNS
        )
        counts.update(zip(_TABLE_COLUMNS, run_concurrently(spark, *tasks)))
    updated_sources = _with_stored_services(sources, store)
    with run.stage("queue_orders") as counts:
        unmerged_changes = (
            _read_unmerged_changes(store, name) for name in _TABLE_COLUMNS
        )
        queue = changes.find_affected_orders(
            *unmerged_changes, updated_sources["order_line"]
        )
        if also_queue is not None:
            queue = queue.union(also_queue.select("order_id").dropna()).distinct()
        counts["orders"] = store[SERVICE_QUEUE].replace(queue)
    with run.stage("merge_expiry") as counts:
        queue = store[SERVICE_QUEUE].read()
        refresh_result = refresh_expiry_incrementally(
            updated_sources, store, rules, queue, changed_orders, queue_is_complete
        )
        counts.update(asdict(refresh_result))
        for name in _TABLE_COLUMNS:
            _journal(store, name).annotate(
                {_MERGED_BATCH: _get_applied_batch(store, name)}
            )
    return changes.diff_expiry_facts(previous_fact, store[FACT_EXPIRY].read())


def _with_stored_services(sources: Sources, store: Store) -> Sources:
    service_tables = {name: store[name].read() for name in _TABLE_COLUMNS}
    return get_current_sources(sources, store).replacing(**service_tables)


def _journal(store: Store, name: str) -> VersionedTable:
    journal = store[f"{name}_journal"]
    journal.create(f"{changes.get_change_log_schema(name)}, batch int")
    return journal


def _get_applied_batch(store: Store, name: str) -> int:
    return store[name].properties.get(APPLIED_BATCH, 0)


def _read_unmerged_changes(store: Store, name: str) -> DataFrame:
    """Read journal entries applied to the table but not yet merged into the expiry fact."""
    entries, properties = _journal(store, name).snapshot()
    first_batch = properties.get(_MERGED_BATCH, 0) + 1
    return entries.filter(
        F.col("batch").between(first_batch, _get_applied_batch(store, name))
    )


def _apply_change_log(folder: str, store: Store, name: str) -> int:
    """Apply a table's new log entries and return their count. Only affected files are rewritten."""
    table = store[name]
    journal = _journal(store, name)
    columns = _TABLE_COLUMNS[name]
    batch = _get_applied_batch(store, name) + 1
    entries = journal.read()
    is_applied = F.col("batch") < batch
    location = f"{folder}/{name}.parquet"
    log_df = store.spark.read.schema(changes.get_change_log_schema(name)).parquet(
        location
    )
    applied_df = filter_by_key_range(entries.filter(is_applied), log_df, ["change_id"])
    with Scratch(store.spark, name) as scratch:
        valid_count = F.count_if(F.col("operation").isin(*changes.OPERATIONS))
        pending = scratch.save(
            log_df.distinct().join(applied_df, "change_id", "left_anti"),
            readable=valid_count,
        )
        if not pending.row_count:
            return 0
        if pending.measures["readable"] < pending.row_count:
            raise DataQualityError(
                f"{location} has operations other than {changes.OPERATIONS}"
            )
        validate_primary_keys({f"{name}.change_id": pending.rows.select("change_id")})

        net_deltas = scratch.save(
            changes.sum_row_deltas(changes.extract_row_images(pending.rows, columns))
        ).rows
        # A single table scan finds the existing rows, their file paths and any key conflicts.
        primary_key = PRIMARY_KEYS.get(name)
        matched_df = filter_by_keys(
            table.read_with_paths(),
            net_deltas,
            [primary_key] if primary_key else columns,
        )
        staged_matches = scratch.save(matched_df).rows
        existing_df = staged_matches.drop("_path").withColumn("copies", F.lit(1))
        negative_count = F.count_if(F.col("copies") < 0)
        merged = scratch.save(
            changes.sum_row_deltas(union_by_name([net_deltas, existing_df])),
            missing=negative_count,
        )
        if missing_count := merged.measures["missing"]:
            raise DataQualityError(
                f"{location} removes {missing_count} row(s) that are not stored"
            )

        batch_entries = pending.rows.withColumn("batch", F.lit(batch))
        journal.upsert(
            batch_entries, ["change_id"], deleted=entries.filter(~is_applied)
        )
        upsert_df = changes.repeated(merged.rows)

        def validate_unique_key(_: DataFrame) -> None:
            if primary_key:
                validate_primary_keys({primary_key: upsert_df.select(primary_key)})

        properties = {APPLIED_BATCH: batch}
        table.upsert(
            upsert_df,
            columns,
            properties,
            validate_unique_key,
            deleted=net_deltas,
            found=staged_matches,
        )
    return pending.row_count
