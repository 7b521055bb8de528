"""End-to-end jobs that load, sync, refresh and validate a warehouse."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import changes, quality
from orderloom.operators.expiry import summarize_expiry
from orderloom.operators.shaping import union_by_name
from orderloom.plans import (
    bi_views,
    deployment,
    expiry,
    loading,
    reporting,
    sync,
    validation,
)
from orderloom.plans.store import (
    FACT_EXPIRY,
    KPI_HISTORY,
    QUARANTINE,
    SYNCED_ORDERS,
    Store,
)
from orderloom.queries.inputs import create_store_with_history
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources
from orderloom.sources.schemas import EXPORT_TEXT_COLUMNS, ORDER_COLUMNS
from orderloom.sources.scratch import Scratch


def load_sources(spark: SparkSession, location: str) -> DataFrame:
    """Load the sources into flat warehouse tables and compare the row counts."""
    return loading.load_sources(
        Sources(spark, location), Store.temporary(spark, "load")
    )


def partition_appointments(spark: SparkSession, location: str) -> DataFrame:
    """Partition service events by year, cluster by order line and summarize each partition."""
    store = Store.temporary(spark, "layout")
    loading.partition_appointments(Sources(spark, location)["appointment"], store)
    return loading.summarize_partitions(store)


def build_warehouse(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deploy the star schema and return the row count of each object published to SQL clients."""
    store = Store.temporary(spark, "warehouse")
    deployment.deploy(Sources(spark, location), store, rules)
    return deployment.list_published_objects(store)


def publish_bi_layer(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish BI views and calendar functions to a new database and compute control totals in SQL."""
    store = create_store_with_history(spark, location, "reports")
    database = f"reports_{uuid4().hex}"
    warehouse = deployment.deploy(Sources(spark, location), store, rules, database)
    return bi_views.compute_control_totals(warehouse, database)


def refresh_expiry(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute and store the expiry fact table."""
    store = Store.temporary(spark, "expiry")
    expiry.refresh_expiry(Sources(spark, location), store, rules)
    return store[FACT_EXPIRY].read()


def serve_expiry_fact(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare an expiry fact table materialized a week earlier with the live one, by status."""
    sources = Sources(spark, location)
    store = Store.temporary(spark, "expiry")
    expiry.refresh_expiry(
        sources, store, replace(rules, as_of=rules.as_of - timedelta(weeks=1))
    )
    combined_facts = union_by_name(
        expiry.get_expiry_fact(sources, rules, fact_store).withColumn(
            "read_mode", F.lit(read_mode)
        )
        for read_mode, fact_store in (("stored", store), ("live", None))
    )
    return summarize_expiry(combined_facts, "read_mode", "expiry_status", "fact_as_of")


def expiry_value_schedule(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the billed and unbilled order value expiring on each upcoming day."""
    store = Store.temporary(spark, "schedule")
    return reporting.build_expiry_value_schedule(Sources(spark, location), store, rules)


def load_order_export(spark: SparkSession, location: str) -> DataFrame:
    """Parse the nightly text export and return accepted and quarantined changes with their values."""
    store = Store.temporary(spark, "export")
    sync.load_order_export(Sources(spark, location)["order_export"], store)
    loaded_changes = union_by_name(
        store[table_name].read() for table_name in (sync.ACCEPTED_CHANGES, QUARANTINE)
    )
    return loaded_changes.select(
        "change_id", "export_date", "order_id", *EXPORT_TEXT_COLUMNS, "reject_reason"
    )


def daily_sync(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the nightly sync and return each order with its sync action and expiry date."""
    store = Store.temporary(spark, "sync")
    sync.daily_sync(Sources(spark, location), store, rules)
    orders = store[SYNCED_ORDERS].read().select(*ORDER_COLUMNS, "sync_action")
    expiry_dates = store[FACT_EXPIRY].read().select("order_id", "expired_at")
    return orders.join(expiry_dates, "order_id", "left")


def daily_cycle(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the full nightly pipeline and return the KPI history."""
    store = create_store_with_history(spark, location, "cycle")
    sync.daily_cycle(Sources(spark, location), store, rules)
    return store[KPI_HISTORY].read()


def daily_order_rollup(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store order count, net value and mean processing days per creation date and provider tier."""
    store = Store.temporary(spark, "rollup")
    reporting.refresh_order_rollup(Sources(spark, location), store, rules)
    return store[reporting.ORDER_ROLLUP].read()


def sync_run_report(spark: SparkSession, location: str) -> DataFrame:
    """Report volume, duplicates, rejected rows and outages for the nightly exports."""
    return changes.build_sync_run_report(
        changes.convert_export(Sources(spark, location)["order_export"])
    )


def order_change_history(spark: SparkSession, location: str) -> DataFrame:
    """Build an audit trail of changed orders with each version's validity period and changes."""
    sources = Sources(spark, location)
    accepted_changes = changes.accepted_changes(
        changes.convert_export(sources["order_export"])
    )
    materialized_changes = Scratch(spark, "changes").save(accepted_changes).rows
    return changes.build_order_change_history(
        sources["order_doc"], materialized_changes
    )


def reconcile_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile orders with the source system by month to show what remains to be synced."""
    sources = Sources(spark, location)
    current_orders = changes.apply_order_export(
        sources["order_doc"], sources["order_export"]
    )
    return quality.reconcile_orders(current_orders, sources["order_doc"])


def validate_migration(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check the keys and dates used by KPIs for nulls, orphaned references and implausible values."""
    store = Store.temporary(spark, "checks")
    return validation.validate_migration(Sources(spark, location), store, rules)


def validate_warehouse(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store the expiry fact table and KPI history, then run the acceptance checks on them."""
    store = create_store_with_history(spark, location, "checks")
    expiry.refresh_expiry(Sources(spark, location), store, rules)
    return validation.validate_warehouse(store, rules)
