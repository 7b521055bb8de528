"""Streaming jobs that process all available files and return their output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.store import SYNCED_ORDERS, Store
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources
from orderloom.streaming import hosts, orders


def stream_order_sync(spark: SparkSession, location: str) -> DataFrame:
    """Merge a stream of export files into the order table."""
    store = Store.temporary(spark, "order-sync")
    orders.start_order_sync(Sources(spark, location), store).awaitTermination()
    return store[SYNCED_ORDERS].read().drop("sync_action")


def stream_expiry_fact(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each open order's last service and expiry dates from a stream of service events."""
    store = Store.temporary(spark, "live-expiry")
    orders.start_expiry(Sources(spark, location), store, rules).awaitTermination()
    return store[orders.LIVE_EXPIRY].read()


def stream_order_sorting(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the order sorting KPIs from a stream of intake batches."""
    store = Store.temporary(spark, "live-sorting")
    orders.start_order_sorting(
        Sources(spark, location), store, rules
    ).awaitTermination()
    return store[orders.LIVE_SORTING].read()


def stream_capture_status(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the backlog ledger from the intake batch and order streams."""
    store = Store.temporary(spark, "live-capture")
    orders.start_capture_status(
        Sources(spark, location), store, rules
    ).awaitTermination()
    return store[orders.LIVE_CAPTURE_STATUS].read()


def stream_host_metrics_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the log stream into hourly statistics per host and metric."""
    store = Store.temporary(spark, "hourly-metrics")
    hosts.start_hourly_metrics(Sources(spark, location), store).awaitTermination()
    hourly_metrics = store[hosts.HOURLY_METRICS].read()
    return hourly_metrics.select(
        "host",
        "metric",
        "hour_start",
        "samples",
        "min_value",
        "mean_value",
        "max_value",
    )


def stream_alert_cooldown(spark: SparkSession, location: str) -> DataFrame:
    """Apply cooldowns to alert requests in arrival order and return the sent alerts."""
    store = Store.temporary(spark, "alerts")
    hosts.start_alert_cooldown(Sources(spark, location), store).awaitTermination()
    return store[hosts.SENT_ALERTS].read()


def monitor_and_alert(spark: SparkSession, location: str) -> DataFrame:
    """Monitor CPU load and memory usage on all hosts and return the alert log."""
    store = Store.temporary(spark, "monitor")
    hosts.start_monitor(Sources(spark, location), store).awaitTermination()
    return store[hosts.MONITOR_ALERTS].read()


def stream_redact_logs(spark: SparkSession, location: str) -> DataFrame:
    """Forward the log stream with credentials redacted and addresses masked."""
    store = Store.temporary(spark, "scrubbed")
    hosts.start_scrubbing(Sources(spark, location), store).awaitTermination()
    return hosts.read_scrubbed_logs(store)
