"""Reports based on database host logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import cooldown, logs
from orderloom.plans import reporting
from orderloom.plans.store import Store
from orderloom.queries.inputs import read_metric_lines
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch


def _read_host_log(spark: SparkSession, location: str) -> DataFrame:
    return Sources(spark, location)["host_log"]


def redact_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate log records, redact credentials and escape HTML."""
    return logs.redact_log_records(_read_host_log(spark, location).distinct())


def load_metric_logs(spark: SparkSession, location: str) -> DataFrame:
    """Parse KEY=value host log lines and store them as typed metric samples."""
    store = Store.temporary(spark, "metrics")
    reporting.load_metric_logs(_read_host_log(spark, location), store)
    return store[reporting.METRIC_SAMPLES].read()


def threshold_breaches(
    spark: SparkSession,
    location: str,
    limits: Sequence[logs.MetricThreshold] = logs.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find samples that breach the CPU load, memory usage or cache hit threshold."""
    return (
        logs.find_threshold_breaches(read_metric_lines(spark, location), limits)
        .drop("text")
        .distinct()
    )


def daily_health_check(spark: SparkSession, location: str) -> DataFrame:
    """Rate load, memory, cache and availability as green, yellow or red per host and day."""
    return logs.compute_daily_health(
        logs.metric_samples(read_metric_lines(spark, location))
    )


def host_outages(spark: SparkSession, location: str) -> DataFrame:
    """Detect intervals during which a host reported its database as down."""
    return logs.detect_host_outages(
        logs.extract_metric_lines(_read_host_log(spark, location))
    )


def server_error_digest(spark: SparkSession, location: str) -> DataFrame:
    """Group server warnings and errors by message pattern, with credentials redacted."""
    return logs.summarize_server_errors(_read_host_log(spark, location))


def alert_cooldown(
    spark: SparkSession,
    location: str,
    cooldowns: cooldown.CooldownPolicy = cooldown.CooldownPolicy(),
) -> DataFrame:
    """Mark each alert request as sent or suppressed by an earlier alert's cooldown."""
    # The requests are read twice, so materialize them to avoid rescanning and reparsing the logs.
    requests = Scratch(spark, "requests").save(
        logs.parse_alert_requests(_read_host_log(spark, location))
    )
    return cooldown.apply_alert_cooldown(requests.rows, cooldowns)


def top_statements(spark: SparkSession, location: str, count: int = 10) -> DataFrame:
    """Return the slowest database statements by mean duration."""
    return logs.get_slowest_statements(
        logs.statement_calls(_read_host_log(spark, location)), count
    )


def approx_statement_latency(spark: SparkSession, location: str) -> DataFrame:
    """Compute the slow call count and approximate p50, p95 and p99 latency per host."""
    return logs.compute_statement_latency(
        logs.statement_calls(_read_host_log(spark, location))
    )
