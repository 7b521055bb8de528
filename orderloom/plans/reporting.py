"""Reporting jobs for the order rollup, expiry value schedule and metric samples."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderloom.operators import expiry, logs
from orderloom.operators.dimensions import dim_provider
from orderloom.operators.reports import build_daily_order_rollup
from orderloom.plans.loading import (
    read_appointments_between,
    ensure_appointments_partitioned,
)
from orderloom.plans.store import Store
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import Rules
from orderloom.sources.readers import Sources

logger = logging.getLogger(__name__)

ORDER_ROLLUP = "daily_order_rollup"
METRIC_SAMPLES = "metric_samples"


@dataclass(frozen=True)
class MetricLoadResult:
    """Counts of samples written and of lines skipped for a missing host or timestamp."""

    samples: int
    unreadable_lines: int


def refresh_order_rollup(
    sources: Sources, store: Store, rules: Rules, trailing_days: int | None = None
) -> int:
    """Publish the rollup of all orders, or of those created in the last `trailing_days`."""
    start_date = (
        None if trailing_days is None else rules.as_of - timedelta(trailing_days)
    )
    providers = dim_provider(sources["provider"], rules)
    rollup = build_daily_order_rollup(sources["order_doc"], providers, start_date)
    return store[ORDER_ROLLUP].replace(rollup, {"as_of": rules.as_of.isoformat()})


def build_expiry_value_schedule(
    sources: Sources, store: Store, rules: Rules
) -> DataFrame:
    """Compute the order value expiring on each upcoming day, without a stored expiry fact.

    Only services within the retention period affect the result, so only their year partitions
    are scanned. The partitioned event table is built first if needed.
    """
    ensure_appointments_partitioned(sources, store)
    events = read_appointments_between(
        store, rules.as_of - timedelta(rules.retention_days), rules.as_of
    )
    last_services = expiry.last_service(sources["order_line"], events, rules)
    return expiry.compute_expiry_value_schedule(
        Warehouse(sources, rules).open_orders, last_services, rules
    )


def load_metric_logs(host_log: DataFrame, store: Store) -> MetricLoadResult:
    """Parse metric log lines and publish the samples. Malformed lines are counted and skipped."""
    observation = Observation()
    is_valid = F.isnotnull("ts")
    lines = logs.parse_log_timestamps(host_log, "metrics").distinct()
    lines = lines.observe(observation, F.count_if(~is_valid).alias("lines"))
    sample_count = store[METRIC_SAMPLES].replace(
        logs.metric_samples(lines.filter(is_valid))
    )
    result = MetricLoadResult(sample_count, observation.get["lines"])
    logger.info("Metric logs: %s", result)
    return result
