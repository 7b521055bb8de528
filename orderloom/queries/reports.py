"""Drill-downs and BI reports on providers, expiry, invoices and the order process."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import (
    backlog,
    blind_spots,
    controlling,
    expiry,
    lineage,
    process,
    reports,
    workload,
)
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources


def holidays(spark: SparkSession, location: str) -> DataFrame:
    """Count service events on each public holiday, for all years with service events."""
    return reports.count_holiday_services(Sources(spark, location)["appointment"])


def provider_tier_analysis(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare order count and net value between the top provider tier and all other providers."""
    warehouse = Warehouse.over(spark, location, rules)
    return reports.compare_provider_tiers(
        warehouse.sources["order_doc"], warehouse.dim_provider
    )


def auto_processing_candidates(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each order as eligible for automatic processing, or report the rule that excludes it."""
    warehouse = Warehouse.over(spark, location, rules)
    return reports.classify_auto_processing_candidates(
        warehouse.sources["order_doc"], warehouse.dim_provider, rules
    )


def provider_workload(spark: SparkSession, location: str) -> DataFrame:
    """Count each provider's total orders, active orders and orders pending scan or capture."""
    sources = Sources(spark, location)
    return reports.compute_provider_workload(sources["provider"], sources["order_doc"])


def provider_scorecard(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize intake, backlog, valid orders, expiry risk and gross invoiced amount per provider."""
    return Warehouse.over(spark, location, rules).provider_scorecard


def status_distribution(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per expiry status, order status and sorting category as a sanity check."""
    warehouse = Warehouse.over(spark, location, rules)
    return reports.compute_status_distribution(
        {
            "expiry_status": warehouse.fact_expiry,
            "order_status": warehouse.fact_order,
            "sorting_category": warehouse.dim_provider,
        }
    )


def approx_customers_served(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct orders and customers served, per month and overall."""
    sources = Sources(spark, location)
    return reports.estimate_customers_served(
        sources["appointment"], sources["order_line"], sources["order_doc"], rules
    )


def event_detail(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unexpired and recently expired service events with their count per order."""
    sources = Sources(spark, location)
    return expiry.build_event_detail(
        sources["appointment"], sources["order_line"], rules
    )


def expiry_outlook(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count open orders per traffic-light status, based on time to expiry."""
    return expiry.compute_expiry_outlook(
        Warehouse.over(spark, location, rules).fact_expiry, rules
    )


def expiry_worklist(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each provider's orders that expire within 20 working days, most urgent first."""
    warehouse = Warehouse.over(spark, location, rules)
    return expiry.build_expiry_worklist(
        warehouse.unexpired_orders, warehouse.sources["order_doc"], rules
    )


def expiry_kpi_replay(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute daily expiry KPIs from service events over the history retention period."""
    warehouse = Warehouse.over(spark, location, rules)
    order_lines = warehouse.sources["order_line"]
    events = warehouse.sources["appointment"]
    start_date = rules.months_back(rules.history_months)
    return expiry.replay_expiry_kpis(
        warehouse.open_orders, order_lines, events, start_date, rules
    )


def invoice_ageing_by_counterparty(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate unconfirmed insurer invoices by payer and age to prioritize follow-up."""
    invoices = Warehouse.over(spark, location, rules).unconfirmed_invoices
    return controlling.aggregate_invoice_ageing_by_counterparty(invoices)


def backlog_gross_estimate(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the gross value of the capture backlog for each upcoming due date."""
    warehouse = Warehouse.over(spark, location, rules)
    return backlog.backlog_gross_estimate(
        warehouse.coming_status, warehouse.fact_invoice_provider, rules
    )


def working_days_between(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each order's lead time from creation to capture, in working days."""
    return process.compute_capture_lead_times(
        Sources(spark, location)["order_doc"], rules
    )


def stage_backlog_daily(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the scan and capture backlogs at the end of each working day."""
    return process.compute_daily_stage_backlog(
        Sources(spark, location)["order_doc"], rules
    )


def stage_bottlenecks(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the distribution of working days between creation, scan and capture, per channel."""
    return process.compute_stage_duration_stats(
        Sources(spark, location)["order_doc"], rules
    )


def process_variants(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the observed sequences of order creation, scan, capture and due date."""
    return process.compute_process_variants(
        Sources(spark, location)["order_doc"], rules
    )


def approx_processing_percentiles(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50 and p90 time to capture for each provider."""
    return process.estimate_processing_percentiles(
        Sources(spark, location)["order_doc"], rules
    )


def order_correction_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each correction to its original order, flagging cycles and dangling references."""
    return lineage.resolve_correction_chains(Sources(spark, location)["order_doc"])


def order_version_families(spark: SparkSession, location: str) -> DataFrame:
    """Group versions of the same order and count the active versions in each group."""
    return lineage.find_version_families(Sources(spark, location)["order_doc"])


def working_day_throughput(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count orders created, scanned, captured and due on each day of the working-day calendar."""
    warehouse = Warehouse.over(spark, location, rules)
    orders = warehouse.sources["order_doc"]
    return process.working_day_throughput(warehouse.dim_working_days, orders, rules)


def capacity_outlook(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate whether recent scan and capture throughput can meet each upcoming due date."""
    warehouse = Warehouse.over(spark, location, rules)
    batches = warehouse.fact_order_intake
    providers = warehouse.dim_provider
    orders = warehouse.sources["order_doc"]
    payers = warehouse.sources["counterparty"]
    return process.compute_capacity_outlook(batches, providers, orders, payers, rules)


def volume_spike_simulation(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    volumes: Sequence[int] = workload.VOLUME_PERCENTAGES,
    daily_capacity: int | None = None,
) -> DataFrame:
    """Simulate wait times and missed due dates for higher volumes at a fixed daily capacity."""
    orders = Sources(spark, location)["order_doc"]
    return workload.simulate_volume_spikes(orders, rules, volumes, daily_capacity)


def unmatched_orders(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active orders that match no batch, with the reason. The backlog KPIs omit these."""
    warehouse = Warehouse.over(spark, location, rules)
    orders = warehouse.sources["order_doc"]
    providers = warehouse.sources["provider"]
    return blind_spots.find_unmatched_orders(
        orders, warehouse.fact_order_intake, providers, rules
    )


def duplicate_batches(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find likely duplicate batch entries and pair each with its original batch."""
    return blind_spots.find_duplicate_batches(
        Warehouse.over(spark, location, rules).fact_order_intake
    )


def import_error_report(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize failed imports and blocked order value per channel and month."""
    sources = Sources(spark, location)
    return blind_spots.import_error_report(
        sources["order_doc"], sources["importfehler"], rules
    )
