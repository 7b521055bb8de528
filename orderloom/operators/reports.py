"""Reports for BI clients on providers, orders and services.

Orders are pre-aggregated per provider before joining the provider table, so high-volume
providers do not skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    MONEY_SUM,
    safe_divide,
    sum_or_zero,
    coalesce_zero,
)
from orderloom.functions.dates import extract_date, timestamp_ntz_lit
from orderloom.operators.dimensions import explode_holidays
from orderloom.operators.expiry import filter_rendered_services
from orderloom.operators.facts import has_provider, is_electronic, is_active
from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import lookup_join
from orderloom.rules import Rules
from orderloom.sources.literals import create_literal_df

# HyperLogLog sketches with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def _provider_tier() -> Column:
    is_sentinel = F.col("is_sentinel")
    return (
        F.when(is_sentinel == 1, "Sentinel")
        .when(is_sentinel == 0, "Standard")
        .otherwise("Unknown")
    )


def build_daily_order_rollup(
    order_doc: DataFrame, providers: DataFrame, since: date | None = None
) -> DataFrame:
    """Aggregate order count, net amount and mean processing days by creation date and provider tier."""
    orders = order_doc.filter(has_provider())
    if since is not None:
        orders = orders.filter(F.col("erstellt_am") >= timestamp_ntz_lit(since))
    per_provider = orders.groupBy(
        "provider_id", extract_date("erstellt_am").alias("datum")
    ).agg(
        F.count("*").alias("orders"),
        F.sum("net_amount").alias("net"),
        F.sum("bearbeitungszeit_tage").alias("days"),
        F.count("bearbeitungszeit_tage").alias("timed"),
    )
    return (
        per_provider.join(
            providers.select("provider_id", "is_sentinel"), "provider_id", "left"
        )
        .groupBy("datum", _provider_tier().alias("provider_group"))
        .agg(
            F.sum("orders").alias("count_orders"),
            F.sum("net").cast(MONEY_SUM).alias("gesamtwert"),
            safe_divide(F.sum("days"), F.sum("timed")).alias("avg_bearbeitungszeit"),
        )
    )


def compare_provider_tiers(order_doc: DataFrame, providers: DataFrame) -> DataFrame:
    """Compare order count and net amount between the top tier and all other known providers."""
    return (
        order_doc.filter(has_provider())
        .groupBy("provider_id")
        .agg(F.count("*").alias("orders"), F.sum("net_amount").alias("net"))
        .join(providers.select("provider_id", "is_sentinel"), "provider_id")
        .groupBy(_provider_tier().alias("provider_typ"))
        .agg(
            F.sum("orders").alias("count_orders"),
            F.sum("net").cast(MONEY_SUM).alias("gesamtwert"),
        )
    )


def classify_auto_processing_candidates(
    order_doc: DataFrame, providers: DataFrame, rules: Rules
) -> DataFrame:
    """Label each order with the first rule that excludes it from automatic processing, if any."""
    status = (
        F.when(F.col("sorting_category") == "Automatic", "ServiceType ausgeschlossen")
        .when(F.col("has_source_system") == 1, "SourceSystem vorhanden")
        .when(is_electronic(rules), "Bereits elektronisch")
        .otherwise("Auto-Processing möglich")
    )
    return lookup_join(
        order_doc.filter(has_provider()), providers, "provider_id", "inner"
    ).select("order_id", "order_number", status.alias("auto_processing_status"))


def compute_provider_workload(provider: DataFrame, order_doc: DataFrame) -> DataFrame:
    """Count each provider's total orders, active orders, and those pending scan or capture."""
    measures = {
        "order_count": F.count("*"),
        "active_orders": F.count_if(is_active()),
        "not_scanned": F.count_if(is_active() & F.isnull("scan_date")),
        "not_captured": F.count_if(is_active() & F.isnull("capture_date")),
    }
    counts = order_doc.groupBy("provider_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return provider.join(counts, "provider_id", "left").select(
        "provider_id",
        "company_name",
        *(coalesce_zero(name).alias(name) for name in measures),
    )


def provider_scorecard(
    providers: DataFrame,
    batches: DataFrame,
    ledger: DataFrame,
    valid_orders: DataFrame,
    expiry: DataFrame,
    invoices: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return one row per provider with its intake, backlog, valid orders, expiry risk and invoices.

    The fact tables are unioned and aggregated once to avoid join fan-out.
    """
    indicator = F.lit(1)
    facts = union_by_name(
        [
            batches.select("provider_id", "count_orders"),
            ledger.filter(F.col("invoice_print_date") >= rules.as_of).select(
                "provider_id", "rest"
            ),
            valid_orders.select("provider_id", indicator.alias("valid"), "net_amount"),
            expiry.filter(
                F.col("days_until_expiry").between(0, rules.warning_days)
            ).select("provider_id", indicator.alias("expiring")),
            invoices.select("provider_id", "gross_amount"),
        ]
    )
    measures = {
        "batches": F.count("count_orders"),
        "announced_orders": F.sum("count_orders"),
        "open_capture": F.greatest(F.sum("rest"), F.lit(0)),
        "valid_orders": F.count("valid"),
        "valid_net": F.sum("net_amount"),
        "expiring_30_days": F.count("expiring"),
        "invoiced_gross": F.sum("gross_amount"),
    }
    totals = facts.groupBy("provider_id").agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return providers.join(totals, "provider_id", "left").select(
        "provider_id",
        "company_name",
        "sorting_category",
        *(coalesce_zero(name).alias(name) for name in measures),
    )


def compute_status_distribution(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per value of each named column and rank the values by descending frequency."""
    values = union_by_name(
        df.select(F.lit(column).alias("subject"), F.col(column).alias("category"))
        for column, df in dfs_by_column.items()
    )
    rank_window = Window.partitionBy("subject").orderBy(F.desc("row_count"), "category")
    return (
        values.groupBy("subject", "category")
        .agg(F.count("*").alias("row_count"))
        .withColumn("size_rank", F.row_number().over(rank_window))
    )


def count_holiday_services(appointment: DataFrame) -> DataFrame:
    """Count the services on each holiday, for every year that has services."""
    per_day = appointment.groupBy(extract_date("datum").alias("day")).count()
    return (
        explode_holidays(per_day.withColumn("jahr", F.year("day")))
        .groupBy("jahr", "holiday", "datum")
        .agg(sum_or_zero("count", F.col("day") == F.col("datum")).alias("appointments"))
    )


def estimate_customers_served(
    appointment: DataFrame, order_line: DataFrame, order_doc: DataFrame, rules: Rules
) -> DataFrame:
    """Count services and estimate distinct orders and customers, per month and overall.

    The overall row merges the monthly HyperLogLog sketches to avoid a second pass over the data.
    """
    month = F.trunc(extract_date("datum"), "month").alias("month")
    per_line = (
        filter_rendered_services(appointment, rules)
        .groupBy("order_line_id", month)
        .count()
    )
    lines_with_customer = lookup_join(
        order_line, order_doc.select("order_id", "customer_id"), "order_id", "inner"
    )
    per_month = (
        per_line.join(lines_with_customer, "order_line_id")
        .groupBy("month")
        .agg(
            F.sum("count").alias("appointments"),
            F.hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )
    periods = F.array(F.substring(F.col("month").cast("string"), 1, 7), F.lit("all"))
    total_placeholder = create_literal_df(
        appointment.sparkSession, [{"period": "all"}], "period string"
    )
    return (
        union_by_name(
            [per_month.withColumn("period", F.explode(periods)), total_placeholder]
        )
        .groupBy("period")
        .agg(
            sum_or_zero("appointments").alias("appointments"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )
