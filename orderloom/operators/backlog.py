"""Backlog KPIs: expected manual work compared with orders already scanned, captured or returned.

A slot is the join key between batches and orders, and every batch counts all orders in its slot.
Rows are aggregated per slot first to avoid a many-to-many join of batches and individual orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    to_indicator,
    safe_divide,
    sum_or_zero,
    coalesce_zero,
)
from orderloom.operators.facts import is_electronic, is_finished, is_active, is_original
from orderloom.operators.intake import SLOT_KEY_COLUMNS, assign_order_slots
from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import lookup_join
from orderloom.rules import Rules

ORDER_COUNTS = ("fertig", "returned", "gescans", "electronic")

# Placeholder offset for due dates on non-working days; negated before the reporting date.
OFF_CALENDAR = 999


def _filter_valid_due_dates(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("invoice_print_date_fehlerhaft") == 0)


def _order_indicators(
    order_doc: DataFrame, counterparty: DataFrame, rules: Rules
) -> DataFrame:
    """Return each order's slot key and a 0/1 indicator for each of the `ORDER_COUNTS`."""
    retail_accounts = counterparty.filter(
        F.col("account_class") == rules.retail_account_class
    )
    is_retail = (
        F.col("counterparty_id")
        == retail_accounts.agg(F.min("counterparty_id")).scalar()
    )
    customer_invoice_id = F.col("invoice_customer_id")
    insurer_invoice_id = F.col("invoice_insurer_id")
    invoice_id = F.when(is_retail, customer_invoice_id).otherwise(insurer_invoice_id)
    orders = assign_order_slots(order_doc).withColumn(
        "billable", ~invoice_id.eqNullSafe(rules.not_billable_invoice_id)
    )
    is_billable = F.col("billable")
    return orders.select(
        *SLOT_KEY_COLUMNS,
        "scan_date",
        "capture_date",
        to_indicator(is_finished() & is_billable).alias("fertig"),
        to_indicator((F.col("deleted") == 1) & is_original()).alias("returned"),
        to_indicator(
            is_active() & F.col("import_type").isin(*rules.scanned_import_types)
        ).alias("gescans"),
        to_indicator(
            is_active() & is_original() & is_billable & is_electronic(rules)
        ).alias("electronic"),
    )


def _is_manual_work() -> Column:
    return (F.col("must_be_manually_sorted") == 1) & (coalesce_zero("electronic") == 0)


def _select_provider_flags(providers: DataFrame) -> DataFrame:
    return providers.select("provider_id", "is_sentinel", "must_be_manually_sorted")


def batch_capture_ledger(
    batches: DataFrame,
    providers: DataFrame,
    order_doc: DataFrame,
    counterparty: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return the expected manual work and finished, returned and scanned counts per batch."""
    order_counts = (
        _order_indicators(order_doc, counterparty, rules)
        .groupBy(*SLOT_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in ORDER_COUNTS))
    )
    enriched_batches = lookup_join(
        _filter_valid_due_dates(batches),
        _select_provider_flags(providers),
        "provider_id",
        "inner",
    )
    return lookup_join(enriched_batches, order_counts, SLOT_KEY_COLUMNS).select(
        "order_intakeid",
        "provider_id",
        "intake_date",
        "invoice_print_date",
        "count_orders",
        "is_sentinel",
        F.when(_is_manual_work(), F.col("count_orders"))
        .otherwise(0)
        .alias("manual_capture"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("fertig", "returned", "gescans")
        ),
    )


def slot_totals(
    batches: DataFrame,
    order_doc: DataFrame,
    counterparty: DataFrame,
    rules: Rules,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate batch totals, order totals and any `extra_aggs` per slot in a single shuffle.

    Inputs may be streaming DataFrames.
    """
    valid_batches = _filter_valid_due_dates(batches).select(
        *SLOT_KEY_COLUMNS, "count_orders", "intake_date"
    )
    return (
        union_by_name(
            [valid_batches, _order_indicators(order_doc, counterparty, rules)]
        )
        .groupBy(*SLOT_KEY_COLUMNS)
        .agg(
            F.count("count_orders").alias("batches"),
            sum_or_zero("count_orders").alias("announced"),
            F.min("intake_date").alias("first_intake"),
            F.max("intake_date").alias("last_intake"),
            *(sum_or_zero(name).alias(name) for name in ORDER_COUNTS),
            *extra_aggs,
        )
    )


def filter_manual_slots(slots: DataFrame, providers: DataFrame) -> DataFrame:
    """Filter `slot_totals` to slots whose batches require manual scanning and capture."""
    enriched_slots = slots.filter(F.col("batches") > 0).join(
        _select_provider_flags(providers), "provider_id"
    )
    return enriched_slots.filter(_is_manual_work())


def slot_ledger(slots: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the equivalent of `batch_capture_ledger` summed per slot, with backlog balances.

    Orders of batches exempt from manual work are also subtracted, so a balance can be negative.
    """
    manual_count = F.when(_is_manual_work(), F.col("announced")).otherwise(0)
    finished_count, returned_count, scanned_count = (
        F.col("batches") * F.col(name) for name in ("fertig", "returned", "gescans")
    )
    # A provider has at most one slot per plausible date, so the join key is not skewed.
    enriched_slots = slots.filter(F.col("batches") > 0).join(
        _select_provider_flags(providers), "provider_id"
    )
    return enriched_slots.select(
        *SLOT_KEY_COLUMNS,
        "first_intake",
        "last_intake",
        F.col("announced").alias("eingang"),
        (F.col("announced") * F.col("is_sentinel")).alias("of_which_sentinel"),
        manual_count.alias("manual_capture"),
        finished_count.alias("fertig"),
        returned_count.alias("returned"),
        (manual_count - returned_count - finished_count).alias("rest"),
        (manual_count - returned_count - scanned_count).alias("pending_scan"),
    )


def kpi_capture_status(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate `slot_ledger` by due date, adding the working-day offset from `rules.as_of`."""
    measure_columns = ledger.drop(
        *SLOT_KEY_COLUMNS, "first_intake", "last_intake"
    ).columns
    due_date = F.col("invoice_print_date")
    calendar = rules.calendar
    offset = (
        F.when(
            calendar.is_working_day("invoice_print_date"),
            calendar.offset_from("invoice_print_date", rules.as_of),
        )
        .when(due_date < rules.as_of, -OFF_CALENDAR)
        .when(due_date == rules.as_of, 0)
        .otherwise(OFF_CALENDAR)
    )
    daily_totals = ledger.groupBy(due_date).agg(
        F.min("first_intake").alias("from_date"),
        F.nullif(F.max("last_intake"), F.min("first_intake")).alias("to_date"),
        *(F.sum(name).alias(name) for name in measure_columns),
    )
    return daily_totals.withColumn("working_days_relative", offset)


def _filter_upcoming(capture_status: DataFrame, rules: Rules) -> DataFrame:
    return capture_status.filter(F.col("invoice_print_date") >= rules.as_of)


def _net_balance(column: str, start_offset: int, end_offset: int) -> Column:
    """Sum `column` over an inclusive range of working-day offsets.

    Only the total is clamped at 0, so daily surpluses and shortfalls cancel out.
    """
    in_range = F.col("working_days_relative").between(start_offset, end_offset)
    return F.greatest(sum_or_zero(column, in_range), F.lit(0))


def _scan_measures(rules: Rules) -> list[Column]:
    has_future_backlog = (F.col("invoice_print_date") > rules.as_of) & (
        F.col("pending_scan") > 0
    )
    return [
        _net_balance("pending_scan", 1, 3).alias("s1_naechste_3_tage"),
        _net_balance("pending_scan", 1, 6).alias("s2_naechste_6_tage"),
        sum_or_zero("pending_scan", has_future_backlog).alias("s3_gesamt"),
    ]


def _capture_measures() -> list[Column]:
    return [
        _net_balance("rest", 0, 0).alias("d0_heute"),
        _net_balance("rest", 0, 2).alias("d1_naechste_3_tage"),
        _net_balance("rest", 0, 5).alias("d2_naechste_6_tage"),
        sum_or_zero("rest", F.col("rest") > 0).alias("d3_gesamt"),
        _reserved("estimated_gross_sum", "decimal(18,2)"),
    ]


def _reserved(name: str, data_type: str) -> Column:
    """Return a zero-valued placeholder column that BI reports depend on."""
    return F.lit(0).cast(data_type).alias(name)


def kpi_scanning(capture_status: DataFrame, rules: Rules) -> DataFrame:
    """Compute S1 to S3: the scan backlog for the next 3 and 6 working days and all future dates."""
    return _filter_upcoming(capture_status, rules).agg(
        *_scan_measures(rules),
        _reserved("erster_tag_mit_backlog", "int"),
        _reserved("count_tage_mit_backlog", "int"),
    )


def kpi_capture(capture_status: DataFrame, rules: Rules) -> DataFrame:
    """Compute D0 to D3: the capture backlog today, within 3 and 6 working days, and in total."""
    return _filter_upcoming(capture_status, rules).agg(
        *_capture_measures(), _reserved("durchschnitt_pro_order", "decimal(18,2)")
    )


def scan_and_capture_backlog(capture_status: DataFrame, rules: Rules) -> DataFrame:
    """Compute S1 to S3 and D0 to D3 in a single pass over the ledger."""
    return _filter_upcoming(capture_status, rules).agg(
        *_scan_measures(rules), *_capture_measures()
    )


def backlog_gross_estimate(
    capture_status: DataFrame, invoices: DataFrame, rules: Rules
) -> DataFrame:
    """Value the capture backlog of each upcoming due date at the mean gross per invoiced order."""
    mean_gross = invoices.filter(F.col("count_orders") > 0).agg(
        coalesce_zero(safe_divide(F.sum("gross_amount"), F.sum("count_orders")))
    )
    backlog = _filter_upcoming(capture_status, rules).select(
        "invoice_print_date",
        F.greatest("rest", F.lit(0)).alias("open_orders"),
        mean_gross.scalar().alias("durchschnitt_pro_order"),
    )
    return backlog.withColumn(
        "estimated_gross_sum", F.col("open_orders") * F.col("durchschnitt_pro_order")
    )
