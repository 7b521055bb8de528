"""Data quality checks for unmatched, duplicate and failed records that silently distort KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import safe_divide, sum_or_zero
from orderloom.functions.dates import clean_date, is_midnight
from orderloom.operators.facts import has_provider, is_finished, is_active
from orderloom.operators.intake import SLOT_KEY_COLUMNS
from orderloom.operators.skew import lookup_join
from orderloom.rules import Rules


def find_unmatched_orders(
    order_doc: DataFrame, batches: DataFrame, provider: DataFrame, rules: Rules
) -> DataFrame:
    """Return active orders that match no batch, so processing them never reduces the backlog.

    `reason` is the first failed check. 'time_of_day' means the batch exists, but the order does
    not match it because its payout time is not midnight.
    """
    active_orders = order_doc.filter(is_active()).withColumn(
        "invoice_print_date", clean_date("payout_date", rules)
    )
    known_providers = provider.select("provider_id", F.lit(True).alias("known"))
    batch_slots = (
        batches.select(*SLOT_KEY_COLUMNS)
        .distinct()
        .withColumn("announced", F.lit(True))
    )
    reason = (
        F.when(F.isnull("known"), "unknown_provider")
        .when(F.isnull("payout_date"), "no_due_date")
        .when(F.isnull("invoice_print_date"), "implausible_due_date")
        .when(F.isnull("announced"), "no_batch")
        .when(~is_midnight("payout_date"), "time_of_day")
    )
    return (
        lookup_join(
            lookup_join(active_orders, known_providers, "provider_id"),
            batch_slots,
            SLOT_KEY_COLUMNS,
        )
        .select(
            "order_id",
            "provider_id",
            "payout_date",
            "net_amount",
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )


def find_duplicate_batches(batches: DataFrame) -> DataFrame:
    """Return likely duplicate batches, each of which inflates intake and backlog by its count.

    Duplicates share the provider, both dates and the order count. The lowest id is the original.
    """
    dedup_columns = ["provider_id", "intake_date", "invoice_print_date", "count_orders"]
    non_null_batches = batches.select("order_intakeid", *dedup_columns).dropna()
    duplicate_groups = (
        non_null_batches.groupBy(*dedup_columns)
        .agg(
            F.min("order_intakeid").alias("original_id"), F.count("*").alias("entries")
        )
        .filter(F.col("entries") > 1)
    )
    return (
        lookup_join(non_null_batches, duplicate_groups, dedup_columns, "inner")
        .filter(F.col("order_intakeid") != F.col("original_id"))
        .select("order_intakeid", "original_id", *dedup_columns, "entries")
    )


def import_error_report(
    order_doc: DataFrame, import_errors: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate failed imports by import type and creation month.

    `blocked_net` is the net amount of orders that are invalid only because of an import error,
    and are therefore excluded from expiry monitoring.
    """
    error_counts = import_errors.groupBy("order_id").agg(F.count("*").alias("attempts"))
    created_month = F.trunc(clean_date("erstellt_am", rules), "month").alias(
        "created_month"
    )
    return (
        order_doc.filter(has_provider())
        .join(error_counts, "order_id", "left")
        .groupBy("import_type", created_month)
        .agg(
            F.count("*").alias("count_orders"),
            F.count("attempts").alias("failed_orders"),
            sum_or_zero("attempts").alias("failed_attempts"),
            safe_divide(F.count("attempts"), F.count("*")).alias("failure_share"),
            sum_or_zero("net_amount", F.isnotnull("attempts") & is_finished()).alias(
                "blocked_net"
            ),
        )
    )
