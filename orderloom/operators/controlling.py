"""Controlling KPIs for insurer invoices that have been sent but not confirmed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import safe_divide, coalesce_zero
from orderloom.operators.dimensions import dim_invoice_insurer, get_invoice_age_buckets
from orderloom.rules import Rules


def unconfirmed_invoices(
    invoice: DataFrame, valid_orders: DataFrame, rules: Rules
) -> DataFrame:
    """Return unconfirmed original invoices that bill a valid order or an extra line item.

    The payer of an invoice is the lowest `counterparty_id` among its valid orders.
    """
    invoice_payers = valid_orders.groupBy("invoice_insurer_id").agg(
        F.min("counterparty_id").alias("counterparty_id"),
        F.lit(True).alias("has_orders"),
    )
    has_extra_lines = (F.array_size("zusatzposition") > 0).alias("has_extra_lines")
    unconfirmed = dim_invoice_insurer(invoice, rules, has_extra_lines).filter(
        (F.col("status") == rules.unconfirmed_invoice_status)
        & (F.col("istdeleted") == 0)
        & (F.col("correction_id") == 0)
    )
    return unconfirmed.join(invoice_payers, "invoice_insurer_id", "left").filter(
        F.col("has_orders") | F.col("has_extra_lines")
    )


def kpi_controlling(invoices: DataFrame, rules: Rules) -> DataFrame:
    """Compute C1 (net amount) and C2 (count) of `unconfirmed_invoices`, in total and by age."""
    bucket_conditions = {
        re.sub(r"\W", "_", label.lower()): F.col("altersgruppe") == label
        for label in get_invoice_age_buckets(rules)
    }
    amount = F.col("net_amount")
    return invoices.agg(
        F.sum(amount).alias("c1_nettosumme_unbestaetigte_kr"),
        F.count("*").alias("c2_count_unbestaetigte_kr"),
        F.count("*").alias("count_unbestaetigte_kr"),
        *(
            F.sum(F.when(in_bucket, amount).otherwise(0)).alias(f"summe_{name}")
            for name, in_bucket in bucket_conditions.items()
        ),
        *(
            F.count_if(in_bucket).alias(f"count_{name}")
            for name, in_bucket in bucket_conditions.items()
        ),
        safe_divide(F.sum(amount), F.count(amount)).alias("durchschnitt_pro_invoice"),
        F.avg("days_old").alias("durchschnittliches_alter"),
        F.min("invoice_date").alias("aelteste_invoice"),
        F.max("invoice_date").alias("neueste_invoice"),
    )


def aggregate_invoice_ageing_by_counterparty(invoices: DataFrame) -> DataFrame:
    """Aggregate `unconfirmed_invoices` by payer and age bucket."""
    return invoices.groupBy("counterparty_id", "altersgruppe").agg(
        F.count("*").alias("count_invoices"),
        F.sum(coalesce_zero("net_amount")).alias("net_sum"),
        F.max("days_old").alias("max_days_old"),
    )
