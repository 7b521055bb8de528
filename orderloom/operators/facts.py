"""Fact tables of the star schema: batches, orders and provider invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    format_code,
    to_indicator,
    map_codes_to_labels,
    safe_divide,
    coalesce_zero,
)
from orderloom.functions.dates import (
    clean_date,
    clean_date_key,
    extract_date,
    is_in_valid_range,
)
from orderloom.rules import Rules

# Display names of the order intake channels, keyed by import type.
IMPORT_TYPE_LABELS = {
    0: "Manual",
    1: "Scan",
    2: "Correction",
    3: "Legacy",
    4: "Channel_B",
    5: "Historic",
    6: "Channel_C",
    7: "Channel_D",
}


def has_provider() -> Column:
    """Check for a valid provider ID. IDs of 0 and below are placeholders."""
    return F.col("provider_id") > 0


def is_active() -> Column:
    """Check that the row is not soft-deleted. A null flag is neither deleted nor active."""
    return F.col("deleted") == 0


def is_original() -> Column:
    """Check that the order is not a correction of another order."""
    return F.col("correction_id").isNull() | (F.col("correction_id") == 0)


def is_finished() -> Column:
    """Check that the order is active, original and fully captured."""
    return is_active() & (F.col("in_progress") == 0) & is_original()


def is_electronic(rules: Rules) -> Column:
    """Check that the order came through an electronic channel, which needs no manual sorting."""
    return F.col("import_type").isin(*rules.electronic_import_types)


def fact_order_intake(order_intake: DataFrame, rules: Rules) -> DataFrame:
    """Return non-empty batches that have a provider, with cleaned dates and date quality flags."""
    date_cols = ("intake_date", "invoice_print_date")
    valid_batches = order_intake.filter(
        (F.col("count_orders") > 0) & F.col("provider_id").isNotNull()
    )
    return valid_batches.select(
        "order_intakeid",
        "provider_id",
        "count_orders",
        *(clean_date(name, rules).alias(name) for name in date_cols),
        *(clean_date_key(name, rules).alias(f"{name}_key") for name in date_cols),
        *(
            to_indicator(~is_in_valid_range(name, rules)).alias(f"{name}_fehlerhaft")
            for name in date_cols
        ),
        F.datediff(
            extract_date("invoice_print_date"), extract_date("intake_date")
        ).alias("tage_zwischen_eingang_und_druck"),
    )


def valid_orders(order_doc: DataFrame, import_errors: DataFrame) -> DataFrame:
    """Return the raw rows of the orders that `fact_order` marks as valid.

    Unlike a filter on that flag, these predicates are pushed down to the scan.
    """
    finished = order_doc.filter(has_provider() & is_finished())
    return finished.join(import_errors.distinct(), "order_id", "left_anti")


def fact_order(
    order_doc: DataFrame, import_errors: DataFrame, rules: Rules
) -> DataFrame:
    """Return all orders that have a provider, with cleaned dates, channel, status and validity."""
    failed_imports = import_errors.distinct().withColumn("import_failed", F.lit(True))
    is_correction = F.col("correction_id") > 0
    is_replacement = F.col("order_id_deleted") > 0
    status = (
        F.when(F.col("deleted") == 1, "Deleted")
        .when(is_replacement, "Hat deleted Version")
        .when(is_correction, "Correction")
        .when(F.col("in_progress") == 1, "In progress")
        .when(F.col("exported") == 1, "exported")
        .otherwise("Aktiv")
    )
    unknown_channel = format_code("Unknown (", "import_type", ")")
    orders = order_doc.filter(has_provider()).join(failed_imports, "order_id", "left")
    return orders.select(
        "order_id",
        "provider_id",
        "customer_id",
        "counterparty_id",
        "invoice_provider_id",
        "invoice_insurer_id",
        "invoice_customer_id",
        clean_date("payout_date", rules).alias("payout_date"),
        clean_date("capture_date", rules).alias("capture_date"),
        clean_date_key("payout_date", rules).alias("auszahlungsdate_key"),
        clean_date_key("capture_date", rules).alias("capture_date_key"),
        "import_type",
        map_codes_to_labels("import_type", IMPORT_TYPE_LABELS, unknown_channel).alias(
            "import_type_label"
        ),
        "exported",
        "in_progress",
        "deleted",
        coalesce_zero("correction_id").alias("correction_id"),
        to_indicator(is_correction).alias("is_correction"),
        "altid",
        "order_id_deleted",
        to_indicator(is_replacement).alias("has_deleted_version"),
        status.alias("order_status"),
        to_indicator(is_finished() & F.col("import_failed").isNull()).alias(
            "is_gueltiges_order"
        ),
    )


def filter_provider_invoices(invoice: DataFrame) -> DataFrame:
    """Return provider invoices with a positive gross amount."""
    return invoice.filter(
        (F.col("kind") == "provider") & (F.col("gross_amount") > 0)
    ).select(
        F.col("invoice_id").alias("invoice_provider_id"), "provider_id", "gross_amount"
    )


def fact_invoice_provider(invoice: DataFrame, order_doc: DataFrame) -> DataFrame:
    """Return provider invoices with their active original order count and mean gross per order."""
    order_counts = (
        order_doc.filter(is_active() & is_original())
        .groupBy("invoice_provider_id")
        .count()
    )
    return (
        filter_provider_invoices(invoice)
        .join(order_counts, "invoice_provider_id", "left")
        .select(
            "invoice_provider_id",
            "provider_id",
            "gross_amount",
            coalesce_zero("count").alias("count_orders"),
            coalesce_zero(safe_divide("gross_amount", "count")).alias(
                "durchschnitt_pro_order"
            ),
        )
    )
