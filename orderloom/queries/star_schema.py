"""Dimensions, facts and KPIs, computed on demand from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import calendar
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources


def easter_sunday(spark: SparkSession, location: str) -> DataFrame:
    """Compute Easter Sunday for each batch's due year. All movable holidays derive from it."""
    batches = Sources(spark, location)["order_intake"]
    batch_years = batches.select(
        "order_intakeid", F.year("invoice_print_date").alias("jahr")
    )
    return batch_years.withColumn("easter_sunday", calendar.easter_sunday("jahr"))


def dim_service_type(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the service types used by providers, with an automatic processing flag."""
    return Warehouse.over(spark, location, rules).dim_service_type


def dim_provider(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return providers with tier, source system and whether their orders need manual sorting."""
    return Warehouse.over(spark, location, rules).dim_provider


def dim_invoice_insurer(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return insurer invoices with status label, age and age bucket."""
    return Warehouse.over(spark, location, rules).dim_invoice_insurer


def fact_order_intake(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return usable batches with cleaned dates, date keys and data quality flags."""
    return Warehouse.over(spark, location, rules).fact_order_intake


def fact_order(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return orders with cleaned dates, channel, status and validity."""
    return Warehouse.over(spark, location, rules).fact_order


def fact_invoice_provider(spark: SparkSession, location: str) -> DataFrame:
    """Return provider invoices with their order count and gross amount per order."""
    return Warehouse.over(spark, location).fact_invoice_provider


def last_service(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest service date and service event count for each order."""
    return Warehouse.over(spark, location, rules).last_service


def fact_expiry_calculation(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each open order's expiry date without storing the result."""
    return Warehouse.over(spark, location, rules).fact_expiry_calculation


def batch_capture_ledger(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute expected manual workload and finished, returned and scanned order counts per batch."""
    return Warehouse.over(spark, location, rules).batch_capture_ledger


def kpi_order_sorting(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count received orders, top-tier orders and orders needing manual sorting per intake date."""
    return Warehouse.over(spark, location, rules).kpi_order_sorting


def kpi_order_sorting_basis(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return batches from the last three months and why each does or does not need sorting."""
    return Warehouse.over(spark, location, rules).kpi_order_sorting_basis


def kpi_order_intake(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute intake KPIs E1 and E2 for each of the last 30 working days."""
    return Warehouse.over(spark, location, rules).kpi_order_intake


def kpi_capture_status(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the backlog ledger aggregated by due date."""
    return Warehouse.over(spark, location, rules).kpi_capture_status


def kpi_scanning(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute scan backlog KPIs S1 to S3."""
    return Warehouse.over(spark, location, rules).kpi_scanning


def kpi_capture(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute capture backlog KPIs D0 to D3."""
    return Warehouse.over(spark, location, rules).kpi_capture


def kpi_expiry(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count orders that expire this month, are critical, or have already expired."""
    return Warehouse.over(spark, location, rules).kpi_expiry


def kpi_expiry_detail(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group orders within 30 days of expiry by provider and status, listing the most urgent IDs."""
    return Warehouse.over(spark, location, rules).kpi_expiry_detail


def kpi_controlling(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the value and count of unconfirmed insurer invoices (KPIs C1 and C2) by age."""
    return Warehouse.over(spark, location, rules).kpi_controlling


def kpi_dashboard(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    stored_expiry: DataFrame | None = None,
) -> DataFrame:
    """Return the intake, scan and capture backlog, expiry and open invoice KPIs in a single row.

    If `stored_expiry` is provided, the service events are not read.
    """
    return Warehouse(Sources(spark, location), rules, stored_expiry).kpi_dashboard
