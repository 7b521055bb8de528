"""Dimensions of the star schema: calendar, customers, service types, providers and invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    format_code,
    to_indicator,
    map_codes_to_labels,
    coalesce_zero,
)
from orderloom.functions.calendar import (
    EASTER_HOLIDAYS,
    FIXED_HOLIDAYS,
    GREGORIAN_YEARS,
    BusinessCalendar,
    easter_sunday,
    weekday_name,
)
from orderloom.functions.dates import date_key, extract_date, timestamp_ntz_lit
from orderloom.rules import Rules
from orderloom.sources.literals import create_date_range

# Categories that determine whether a provider's orders need manual sorting, in order of precedence.
SORTING_CATEGORIES = ("Automatic", "Sentinel", "SourceSystem", "DoNotCapture", "Manual")

# Display names of the insurer invoice status codes.
INVOICE_STATUS_LABELS = {1: "Neu/Unbestaetigt", 2: "Bestaetigt", 3: "Bezahlt"}

CUSTOMER_CODE_DIGITS = 6


def explode_holidays(years: DataFrame) -> DataFrame:
    """Explode each row into one row per public holiday in its `jahr`, even if two share a date."""
    holiday_dates = {
        name: F.make_date("jahr", F.lit(month), F.lit(day))
        for name, (month, day) in FIXED_HOLIDAYS.items()
    } | {name: F.date_add("easter", offset) for name, offset in EASTER_HOLIDAYS.items()}
    holiday_structs = [
        F.struct(F.lit(name).alias("holiday"), day.alias("datum"))
        for name, day in holiday_dates.items()
    ]
    return (
        years.filter(F.col("jahr").between(*GREGORIAN_YEARS))
        .withColumn("easter", easter_sunday("jahr"))
        .select(*years.columns, F.inline(F.array(*holiday_structs)))
    )


def dim_working_days(
    spark: SparkSession, rules: Rules, calendar: BusinessCalendar | None = None
) -> DataFrame:
    """Build one row per working day, with offsets from the reporting date and to month end."""
    calendar = calendar or rules.calendar
    day, today = F.col("datum"), F.lit(rules.as_of)
    days = create_date_range(spark, calendar.first_day, calendar.last_day, "datum")
    return days.filter(calendar.is_working_day("datum")).select(
        "datum",
        date_key(day).alias("date_key"),
        F.year(day).alias("jahr"),
        F.month(day).alias("monat"),
        F.dayofmonth(day).alias("tag"),
        F.quarter(day).alias("quartal"),
        F.weekofyear(day).alias("kalenderwoche"),
        weekday_name(day).alias("wochentag"),
        F.dayofweek(day).alias("wochentag_nr"),
        calendar.number("datum").alias("working_days_nr"),
        calendar.offset_from("datum", rules.as_of).alias(
            "working_days_relative_to_today"
        ),
        to_indicator(day < today).alias("is_vergangen"),
        to_indicator(day == today).alias("is_heute"),
        to_indicator(day > today).alias("is_zukunft"),
        F.last_day(day).alias("monatsende"),
        to_indicator(day == F.last_day(day)).alias("is_monatsende"),
        calendar.between("datum", "last_day(datum)").alias("working_days_to_month_end"),
    )


def dim_customer(customer: DataFrame) -> DataFrame:
    """Build the customer dimension with a display name, index letter and unique code per id."""
    initial = F.substring("last_name", 1, 1)
    upper_initial = F.upper(initial)
    id_string = F.col("customer_id").cast("string")
    padded_id = F.lpad(
        id_string, F.greatest(F.length(id_string), F.lit(CUSTOMER_CODE_DIGITS)), "0"
    )
    return customer.select(
        "customer_id",
        "last_name",
        "first_name",
        F.concat("last_name", F.lit(", "), "first_name").alias("full_name"),
        F.when(F.length(upper_initial) == 1, upper_initial)
        .otherwise(initial)
        .alias("leading_letter"),
        F.concat(F.lit("CUST-"), padded_id).alias("customer_code"),
    )


def derive_service_types(provider: DataFrame) -> DataFrame:
    """Derive the service type table for sources that only store the code on each provider."""
    codes = provider.select("service_type_id").dropna().distinct()
    return codes.withColumn("nummer", F.col("service_type_id"))


def dim_service_type(service_type: DataFrame, rules: Rules) -> DataFrame:
    """Build the service type dimension with a label and processing mode (automatic or manual)."""
    is_automatic = F.col("nummer").isin(*rules.automatic_service_types)
    return service_type.select(
        "service_type_id",
        "nummer",
        F.when(is_automatic, format_code("Category", "nummer"))
        .otherwise(format_code("ServiceType ", "nummer"))
        .alias("label"),
        F.when(is_automatic, "Automatic").otherwise("Manual").alias("verarbeitungsart"),
    )


def dim_provider(provider: DataFrame, rules: Rules) -> DataFrame:
    """Build the provider dimension with tier, sorting category and manual sorting flag."""
    is_automatic = F.col("service_type_id").isin(*rules.automatic_service_types)
    is_sentinel = F.arrays_overlap(
        "provider_group_ids", F.lit(list(rules.sentinel_groups))
    )
    has_source_system = F.col("source_system_id") > 0
    sorting_category = (
        F.when(is_automatic, "Automatic")
        .when(is_sentinel, "Sentinel")
        .when(has_source_system, "SourceSystem")
        .when(F.col("do_not_capture_flag") == 1, "DoNotCapture")
        .otherwise("Manual")
    )
    return provider.select(
        "provider_id",
        "customer_no",
        "company_name",
        "contact_person",
        "service_type_id",
        F.when(is_automatic, format_code("Category", "service_type_id"))
        .otherwise(format_code("Other (ID: ", "service_type_id", ")"))
        .alias("service_type_label"),
        coalesce_zero("source_system_id").alias("source_system_id"),
        to_indicator(has_source_system).alias("has_source_system"),
        "do_not_capture_flag",
        to_indicator(is_sentinel).alias("is_sentinel"),
        sorting_category.alias("sorting_category"),
        to_indicator(sorting_category == "Manual").alias("must_be_manually_sorted"),
        timestamp_ntz_lit(rules.now).alias("last_update"),
    )


def get_invoice_age_buckets(rules: Rules) -> list[str]:
    """Return bucket labels in ascending age order, such as `0-14 Tage` and `Ueber 90 Tage`."""
    upper_bounds = rules.invoice_age_limits
    lower_bounds = (0, *(upper + 1 for upper in upper_bounds[:-1]))
    bounded_labels = [
        f"{lower}-{upper} Tage" for lower, upper in zip(lower_bounds, upper_bounds)
    ]
    return [*bounded_labels, f"Ueber {upper_bounds[-1]} Tage"]


def dim_invoice_insurer(
    invoice: DataFrame, rules: Rules, *extra_columns: Column
) -> DataFrame:
    """Build the insurer invoice dimension with each invoice's age and age bucket.

    Future dates fall into the newest bucket and null dates into the oldest.
    """
    invoice_date = extract_date("datum")
    age_days = F.datediff(F.lit(rules.as_of), invoice_date)
    *bounded_labels, oldest_label = get_invoice_age_buckets(rules)
    bucket_exprs = [
        F.when(age_days <= upper, label)
        for upper, label in zip(rules.invoice_age_limits, bounded_labels)
    ]
    return invoice.filter(F.col("kind") == "insurer").select(
        F.col("invoice_id").alias("invoice_insurer_id"),
        F.col("rnr").alias("invoicesnummer"),
        invoice_date.alias("invoice_date"),
        F.year(invoice_date).alias("invoice_jahr"),
        F.month(invoice_date).alias("invoice_month"),
        F.quarter(invoice_date).alias("invoice_quartal"),
        "status",
        map_codes_to_labels(
            "status", INVOICE_STATUS_LABELS, format_code("Status ", "status")
        ).alias("status_label"),
        "net_amount",
        "istdeleted",
        coalesce_zero("correction_id").alias("correction_id"),
        to_indicator(F.col("correction_id") > 0).alias("is_correction"),
        age_days.alias("days_old"),
        F.coalesce(*bucket_exprs, F.lit(oldest_label)).alias("altersgruppe"),
        *extra_columns,
    )
