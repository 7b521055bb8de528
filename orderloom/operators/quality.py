"""Data quality: primary key, foreign key and date checks, and source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataQualityError
from orderloom.functions.basics import sum_or_zero
from orderloom.functions.dates import extract_date, is_in_valid_range
from orderloom.operators.shaping import union_by_name
from orderloom.rules import Rules
from orderloom.sources.readers import Sources
from orderloom.sources.schemas import PRIMARY_KEYS

# Join keys used by the KPIs: column -> (parent table, invoice kind or None).
FOREIGN_KEYS = {
    "order_doc.provider_id": ("provider", None),
    "order_intake.provider_id": ("provider", None),
    "order_doc.counterparty_id": ("counterparty", None),
    "order_doc.invoice_insurer_id": ("invoice", "insurer"),
    "order_doc.invoice_provider_id": ("invoice", "provider"),
    "order_line.order_id": ("order_doc", None),
    "importfehler.order_id": ("order_doc", None),
    "appointment.order_line_id": ("order_line", None),
}
# Date columns that the KPIs group and filter by.
CHECKED_DATE_COLUMNS = (
    "order_doc.payout_date",
    "order_doc.capture_date",
    "order_intake.intake_date",
    "order_intake.invoice_print_date",
    "appointment.datum",
)


def validate_primary_keys(key_dfs: Mapping[str, DataFrame]) -> None:
    """Raise `DataQualityError` if any of the single-column DataFrames has nulls or duplicates."""
    invalid_keys = union_by_name(
        df.toDF("key")
        .groupBy("key")
        .count()
        .filter(F.isnull("key") | (F.col("count") > 1))
        .select(F.lit(name).alias("name"), "key")
        for name, df in key_dfs.items()
    )
    summary = invalid_keys.groupBy("name").agg(
        F.count("*").alias("keys"), F.min("key").alias("example")
    )
    error_messages = [
        f"{row.name} has {row.keys} null or repeated value(s), such as {row.example}"
        for row in summary.collect()
    ]
    if error_messages:
        raise DataQualityError("; ".join(sorted(error_messages)))


def require_unique_orders(orders: DataFrame) -> None:
    """Raise `DataQualityError` if any `order_id` is null or duplicated."""
    validate_primary_keys({"order_id": orders.select("order_id")})


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return union_by_name(
        df.agg(F.lit(table).alias(name_col), F.count("*").alias(count_col))
        for table, df in tables.items()
    )


def validate_migration(sources: Sources, rules: Rules) -> DataFrame:
    """Count nulls, orphaned foreign keys and out-of-range dates in the columns used by the KPIs."""
    checks = [
        *(
            _check_foreign_key(sources, column, *reference)
            for column, reference in FOREIGN_KEYS.items()
        ),
        *(_check_date_range(sources, column, rules) for column in CHECKED_DATE_COLUMNS),
    ]
    return union_by_name(checks).withColumn(
        "status", F.when(F.col("bad_rows") == 0, "OK").otherwise("WARNUNG")
    )


def _check_foreign_key(
    sources: Sources, qualified_column: str, parent_table: str, kind: str | None
) -> DataFrame:
    table, column = qualified_column.split(".")
    parent_df = (
        sources[parent_table]
        if kind is None
        else sources[parent_table].filter(F.col("kind") == kind)
    )
    parent_keys = parent_df.select(
        F.col(PRIMARY_KEYS[parent_table]).alias("value"), F.lit(True).alias("known")
    )
    # Pre-aggregate to one row per value so that nulls and hot keys cannot skew the join.
    value_counts = (
        sources[table]
        .groupBy(F.col(column).alias("value"))
        .count()
        .join(parent_keys, "value", "left")
    )
    return _aggregate_check_results(
        value_counts,
        qualified_column,
        "reference",
        F.isnotnull("value") & F.isnull("known"),
    )


def _check_date_range(
    sources: Sources, qualified_column: str, rules: Rules
) -> DataFrame:
    table, column = qualified_column.split(".")
    value_counts = sources[table].select(
        F.col(column).alias("value"), F.lit(1).alias("count")
    )
    return _aggregate_check_results(
        value_counts, qualified_column, "date", ~is_in_valid_range("value", rules)
    )


def _aggregate_check_results(
    value_counts: DataFrame, qualified_column: str, check_type: str, is_invalid: Column
) -> DataFrame:
    return value_counts.agg(
        F.lit(qualified_column).alias("checked_column"),
        F.lit(check_type).alias("check_type"),
        sum_or_zero("count").alias("total_rows"),
        sum_or_zero("count", F.isnull("value")).alias("null_rows"),
        sum_or_zero("count", is_invalid).alias("bad_rows"),
    )


def reconcile_orders(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare order counts and net amounts between source and target by creation month."""
    month = F.trunc(extract_date("erstellt_am"), "month").alias("created_month")
    combined = union_by_name(
        df.select(month, "net_amount", F.lit(is_source).alias("is_source"))
        for df, is_source in ((source, True), (target, False))
    )
    in_source = F.col("is_source")
    status = (
        F.when(F.col("source_rows") != F.col("target_rows"), "ROWS_DIFFER")
        .when(F.col("source_net") != F.col("target_net"), "AMOUNT_DIFFERS")
        .otherwise("OK")
    )
    return (
        combined.groupBy("created_month")
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("target_rows"),
            sum_or_zero("net_amount", in_source).alias("source_net"),
            sum_or_zero("net_amount", ~in_source).alias("target_net"),
        )
        .withColumn("status", status)
    )
