"""Change data capture (CDC): parse the legacy database's text export and upsert it into orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import to_indicator, sum_or_zero
from orderloom.functions.conversion import to_flag, to_money, to_time
from orderloom.operators.shaping import union_by_name, with_columns_no_pushdown
from orderloom.operators.skew import with_distributed_row_number
from orderloom.sources.schemas import (
    EXPORT_AMOUNT_COLUMNS,
    EXPORT_FLAG_COLUMNS,
    EXPORT_TEXT_COLUMNS,
    EXPORT_TIMESTAMP_COLUMNS,
    ORDER_COLUMNS,
)

CHANGE_COLUMNS = ("change_id", "export_date", *ORDER_COLUMNS)

# Maps each reject reason to the columns it applies to and their parser.
_CONVERSIONS = {
    "bad_flag": (EXPORT_FLAG_COLUMNS, to_flag),
    "bad_time": (EXPORT_TIMESTAMP_COLUMNS, to_time),
    "bad_amount": (EXPORT_AMOUNT_COLUMNS, to_money),
}

# A gap of more than this many calendar days between exports is flagged as an outage.
MAX_DAYS_BETWEEN_EXPORTS = 2


def convert_export(export: DataFrame) -> DataFrame:
    """Parse the export into typed changes with `original` text and a `reject_reason` if invalid."""
    parsed = export.withColumn("original", F.struct(*EXPORT_TEXT_COLUMNS))
    for columns, parser in _CONVERSIONS.values():
        parsed = with_columns_no_pushdown(
            parsed, {name: parser(F.trim(name)) for name in columns}
        )

    def has_parse_error(name: str) -> Column:
        return F.isnull(name) & (F.trim(F.col("original")[name]) != "")

    reject_reason = F.coalesce(
        F.when(F.isnull("order_id"), "missing_key"),
        *(
            F.when(has_parse_error(name), reason)
            for reason, (columns, _) in _CONVERSIONS.items()
            for name in columns
        ),
        F.when(F.isnull("geaendert_am"), "missing_version"),
    )
    return parsed.select(
        *CHANGE_COLUMNS, "original", reject_reason.alias("reject_reason")
    )


def accepted_changes(parsed_changes: DataFrame) -> DataFrame:
    """Return valid `convert_export` rows, keeping duplicates since they cannot affect a merge."""
    return parsed_changes.filter(F.isnull("reject_reason")).select(*CHANGE_COLUMNS)


def rejected_changes(parsed_changes: DataFrame) -> DataFrame:
    """Return deduplicated invalid changes with their original text and reject reason."""
    return parsed_changes.filter(F.isnotnull("reject_reason")).distinct()


def initial_order_snapshot(order_doc: DataFrame) -> DataFrame:
    """Return the initial state of the synced orders table, before any changes are merged."""
    return order_doc.select(
        *ORDER_COLUMNS,
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit("KEEP").alias("sync_action"),
    )


def get_latest_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: each order's latest change, if newer than its row in `orders`.

    Versions are sorted by change timestamp, then change id, nulls first. This is a total ordering,
    so duplicates, replays and out-of-order arrival do not affect the result.
    """
    version = F.struct("geaendert_am", "change_id")
    latest_changes = (
        changes.groupBy("order_id")
        .agg(F.max_by(F.struct(*ORDER_COLUMNS, "change_id"), version).alias("change"))
        .select("order_id", "change")
    )
    stored_versions = orders.select(
        "order_id", version.alias("stored"), F.col("sync_action").alias("was")
    )
    incoming_version = F.struct("change.geaendert_am", "change.change_id")
    sync_action = F.when(F.col("was").isin("KEEP", "UPDATE"), "UPDATE").otherwise(
        "INSERT"
    )
    return (
        latest_changes.join(stored_versions, "order_id", "left")
        .filter(F.isnull("stored") | (incoming_version > F.col("stored")))
        .select("change.*", sync_action.alias("sync_action"))
    )


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into the synced `orders` and return the result without writing it."""
    upserts = get_latest_changes(orders, changes)
    return orders.join(upserts, "order_id", "left_anti").unionByName(upserts)


def apply_order_export(order_doc: DataFrame, export: DataFrame) -> DataFrame:
    """Apply the full export to reconstruct the orders as they are in the source system."""
    return merge_changes(
        initial_order_snapshot(order_doc), accepted_changes(convert_export(export))
    )


def build_order_change_history(order_doc: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of changed orders, with validity periods and changed columns.

    Versions are sorted as in the merge, so the current version matches the synced row. Adjacent
    versions are self-joined on version number to avoid skew from orders with very many changes.
    """
    changed_order_ids = changes.select("order_id").distinct()
    stored_orders = order_doc.select(*ORDER_COLUMNS).join(
        changed_order_ids, "order_id", "left_semi"
    )
    all_records = union_by_name([stored_orders, changes.drop("export_date").distinct()])
    versions = with_distributed_row_number(
        all_records, "order_id", ["geaendert_am", "change_id"], "version_no"
    )
    version_no = F.col("version_no")
    tracked_columns = [
        name for name in ORDER_COLUMNS if name not in ("order_id", "geaendert_am")
    ]
    previous_versions = versions.select(
        "order_id",
        (version_no + 1).alias("version_no"),
        F.struct(*tracked_columns).alias("previous"),
    )
    next_versions = versions.select(
        "order_id",
        (version_no - 1).alias("version_no"),
        F.col("geaendert_am").alias("valid_to"),
    )
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in tracked_columns
    )
    return (
        versions.join(previous_versions, ["order_id", "version_no"], "left")
        .join(next_versions, ["order_id", "version_no"], "left")
        .select(
            "order_id",
            "version_no",
            "change_id",
            F.col("geaendert_am").alias("valid_from"),
            "valid_to",
            to_indicator(F.isnull("valid_to")).alias("is_current"),
            F.when(version_no > 1, F.concat_ws(", ", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def build_sync_run_report(parsed_changes: DataFrame) -> DataFrame:
    """Count rows, changes, rejects and affected orders per nightly export, and flag outages."""
    change_counts = parsed_changes.groupBy(
        "export_date", "change_id", "order_id", "reject_reason"
    ).count()
    export_stats = change_counts.groupBy("export_date").agg(
        sum_or_zero("count").alias("delivered_rows"),
        F.count("*").alias("changes"),
        F.count("reject_reason").alias("rejected"),
        F.count_distinct(F.when(F.isnull("reject_reason"), F.col("order_id"))).alias(
            "orders_touched"
        ),
    )
    # There is only one row per export date, so an unpartitioned window is safe.
    gap_days = F.datediff(
        "export_date", F.lag("export_date").over(Window.orderBy("export_date"))
    )
    return export_stats.withColumns(
        {
            "days_since_previous": gap_days,
            "outage": to_indicator(gap_days > MAX_DAYS_BETWEEN_EXPORTS),
        }
    )
