"""Change data capture (CDC) for order lines and service events.

A log entry has a `change_id`, an `operation`, and full before and after images in `old_<column>`
and `new_<column>`. Events have no primary key and may be duplicated, so an entry applies to one
occurrence of its row. Entries are therefore additive deltas that can be applied in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.shaping import union_by_name
from orderloom.sources.schemas import SCHEMAS, to_ddl

OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Maximum length of each array that is exploded to replicate a row.
_COPIES_PER_BLOCK = 1 << 16


def get_change_log_schema(table_name: str) -> str:
    """Return the schema of a table's change log as a DDL string."""
    columns = SCHEMAS[table_name].items()
    image_columns = {
        f"{prefix}_{name}": dtype
        for prefix in ("old", "new")
        for name, dtype in columns
    }
    return to_ddl({"change_id": "bigint", "operation": "string", **image_columns})


def extract_row_images(change_log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the log's before images (`copies` = -1) and after images (1)."""

    def select_image(prefix: str, excluded_operation: str, delta: int) -> DataFrame:
        image_columns = (F.col(f"{prefix}_{name}").alias(name) for name in columns)
        entries = change_log.filter(F.col("operation") != excluded_operation)
        return entries.select(*image_columns, F.lit(delta).cast("long").alias("copies"))

    return union_by_name(
        [select_image("old", "INSERT", -1), select_image("new", "DELETE", 1)]
    )


def sum_row_deltas(deltas: DataFrame) -> DataFrame:
    """Sum `copies` for each distinct row."""
    return deltas.groupBy(*deltas.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )


def repeated(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, dropping rows whose count is not positive."""
    copies = F.col("copies")
    block_start = F.col("_first")
    block_starts = F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_BLOCK))
    copy_indices = F.sequence(
        block_start, F.least(block_start + _COPIES_PER_BLOCK - 1, copies)
    )
    return (
        df.filter(copies > 0)
        .withColumn("_first", F.explode(block_starts))
        .withColumn("_copy", F.explode(copy_indices))
        .drop("copies", "_first", "_copy")
    )


def find_affected_orders(
    line_log: DataFrame, event_log: DataFrame, order_line: DataFrame
) -> DataFrame:
    """Return each distinct `order_id` that a changed row belonged to before or after the change.

    `order_line` must already have the changes applied.
    """
    line_ids = (
        extract_row_images(event_log, ["order_line_id"])
        .select("order_line_id")
        .distinct()
    )
    event_lines = order_line.join(line_ids, "order_line_id", "left_semi")
    affected = union_by_name([extract_row_images(line_log, ["order_id"]), event_lines])
    return affected.select("order_id").dropna().distinct()


def diff_expiry_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two expiry facts and label each order INSERT, DELETE, UPDATE or KEEP.

    Only a change in the service columns counts as an update.
    """
    services = F.struct("last_service_date", "event_count")
    before = old.select(
        "order_id", services.alias("old"), old.expired_at.alias("old_expired_at")
    )
    action = (
        F.when(F.isnull("old"), "INSERT")
        .when(F.isnull("last_service_date"), "DELETE")
        .when(F.col("old") != services, "UPDATE")
        .otherwise("KEEP")
    )
    return before.join(new, "order_id", "full").select(
        "order_id",
        action.alias("action"),
        "old_expired_at",
        "last_service_date",
        "event_count",
        "expired_at",
        "expiry_status",
    )
