"""Catalog views that let other sessions query stored Parquet data by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_identifier(identifier: str) -> str:
    """Quote a name or path for use as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def create_or_replace_view(
    spark: SparkSession,
    view: str,
    folder: str,
    paths: Sequence[str],
    schema: StructType,
) -> None:
    """Create or replace a view over `paths` under `folder`. With no paths, the view is empty."""
    if paths:
        query = "TABLE parquet." + quote_identifier(
            folder + "/{" + ",".join(paths) + "}"
        )
    else:
        null_cols = (
            f"NULL::{field.dataType.simpleString()} {quote_identifier(field.name)}"
            for field in schema
        )
        query = f"SELECT {', '.join(null_cols)} WHERE false"
    comment = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' AS {query}")


def view_references_folder(spark: SparkSession, view: str, folder: str) -> bool:
    """Return whether `view` exists in this session's catalog and references `folder`.

    Relies on the view comment set by `create_or_replace_view`.
    """
    return (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == folder
    )
