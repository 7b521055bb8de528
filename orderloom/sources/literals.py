"""Small constant DataFrames, such as a list of check names or a date range."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame by embedding `rows` in the query plan as a literal.

    This avoids the Python workers that `createDataFrame` would start.
    """
    rows_json = json.dumps(list(rows), default=str)
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_date_range(
    spark: SparkSession, start: date, end: date, column_name: str
) -> DataFrame:
    """Return one row per calendar day from `start` to `end`, inclusive."""
    offsets_df = spark.range(max((end - start).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(column_name)
    )
