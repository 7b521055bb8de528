"""Helpers for combining DataFrames and adding columns while keeping query plans small."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into exactly one row with all their columns.

    The inputs are computed in parallel, and an empty input yields nulls for its columns.
    """
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Catalyst inlines a projected expression into every filter that references it, so text would be
    parsed once per reference. Generator output is evaluated once and never inlined.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_columns = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_columns, F.inline(F.array(struct_col)))
