"""Common column expressions used throughout the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by `where`, returning 0 instead of null."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, _to_column(value)))
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def map_codes_to_labels(
    column: str, labels: Mapping[object, str], default: Column
) -> Column:
    """Map each code to its label, falling back to `default` for unknown codes."""
    code = F.col(column)
    return F.coalesce(
        *(F.when(code == key, label) for key, label in labels.items()), default
    )


def format_code(prefix: str, column: str, suffix: str = "") -> Column:
    """Format a code with a prefix and suffix; a null code stays null."""
    return F.concat(F.lit(prefix), F.col(column).cast("string"), F.lit(suffix))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
