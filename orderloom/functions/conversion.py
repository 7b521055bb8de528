"""Strict parsing of strings into flags, timestamps and amounts. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches second-precision datetimes from year 1 onward. The cast validates the calendar date.
DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

_TIMESTAMP_PATTERN = rf"\A{DATETIME_PATTERN}(?:\.[0-9]{{1,6}})?\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"


def to_flag(text: Column) -> Column:
    """Parse `0`, `1`, `false` or `true` (case-insensitive) into 0 or 1."""
    return (
        F.when(text == "0", 0)
        .when(text == "1", 1)
        .when(text.rlike(r"(?i)\Afalse\z"), 0)
        .when(text.rlike(r"(?i)\Atrue\z"), 1)
    )


def to_time(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp with up to six fractional-second digits."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_money(text: Column) -> Column:
    """Parse an amount such as `-$1,234.505`, rounding to cents with ties away from zero."""
    amount_text = F.replace(F.replace(text, F.lit("$")), F.lit(","))
    return F.when(
        amount_text.rlike(_AMOUNT_PATTERN), amount_text.try_cast("decimal(18,2)")
    )
