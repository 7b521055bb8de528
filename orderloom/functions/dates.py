"""Date cleaning and arithmetic on `timestamp_ntz` values.

Values are never cast to time-zone-aware timestamps, so the session time zone cannot affect results.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.rules import Rules

# Sentinel date key for dates that are present but outside the valid range.
IMPLAUSIBLE_DATE_KEY = 19000101


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def extract_date(column: str) -> Column:
    """Cast a timestamp to a date without validating it."""
    return F.col(column).cast("date")


def is_midnight(column: str) -> Column:
    """Check whether a timestamp is exactly midnight."""
    return F.col(column) == extract_date(column).cast("timestamp_ntz")


def is_in_valid_range(column: str, rules: Rules) -> Column:
    """Check whether a timestamp is within the valid range; null input yields null."""
    return F.col(column).between(
        timestamp_ntz_lit(rules.earliest_date), timestamp_ntz_lit(rules.latest_date)
    )


def clean_date(column: str, rules: Rules) -> Column:
    """Return the date of a timestamp, or null if it is out of range."""
    return F.when(is_in_valid_range(column, rules), extract_date(column))


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def clean_date_key(column: str, rules: Rules) -> Column:
    """Return a timestamp's date key: null if missing, `IMPLAUSIBLE_DATE_KEY` if out of range."""
    return F.when(~is_in_valid_range(column, rules), IMPLAUSIBLE_DATE_KEY).otherwise(
        date_key(extract_date(column))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, assuming 24-hour days."""
    return (end - start).cast("long")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return extract_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )
