"""Easter, public holidays and working-day arithmetic.

The expressions are generated as SQL strings, so DataFrame code and the SQL functions created by
`register_calendar_functions` share one definition. Their arguments are column names or
SQL expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property
from itertools import accumulate

from dateutil.easter import easter
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Observed public holidays, as (month, day) or as an offset in days from Easter Sunday.
FIXED_HOLIDAYS = {
    "Neujahr": (1, 1),
    "Tag der Arbeit": (5, 1),
    "Tag der Deutschen Einheit": (10, 3),
    "Reformationstag": (10, 31),
    "1. Weihnachtstag": (12, 25),
    "2. Weihnachtstag": (12, 26),
}
EASTER_HOLIDAYS = {
    "Karfreitag": -2,
    "Ostermontag": 1,
    "Christi Himmelfahrt": 39,
    "Pfingstmontag": 50,
}
WEEKDAY_NAMES = (
    "Montag",
    "Dienstag",
    "Mittwoch",
    "Donnerstag",
    "Freitag",
    "Samstag",
    "Sonntag",
)

GREGORIAN_YEARS = (1583, 9999)

# The reporting calendar starts five years before the reporting year and spans `CALENDAR_DAYS`.
YEARS_BACK = 5
CALENDAR_DAYS = 3651

_BLOCK_DAYS = 32


def _easter_sunday_sql(year: str) -> str:
    """Build the SQL for Easter Sunday, the first Sunday after the paschal full moon.

    Uses Lichtenberg's form (1997) of Gauss's Easter algorithm.
    """
    century = f"(({year}) div 100)"
    cycle_year = f"(({year}) % 19)"
    lunar_correction = f"(15 + (3 * {century} + 3) div 4 - (8 * {century} + 13) div 25)"
    moon_offset = f"((19 * {cycle_year} + {lunar_correction}) % 30)"
    days_after_equinox = (
        f"int({moon_offset} - ({moon_offset} + {cycle_year} div 11) div 29)"
    )
    return (
        f"CASE WHEN ({year}) BETWEEN {GREGORIAN_YEARS[0]} AND {GREGORIAN_YEARS[1]} "
        f"THEN next_day(date_add(make_date({year}, 3, 21), {days_after_equinox}), 'SUN') END"
    )


def easter_sunday(year: str) -> Column:
    """Return the date of Western Easter Sunday, or null for a year outside `GREGORIAN_YEARS`."""
    return F.expr(_easter_sunday_sql(year))


@dataclass(frozen=True)
class BusinessCalendar:
    """Working days (Monday to Friday, excluding holidays) from `first_day` to `last_day`.

    Dates outside this range are never working days. Ten years fit into two array literals of
    about a hundred elements each, so counting working days needs no join at any table size.
    """

    first_day: date
    last_day: date

    @property
    def length(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @cached_property
    def working_days(self) -> tuple[date, ...]:
        """All working days in ascending order."""
        holidays = set()
        for year in range(self.first_day.year, self.last_day.year + 1):
            holidays.update(
                date(year, month, day) for month, day in FIXED_HOLIDAYS.values()
            )
            holidays.update(
                easter(year) + timedelta(days) for days in EASTER_HOLIDAYS.values()
            )
        days = (self.first_day + timedelta(offset) for offset in range(self.length))
        return tuple(day for day in days if day.weekday() < 5 and day not in holidays)

    def count_between(self, start: date, end: date) -> int:
        """Count the working days in `(start, end]`."""
        days = self.working_days
        return max(bisect_right(days, end) - bisect_right(days, start), 0)

    def days_before(self, day: date, count: int) -> tuple[date, ...]:
        """Return the last `count` working days before `day`, oldest first."""
        end = bisect_left(self.working_days, day)
        return self.working_days[max(end - count, 0) : end]

    def days_after(self, day: date, count: int) -> tuple[date, ...]:
        """Return the first `count` working days after `day`."""
        start = bisect_right(self.working_days, day)
        return self.working_days[start : start + count]

    def number(self, day: str) -> Column:
        """Count the working days up to and including `day`; for a working day, its ordinal."""
        return F.expr(self._number_sql(day))

    def between(self, start: str, end: str) -> Column:
        """Count the working days in `(start, end]`, returning 0 for null or reversed bounds."""
        return F.expr(self.between_sql(start, end))

    def is_working_day(self, day: str) -> Column:
        """Check whether `day` is a working day; false for nulls and dates outside the calendar."""
        offset = f"datediff({day}, DATE'{self.first_day}')"
        return F.expr(
            f"CASE WHEN {offset} BETWEEN 0 AND {self.length - 1} THEN "
            f"getbit({self._masks_sql}[{offset} div {_BLOCK_DAYS}], {offset} % {_BLOCK_DAYS}) = 1 "
            "ELSE false END"
        )

    def offset_from(self, day: str, as_of: date) -> Column:
        """Return a working day's offset from `as_of`: -1 for the previous one, 1 for the next."""
        count_before = bisect_left(self.working_days, as_of)
        count_through = bisect_right(self.working_days, as_of)
        origin = F.when(F.expr(day) < F.lit(as_of), count_before + 1).otherwise(
            count_through
        )
        return self.number(day) - origin

    def between_sql(self, start: str, end: str) -> str:
        """Build the SQL expression for `between`."""
        difference = f"{self._number_sql(end)} - {self._number_sql(start)}"
        return f"CASE WHEN {end} > {start} THEN {difference} ELSE 0 END"

    @cached_property
    def _masks(self) -> list[int]:
        """One bitmask per block of days, with a bit set for each working day."""
        masks = [0] * (self.length // _BLOCK_DAYS + 1)
        for day in self.working_days:
            block, bit = divmod((day - self.first_day).days, _BLOCK_DAYS)
            masks[block] |= 1 << bit
        return masks

    @property
    def _masks_sql(self) -> str:
        return f"array({', '.join(f'{mask}L' for mask in self._masks)})"

    def _number_sql(self, day: str) -> str:
        prefix_sums = accumulate(
            (mask.bit_count() for mask in self._masks[:-1]), initial=0
        )
        elapsed = f"least(greatest(datediff({day}, DATE'{self.first_day}') + 1, 0), {self.length})"
        block = f"{elapsed} div {_BLOCK_DAYS}"
        elapsed_mask = f"(shiftleft(1L, {elapsed} % {_BLOCK_DAYS}) - 1)"
        return (
            f"(array({', '.join(map(str, prefix_sums))})[{block}]"
            f" + bit_count({self._masks_sql}[{block}] & {elapsed_mask}))"
        )


@cache
def calendar_around(year: int) -> BusinessCalendar:
    """Return the reporting calendar for runs in `year`."""
    first_day = date(year - YEARS_BACK, 1, 1)
    return BusinessCalendar(first_day, first_day + timedelta(CALENDAR_DAYS - 1))


def weekday_name(day: Column) -> Column:
    """Return the German weekday name of a date, regardless of locale."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.weekday(day))


def register_calendar_functions(
    spark: SparkSession, calendar: BusinessCalendar, database: str | None = None
) -> None:
    """Register `fn_easter_sunday(year)` and `fn_working_days_between(from, to)` as SQL functions.

    They are session-scoped by default. If `database` (already quoted) is given, they are created
    there and are available to all catalog clients.
    """
    function_clause = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    spark.sql(
        f"CREATE OR REPLACE {function_clause}fn_easter_sunday(jahr INT) RETURNS DATE "
        f"RETURN {_easter_sunday_sql('jahr')}"
    )
    spark.sql(
        f"CREATE OR REPLACE {function_clause}fn_working_days_between(since DATE, through DATE) "
        f"RETURNS INT RETURN {calendar.between_sql('since', 'through')}"
    )
