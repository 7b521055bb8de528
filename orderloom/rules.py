"""Reporting date and business constants shared by all calculations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from dateutil.relativedelta import relativedelta

from orderloom.functions.calendar import BusinessCalendar, calendar_around


@dataclass(frozen=True)
class Rules:
    """Configuration for a single run.

    The library never reads the system clock. It uses `as_of` as the current date, so results
    are reproducible for any reporting date.
    """

    as_of: date
    # Timestamp written to audit columns; defaults to 06:00 on `as_of`.
    run_at: datetime | None = None

    # Dates before this, or more than a year after `as_of`, are treated as data entry errors.
    earliest_date: date = date(2000, 1, 1)

    # Source system codes.
    automatic_service_types: tuple[int, ...] = (10, 20, 30, 40)
    sentinel_groups: tuple[int, ...] = (1, 2)
    electronic_import_types: tuple[int, ...] = (1, 2)
    scanned_import_types: tuple[int, ...] = (0, 1)
    unconfirmed_invoice_status: int = 1
    not_billable_invoice_id: int = 1
    retail_account_class: str = "retail"

    # Number of days an order remains billable after its last service.
    retention_days: int = 180
    # Upper bounds of the expiry buckets, in days remaining.
    urgent_days: int = 10
    critical_days: int = 20
    warning_days: int = 30
    watch_days: int = 60

    # Upper bounds of the invoice age buckets, in days.
    invoice_age_limits: tuple[int, ...] = (14, 30, 60, 90)

    # E1 reports the intake this many working days before the row's date. With a lag of 0, the
    # dashboard's E1 is the intake on the last working day.
    e1_lag: int = 1

    history_months: int = 12

    @property
    def now(self) -> datetime:
        return self.run_at or datetime.combine(self.as_of, time(6))

    @property
    def latest_date(self) -> date:
        """Upper bound for valid dates; times after 00:00 on this date are out of range."""
        return self.as_of + relativedelta(years=1)

    @property
    def month_end(self) -> date:
        return self.as_of + relativedelta(day=31)

    @property
    def calendar(self) -> BusinessCalendar:
        return calendar_around(self.as_of.year)

    def months_back(self, months: int) -> date:
        return self.as_of - relativedelta(months=months)


# Default for the built-in queries. Jobs always require explicit rules.
DEFAULT_RULES = Rules(as_of=date(2025, 4, 16))
