"""Acceptance checks on a deployed warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from dateutil.easter import easter
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataQualityError
from orderloom.functions.calendar import easter_sunday
from orderloom.functions.dates import date_key
from orderloom.operators import quality
from orderloom.operators.dimensions import dim_working_days
from orderloom.plans.deployment import open_warehouse
from orderloom.plans.store import FACT_EXPIRY, KPI_HISTORY, Store, run_concurrently
from orderloom.rules import Rules
from orderloom.sources.literals import create_literal_df
from orderloom.sources.readers import Sources

logger = logging.getLogger(__name__)

WAREHOUSE_CHECKS = "warehouse_checks"
MIGRATION_CHECKS = "migration_checks"

ERROR_STATUS = "FEHLER"
FAILED_STATUSES = ("FEHLER", "FAIL")


@dataclass(frozen=True)
class Expectation:
    """An inclusive range of accepted values, with the statuses to report on failure and success."""

    low: float
    high: float
    failed: str
    passed: str = "OK"

    def status(self, observed: int | None) -> str:
        in_range = observed is not None and self.low <= observed <= self.high
        return self.passed if in_range else self.failed


def _build_expectations(rules: Rules) -> dict[str, Expectation]:
    easter_key, as_of_key = (
        int(f"{day:%Y%m%d}") for day in (easter(rules.as_of.year), rules.as_of)
    )
    expect_positive = partial(Expectation, 1, float("inf"))
    return {
        "easter_sunday": Expectation(easter_key, easter_key, "FEHLER"),
        "working_days_january": Expectation(20, 23, "FEHLER"),
        "working_days_year": Expectation(250, 252, "WARNUNG"),
        "expiry_rows": expect_positive("WARNUNG"),
        "dashboard_date": Expectation(as_of_key, as_of_key, "WARNUNG"),
        "e1_range": Expectation(0, 10_000, "FAIL", "PASS"),
        "s3_range": Expectation(0, 50_000, "FAIL", "PASS"),
        "history_rows": expect_positive("INFO"),
        "history_first": expect_positive("INFO"),
        "history_last": expect_positive("INFO"),
    }


def validate_warehouse(
    store: Store, rules: Rules, dashboard: DataFrame | None = None
) -> DataFrame:
    """Validate the calendar, stored expiry fact, dashboard and history; store and return the report.

    If a component cannot be read, its checks fail and the remaining checks still run.
    """
    year, date_col = rules.as_of.year, F.col("datum")

    def calendar() -> DataFrame:
        in_january = date_col.between(date(year, 1, 2), date(year, 1, 31))
        return dim_working_days(store.spark, rules).agg(
            date_key(easter_sunday(str(year))).alias("easter_sunday"),
            F.count_if(in_january).alias("working_days_january"),
            F.count_if(F.col("jahr") == year).alias("working_days_year"),
        )

    def expiry() -> DataFrame:
        return store[FACT_EXPIRY].read().agg(F.count("*").alias("expiry_rows"))

    def scorecard() -> DataFrame:
        kpi_df = (
            open_warehouse(store, rules).kpi_dashboard
            if dashboard is None
            else dashboard
        )
        return kpi_df.select(
            date_key(date_col).alias("dashboard_date"),
            F.col("e1_last_working_day").alias("e1_range"),
            F.col("s3_gesamt").alias("s3_range"),
        )

    def history() -> DataFrame:
        snapshots = store[KPI_HISTORY].read()
        return snapshots.agg(
            F.count("*").alias("history_rows"),
            date_key(F.min("snapshot_date")).alias("history_first"),
            date_key(F.max("snapshot_date")).alias("history_last"),
        )

    tasks = (
        partial(_measure, query) for query in (calendar, expiry, scorecard, history)
    )
    observed = {
        name: value
        for metrics in run_concurrently(store.spark, *tasks)
        for name, value in metrics.items()
    }
    results = [
        {
            "check_name": name,
            "observed": observed.get(name),
            "status": (
                expectation.status(observed[name]) if name in observed else ERROR_STATUS
            ),
        }
        for name, expectation in _build_expectations(rules).items()
    ]
    report = create_literal_df(
        store.spark, results, "check_name string, observed bigint, status string"
    )
    store[WAREHOUSE_CHECKS].replace(report, {"as_of": rules.as_of.isoformat()})
    return store[WAREHOUSE_CHECKS].read()


def get_failed_checks(report: DataFrame) -> list[str]:
    """Return the names of failed checks in a `validate_warehouse` report, ignoring warnings."""
    failed_df = report.filter(F.col("status").isin(*FAILED_STATUSES))
    return sorted(row.check_name for row in failed_df.collect())


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise `DataQualityError` if a `validate_warehouse` report contains failed checks."""
    failed_checks = get_failed_checks(report)
    if failed_checks:
        raise DataQualityError(f"Failed checks: {', '.join(failed_checks)}")


def _measure(part: Callable[[], DataFrame]) -> dict[str, int | None]:
    try:
        return part().collect()[0].asDict()
    except (FileNotFoundError, PySparkException, Py4JJavaError):
        logger.exception("The %s could not be checked", part.__name__)
        return {}


def validate_migration(sources: Sources, store: Store, rules: Rules) -> DataFrame:
    """Run all referential integrity and date checks on the sources; store and return the report."""
    report = quality.validate_migration(sources, rules)
    store[MIGRATION_CHECKS].replace(report, {"as_of": rules.as_of.isoformat()})
    return store[MIGRATION_CHECKS].read()
