"""The star schema, defined as a DAG of lazy DataFrames over the source tables."""

from __future__ import annotations

import operator
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.calendar import register_calendar_functions
from orderloom.functions.dates import extract_date, timestamp_ntz_lit
from orderloom.operators import (
    backlog,
    controlling,
    dashboard,
    dimensions,
    expiry,
    facts,
    intake,
    reports,
)
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources

# Objects exposed to SQL and BI clients, in dependency order.
PUBLISHED_OBJECTS = (
    "dim_working_days",
    "dim_provider",
    "dim_invoice_insurer",
    "fact_order_intake",
    "fact_order",
    "fact_invoice_provider",
    "fact_expiry",
    "kpi_order_sorting",
    "kpi_order_sorting_basis",
    "kpi_order_intake",
    "kpi_capture_status",
    "kpi_scanning",
    "kpi_capture",
    "kpi_expiry",
    "kpi_expiry_detail",
    "kpi_controlling",
    "kpi_dashboard",
)

# Additional objects exposed for reporting; no KPI depends on these.
REPORTING_OBJECTS = ("dim_service_type", "provider_scorecard")

# BI reports reference objects as `vw_<name>`; these objects use a longer view name.
_REPORT_VIEW_NAMES = {
    "kpi_order_intake": "kpi_order_intake_kpis",
    "kpi_capture_status": "kpi_capture_status_complete",
    "kpi_scanning": "kpi_scanning_aggregated",
    "kpi_capture": "kpi_capture_aggregated",
    "kpi_dashboard": "kpi_dashboard_gesamt",
}


def get_sql_names(name: str) -> tuple[str, str]:
    """Return the object name and the view name used by BI reports."""
    return name, f"vw_{_REPORT_VIEW_NAMES.get(name, name)}"


def _matches_batch_due_date(batches: DataFrame) -> Column:
    """Build a predicate matching orders that share a due date with any batch, regardless of age.

    Cleaned dates span a few decades, which bounds the collected list. One range per quarter is
    pushed down, so an old outlier adds a few days to the scan rather than all intervening years.
    """
    due_dates_df = batches.select("invoice_print_date").dropna().distinct()
    due_dates = sorted(day for (day,) in due_dates_df.collect())
    quarters = (
        list(days)
        for _, days in groupby(due_dates, lambda day: (day.year, (day.month - 1) // 3))
    )
    payout = F.col("payout_date")
    range_filters = (
        (payout >= timestamp_ntz_lit(days[0]))
        & (payout < timestamp_ntz_lit(days[-1] + timedelta(1)))
        for days in quarters
    )
    return reduce(operator.or_, range_filters, F.lit(False)) & extract_date(
        "payout_date"
    ).isin(due_dates)


class Warehouse:
    """Dimensions, facts and KPIs for one reporting date.

    DataFrames are lazy, except that those based on recent intake eagerly collect its due dates.
    If `stored_expiry` is provided, all consumers of the expiry fact read it instead, which avoids
    scanning the service events, by far the largest table.
    """

    def __init__(
        self,
        sources: Sources,
        rules: Rules = DEFAULT_RULES,
        stored_expiry: DataFrame | None = None,
    ):
        self.sources = sources
        self.rules = rules
        self._stored_expiry = stored_expiry

    @classmethod
    def over(
        cls, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> Warehouse:
        """Create a warehouse computed on demand from a directory of Parquet source tables."""
        return cls(Sources(spark, location), rules)

    def register(self) -> None:
        """Register temporary views and calendar functions for use in `spark.sql`."""
        register_calendar_functions(self.sources.spark, self.rules.calendar)
        optional_objects = ["dim_customer"] if "customer" in self.sources.given else []
        for name in (
            *optional_objects,
            "fact_expiry_calculation",
            *PUBLISHED_OBJECTS,
            *REPORTING_OBJECTS,
        ):
            for view in get_sql_names(name):
                getattr(self, name).createOrReplaceTempView(view)

    def write_layers(self, location: str) -> None:
        """Materialize each object not yet stored to `<location>/<name>`, reusing upstream outputs."""
        staged = Warehouse(self.sources, self.rules, self._stored_expiry)
        for name in (*PUBLISHED_OBJECTS, *REPORTING_OBJECTS):
            if name == "fact_expiry" and self._stored_expiry is not None:
                continue
            df = getattr(staged, name)
            path = f"{location}/{name}"
            df.write.parquet(path)
            setattr(
                staged, name, self.sources.spark.read.schema(df.schema).parquet(path)
            )

    @cached_property
    def dim_working_days(self) -> DataFrame:
        return dimensions.dim_working_days(self.sources.spark, self.rules)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """Customer dimension. No KPI needs it, so supply its source via `replacing(customer=...)`."""
        return dimensions.dim_customer(self.sources.given["customer"])

    @cached_property
    def dim_service_type(self) -> DataFrame:
        service_types = dimensions.derive_service_types(self.sources["provider"])
        return dimensions.dim_service_type(service_types, self.rules)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dimensions.dim_provider(self.sources["provider"], self.rules)

    @cached_property
    def dim_invoice_insurer(self) -> DataFrame:
        return dimensions.dim_invoice_insurer(self.sources["invoice"], self.rules)

    @cached_property
    def fact_order_intake(self) -> DataFrame:
        return facts.fact_order_intake(self.sources["order_intake"], self.rules)

    @cached_property
    def fact_order(self) -> DataFrame:
        return facts.fact_order(
            self.sources["order_doc"], self.sources["importfehler"], self.rules
        )

    @cached_property
    def valid_orders(self) -> DataFrame:
        return facts.valid_orders(
            self.sources["order_doc"], self.sources["importfehler"]
        )

    @cached_property
    def fact_invoice_provider(self) -> DataFrame:
        return facts.fact_invoice_provider(
            self.sources["invoice"], self.sources["order_doc"]
        )

    @cached_property
    def open_orders(self) -> DataFrame:
        tables = (
            self.sources[name] for name in ("order_doc", "importfehler", "counterparty")
        )
        return expiry.open_orders(*tables, self.rules)

    @cached_property
    def last_service(self) -> DataFrame:
        lines = self.sources["order_line"]
        events = self.sources["appointment"]
        return expiry.last_service(lines, events, self.rules)

    @cached_property
    def fact_expiry_calculation(self) -> DataFrame:
        return expiry.fact_expiry(self.open_orders, self.last_service, self.rules)

    @cached_property
    def fact_expiry(self) -> DataFrame:
        return (
            self.fact_expiry_calculation
            if self._stored_expiry is None
            else self._stored_expiry
        )

    @cached_property
    def unexpired_orders(self) -> DataFrame:
        """Expiry fact rows needed for upcoming expiry reports; cheaper than the full fact."""
        if self._stored_expiry is not None:
            is_unexpired = (F.col("days_until_expiry") >= 0) | (
                F.col("expired_at") >= self.rules.as_of
            )
            return self._stored_expiry.filter(is_unexpired).drop("event_count")
        lines = self.sources["order_line"]
        events = self.sources["appointment"]
        return expiry.unexpired_orders(self.open_orders, lines, events, self.rules)

    @cached_property
    def kpi_order_sorting(self) -> DataFrame:
        return self._sorting_of(self.fact_order_intake, self.sources["order_doc"])

    @cached_property
    def kpi_order_sorting_basis(self) -> DataFrame:
        batches = self._batches_since(
            "intake_date", self.rules.months_back(intake.BASIS_MONTHS)
        )
        orders = self.valid_orders.filter(_matches_batch_due_date(batches))
        return intake.kpi_order_sorting_basis(
            batches, self.dim_provider, orders, self.rules
        )

    @cached_property
    def kpi_order_intake(self) -> DataFrame:
        return intake.kpi_order_intake(
            self._recent_sorting(intake.REPORTED_DAYS), self.rules
        )

    @cached_property
    def batch_capture_ledger(self) -> DataFrame:
        orders = self.sources["order_doc"]
        payers = self.sources["counterparty"]
        return backlog.batch_capture_ledger(
            self.fact_order_intake, self.dim_provider, orders, payers, self.rules
        )

    @cached_property
    def kpi_capture_status(self) -> DataFrame:
        return backlog.kpi_capture_status(
            self._ledger_of(self.fact_order_intake), self.rules
        )

    @cached_property
    def coming_ledger(self) -> DataFrame:
        """Backlog per provider and due date, on or after the reporting date."""
        batches = self._batches_since("invoice_print_date", self.rules.as_of)
        return self._ledger_of(batches).filter(
            F.col("invoice_print_date") >= self.rules.as_of
        )

    @cached_property
    def coming_status(self) -> DataFrame:
        """Rows of `kpi_capture_status` due on or after the reporting date."""
        return backlog.kpi_capture_status(self.coming_ledger, self.rules)

    @cached_property
    def kpi_scanning(self) -> DataFrame:
        return backlog.kpi_scanning(self.coming_status, self.rules)

    @cached_property
    def kpi_capture(self) -> DataFrame:
        return backlog.kpi_capture(self.coming_status, self.rules)

    @cached_property
    def kpi_expiry(self) -> DataFrame:
        return expiry.kpi_expiry(self.fact_expiry, self.rules)

    @cached_property
    def kpi_expiry_detail(self) -> DataFrame:
        return expiry.kpi_expiry_detail(
            self.unexpired_orders, self.sources["provider"], self.rules
        )

    @cached_property
    def unconfirmed_invoices(self) -> DataFrame:
        return controlling.unconfirmed_invoices(
            self.sources["invoice"], self.valid_orders, self.rules
        )

    @cached_property
    def kpi_controlling(self) -> DataFrame:
        return controlling.kpi_controlling(self.unconfirmed_invoices, self.rules)

    @cached_property
    def kpi_dashboard(self) -> DataFrame:
        return dashboard.kpi_dashboard(
            self._recent_sorting(intake.get_lookback_days(self.rules)),
            self.coming_status,
            expiry.kpi_expiry(self.unexpired_orders, self.rules),
            self.kpi_controlling,
            self.rules,
        )

    @cached_property
    def provider_scorecard(self) -> DataFrame:
        return reports.provider_scorecard(
            self.dim_provider,
            self.fact_order_intake,
            self.coming_ledger,
            self.valid_orders,
            self.unexpired_orders,
            facts.filter_provider_invoices(self.sources["invoice"]),
            self.rules,
        )

    def _batches_since(self, date_column: str, start_date: date) -> DataFrame:
        """Build `fact_order_intake` from `start_date` onward.

        Filters on the raw date because Parquet predicate pushdown cannot use the cleaned one.
        """
        recent_intake = self.sources["order_intake"].filter(
            F.col(date_column) >= timestamp_ntz_lit(start_date)
        )
        return facts.fact_order_intake(recent_intake, self.rules)

    def _recent_sorting(self, working_days: int) -> DataFrame:
        """Build `kpi_order_sorting` for a lookback window of `working_days`."""
        start_date = self.rules.calendar.days_before(self.rules.as_of, working_days)[0]
        batches = self._batches_since("intake_date", start_date)
        return self._sorting_of(
            batches, self.sources["order_doc"].filter(_matches_batch_due_date(batches))
        )

    def _sorting_of(self, batches: DataFrame, orders: DataFrame) -> DataFrame:
        electronic_slots = intake.find_electronic_slots(orders, self.rules)
        return intake.kpi_order_sorting(batches, self.dim_provider, electronic_slots)

    def _ledger_of(self, batches: DataFrame) -> DataFrame:
        orders = self.sources["order_doc"]
        payers = self.sources["counterparty"]
        slots = backlog.slot_totals(batches, orders, payers, self.rules)
        return backlog.slot_ledger(slots, self.dim_provider)
