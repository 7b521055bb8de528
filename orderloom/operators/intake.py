"""Intake KPIs: the number of incoming orders that require manual sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import sum_or_zero
from orderloom.functions.dates import clean_date, extract_date, is_midnight
from orderloom.operators.facts import is_electronic, is_active, is_original
from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import lookup_join
from orderloom.rules import Rules
from orderloom.sources.literals import create_literal_df

# No foreign key links batches and orders, so the join key is the slot: (provider, due date).
SLOT_KEY_COLUMNS = ["provider_id", "invoice_print_date"]

# The reason shown for a batch whose provider is exempt from sorting, by sorting category.
EXEMPTION_REASONS = {
    "Automatic": "Automatischer ServiceType",
    "Sentinel": "Sentinel",
    "SourceSystem": "Hat SourceSystem",
    "DoNotCapture": "DoNotCapture",
}
ALREADY_ELECTRONIC = "Bereits elektronisch"
NEEDS_SORTING = "Manuell sorting"

# Length of the E2 rolling sum and of the intake KPI reporting period, in working days.
E2_DAYS = 3
REPORTED_DAYS = 30
# Lookback period for the per-batch sorting detail, in months.
BASIS_MONTHS = 3


def assign_order_slots(order_doc: DataFrame) -> DataFrame:
    """Add the slot due date to raw orders. Only midnight payout timestamps can match a batch."""
    matchable = order_doc.filter(
        is_midnight("payout_date") & F.isnotnull("provider_id")
    )
    return matchable.withColumn("invoice_print_date", extract_date("payout_date"))


def find_electronic_slots(order_doc: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct slots in which an active original order arrived electronically."""
    electronic_orders = assign_order_slots(order_doc).filter(
        is_electronic(rules) & is_active() & is_original()
    )
    return electronic_orders.select(*SLOT_KEY_COLUMNS).distinct()


def kpi_order_sorting(
    batches: DataFrame, providers: DataFrame, electronic_slots: DataFrame
) -> DataFrame:
    """Count received, top-tier (sentinel) and manual-sorting orders for each intake day.

    Orders from `DoNotCapture` providers still require sorting, so they are included.
    """
    batch_totals = batches.groupBy(*SLOT_KEY_COLUMNS, "intake_date").agg(
        F.sum("count_orders").alias("orders")
    )
    categories = providers.select("provider_id", "is_sentinel", "sorting_category")
    slot_flags = electronic_slots.withColumn("electronic", F.lit(True))
    classified = lookup_join(
        lookup_join(batch_totals, categories, "provider_id", "inner"),
        slot_flags,
        SLOT_KEY_COLUMNS,
    )
    needs_sorting = F.col("sorting_category").isin("Manual", "DoNotCapture") & F.isnull(
        "electronic"
    )
    return classified.groupBy("intake_date").agg(
        sum_or_zero("orders").alias("eingang"),
        sum_or_zero("orders", F.col("is_sentinel") == 1).alias("of_which_sentinel"),
        sum_or_zero("orders", needs_sorting).alias("sorting"),
    )


def kpi_order_sorting_basis(
    batches: DataFrame,
    providers: DataFrame,
    valid_orders: DataFrame,
    rules: Rules,
    months: int = BASIS_MONTHS,
) -> DataFrame:
    """Return each recent batch with its count of orders to sort manually, and the reason.

    Here a batch is electronic only if it matches an electronic order in `valid_orders`. The match
    is on provider and due date, ignoring the time of day.
    """
    electronic_slots = (
        valid_orders.filter(is_electronic(rules))
        .select(
            "provider_id", clean_date("payout_date", rules).alias("invoice_print_date")
        )
        .distinct()
        .withColumn("electronic", F.lit(True))
    )
    recent = batches.filter(F.col("intake_date") >= rules.months_back(months))
    category = F.col("sorting_category")
    reason = F.coalesce(
        *(F.when(category == name, label) for name, label in EXEMPTION_REASONS.items()),
        F.when(F.col("electronic"), ALREADY_ELECTRONIC),
        F.lit(NEEDS_SORTING),
    )
    sorting_count = F.when(reason == NEEDS_SORTING, F.col("count_orders")).otherwise(0)
    return lookup_join(
        lookup_join(recent, electronic_slots, SLOT_KEY_COLUMNS),
        providers,
        "provider_id",
        "inner",
    ).select(
        "order_intakeid",
        "intake_date",
        "provider_id",
        "customer_no",
        "company_name",
        "count_orders",
        "is_sentinel",
        "service_type_id",
        "sorting_category",
        sorting_count.alias("count_zu_sorting"),
        reason.alias("sortier_grund"),
    )


def kpi_order_intake(
    sorting: DataFrame, rules: Rules, working_days: int = REPORTED_DAYS
) -> DataFrame:
    """Compute daily E1 and E2 for the last `working_days`, ignoring intake on non-working days."""
    days = rules.calendar.days_before(rules.as_of, working_days)
    date_spine = create_literal_df(
        sorting.sparkSession,
        ({"datum": day, "offset": index - len(days)} for index, day in enumerate(days)),
        "datum date, offset int",
    )
    intake = sorting.filter(F.col("intake_date").isin(*days)).select(
        F.col("intake_date").alias("datum"), "sorting"
    )
    per_day = (
        union_by_name([date_spine, intake])
        .groupBy("datum")
        .agg(
            F.max("offset").alias("working_days_relative_to_today"),
            sum_or_zero("sorting").alias("sorting"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per reported day.
    date_window = Window.orderBy("datum")
    return per_day.withColumns(
        {
            "e1_vorheriger_tag": F.lag("sorting", rules.e1_lag, 0).over(date_window),
            "e2_letzte_3_tage": F.sum("sorting").over(
                date_window.rowsBetween(1 - E2_DAYS, 0)
            ),
        }
    )


def get_lookback_days(rules: Rules) -> int:
    """Return the number of working days needed to compute the latest E1 and E2."""
    return max(E2_DAYS, rules.e1_lag + 1)


def compute_latest_intake(sorting: DataFrame, rules: Rules) -> DataFrame:
    """Compute the latest E1 and E2 of `kpi_order_intake`, reading only the lookback period."""
    days = rules.calendar.days_before(rules.as_of, get_lookback_days(rules))
    intake_date = F.col("intake_date")
    return sorting.filter(intake_date.isin(*days)).agg(
        sum_or_zero("sorting", intake_date == days[-1 - rules.e1_lag]).alias(
            "e1_last_working_day"
        ),
        sum_or_zero("sorting", intake_date.isin(*days[-E2_DAYS:])).alias(
            "e2_letzte_3_working_days"
        ),
    )
