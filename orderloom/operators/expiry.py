"""Expiry: an order can only be billed for a limited time after its last service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    MONEY_SUM,
    to_indicator,
    sum_or_zero,
    coalesce_zero,
)
from orderloom.functions.dates import (
    clean_date,
    extract_date,
    is_midnight,
    timestamp_ntz_lit,
)
from orderloom.operators.facts import valid_orders
from orderloom.operators.shaping import union_by_name
from orderloom.operators.skew import (
    lookup_join,
    salted_lookup_join,
    with_distributed_row_number,
)
from orderloom.rules import Rules
from orderloom.sources.literals import create_date_range

EXPIRY_COLUMNS = (
    "order_id",
    "provider_id",
    "customer_id",
    "counterparty_id",
    "invoice_insurer_id",
    "capture_date",
    "payout_date",
    "last_service_date",
    "event_count",
    "expired_at",
    "days_until_expiry",
    "expiry_status",
    "deleted",
    "order_id_deleted",
    "exported",
    "correction_id",
    "import_type",
    "ohne_insurer_invoice",
)

_MAX_DAYS_IN_MONTH = 31


def filter_rendered_services(appointment: DataFrame, rules: Rules) -> DataFrame:
    """Return appointments from the earliest valid date up to the start of the reporting day."""
    return appointment.filter(
        F.col("datum").between(
            timestamp_ntz_lit(rules.earliest_date), timestamp_ntz_lit(rules.as_of)
        )
    )


def filter_assigned_lines(order_line: DataFrame) -> DataFrame:
    """Return order lines with a non-null `order_id`."""
    return order_line.filter(F.col("order_id").isNotNull())


def last_service(
    order_line: DataFrame,
    appointment: DataFrame,
    rules: Rules,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Return the latest service date and the service event count for each order.

    Events are pre-aggregated by line before the shuffle, so the join is one-to-one regardless
    of how many events a line has. `carry` lists order-level columns of `order_line` to retain.
    """
    per_line = (
        filter_rendered_services(appointment, rules)
        .groupBy("order_line_id")
        .agg(F.max("datum").alias("latest"), F.count("event_id").alias("events"))
    )
    return (
        per_line.join(filter_assigned_lines(order_line), "order_line_id")
        .groupBy("order_id", *carry)
        .agg(
            F.max("latest").cast("date").alias("last_service_date"),
            F.sum("events").alias("event_count"),
        )
    )


def open_orders(
    order_doc: DataFrame,
    import_errors: DataFrame,
    counterparty: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return orders that can expire: valid, not yet exported, and not paid by a retail customer."""
    retail = counterparty.filter(F.col("account_class") == rules.retail_account_class)
    pending = order_doc.filter(F.col("exported") == 0).join(
        retail, "counterparty_id", "left_anti"
    )
    return valid_orders(pending, import_errors).withColumns(
        {
            "capture_date": clean_date("capture_date", rules),
            "payout_date": clean_date("payout_date", rules),
            "correction_id": coalesce_zero("correction_id"),
            "ohne_insurer_invoice": to_indicator(F.col("invoice_insurer_id").isNull()),
        }
    )


def with_expiry(services: DataFrame, rules: Rules) -> DataFrame:
    """Derive expiry date, days left and status from `last_service_date`, as of the reporting day."""
    expiry_date = F.date_add("last_service_date", rules.retention_days)
    days_left = F.datediff(expiry_date, F.lit(rules.as_of))
    status = (
        F.when(days_left < 0, "Bereits expired")
        .when(
            days_left <= rules.critical_days, f"Kritisch (<={rules.critical_days} Tage)"
        )
        .when(days_left <= rules.warning_days, f"Warnung (<={rules.warning_days} Tage)")
        .when(days_left <= rules.watch_days, f"Beobachten (<={rules.watch_days} Tage)")
        .otherwise("Unkritisch")
    )
    return services.withColumns(
        {
            "expired_at": expiry_date,
            "days_until_expiry": days_left,
            "expiry_status": status,
        }
    )


def fact_expiry(orders: DataFrame, services: DataFrame, rules: Rules) -> DataFrame:
    """Inner join `open_orders` to `last_service` and add the expiry columns."""
    return with_expiry(orders.join(services, "order_id"), rules).select(*EXPIRY_COLUMNS)


def unexpired_orders(
    orders: DataFrame, order_line: DataFrame, appointment: DataFrame, rules: Rules
) -> DataFrame:
    """Return the unexpired rows of `fact_expiry`, without `event_count`.

    Only events in the last retention period affect the result, so older ones are filtered out
    at the scan.
    """
    cutoff_date = rules.as_of - timedelta(rules.retention_days)
    recent = appointment.filter(F.col("datum") >= timestamp_ntz_lit(cutoff_date))
    return fact_expiry(orders, last_service(order_line, recent, rules), rules).drop(
        "event_count"
    )


def kpi_expiry(expiry: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate expiry KPIs into one row, excluding orders that replace a deleted order.

    An order that expires today counts as critical but is excluded from the monthly total.
    """
    days_left = F.col("days_until_expiry")
    expires_this_month = F.col("expired_at").between(
        rules.as_of + timedelta(1), rules.month_end
    )
    is_critical = days_left.between(0, rules.critical_days)
    is_unbilled = F.col("ohne_insurer_invoice") == 1
    working_days_to_month_end = rules.calendar.count_between(
        rules.as_of, rules.month_end
    )
    return expiry.filter(F.col("order_id_deleted") == 0).agg(
        F.lit(rules.as_of).alias("abfragedatum"),
        F.lit(rules.month_end).alias("monatsende"),
        F.lit(working_days_to_month_end).alias("working_days_to_month_end"),
        F.count_if(expires_this_month).alias("expiringe_vo_gesamt"),
        F.count_if(expires_this_month & is_unbilled).alias("d4_expiringe_vo_ohne_kr"),
        F.count_if(is_critical).alias("kritisch_naechste_20_tage"),
        F.count_if(
            days_left.between(rules.critical_days + 1, rules.warning_days)
        ).alias("warnung_naechste_30_tage"),
        F.count_if(is_critical & is_unbilled).alias("kritisch_ohne_kr"),
        F.sum(to_indicator(days_left < 0)).alias("bereits_expired"),
        F.avg(F.when(days_left >= 0, days_left)).alias(
            "durchschnitt_days_until_expiry"
        ),
    )


def kpi_expiry_detail(
    expiry: DataFrame, providers: DataFrame, rules: Rules
) -> DataFrame:
    """Summarize orders close to expiry by provider and status, listing the urgent order IDs.

    The ID list is a single string and is never truncated. IDs are sorted and concatenated per
    expiry day first, so the final aggregation only has to combine a few strings.
    """
    days = F.col("days_until_expiry")
    urgent_ids = F.sort_array(
        F.collect_list(F.when(days <= rules.urgent_days, F.col("order_id")))
    )
    per_day = (
        expiry.filter(days.between(0, rules.warning_days))
        .groupBy("provider_id", "expiry_status", days)
        .agg(
            F.count("*").alias("orders"),
            F.sum("ohne_insurer_invoice").alias("unbilled"),
            _listed(urgent_ids.cast("array<string>")).alias("ids"),
        )
    )
    per_status = per_day.groupBy("provider_id", "expiry_status").agg(
        F.sum("orders").alias("count_orders"),
        F.min(days).alias("min_days_until_expiry"),
        F.max(days).alias("max_days_until_expiry"),
        F.sum("unbilled").alias("without_insurer_invoice_count"),
        _listed(F.sort_array(F.collect_list(F.struct(days, "ids")))["ids"]).alias(
            "kritische_order_ids"
        ),
    )
    return providers.select("provider_id", "customer_no", "company_name").join(
        per_status, "provider_id"
    )


def _listed(items: Column) -> Column:
    return F.nullif(F.array_join(items, ", "), F.lit(""))


def compute_expiry_outlook(expiry: DataFrame, rules: Rules) -> DataFrame:
    """Count orders by expiry severity band; expired orders also count as critical."""
    days_left = F.col("days_until_expiry")
    band = (
        F.when(days_left <= rules.warning_days, "KRITISCH")
        .when(days_left <= rules.watch_days, "WARNUNG")
        .otherwise("OK")
    )
    return expiry.groupBy(band.alias("band")).agg(
        F.count("*").alias("count_orders"),
        F.count_if(days_left.between(0, rules.warning_days)).alias(
            "v1_expiring_orders"
        ),
    )


def summarize_expiry(expiry: DataFrame, *group_cols: str) -> DataFrame:
    """Return the order count, unbilled count and min/max days until expiry for each group."""
    return expiry.groupBy(*group_cols).agg(
        F.count("*").alias("count_orders"),
        F.sum("ohne_insurer_invoice").alias("without_invoice"),
        F.min("days_until_expiry").alias("min_days"),
        F.max("days_until_expiry").alias("max_days"),
    )


def build_expiry_worklist(
    expiry: DataFrame, order_doc: DataFrame, rules: Rules, working_days: int = 20
) -> DataFrame:
    """Return orders that expire within `working_days`, ranked by urgency for each provider."""
    end_date = rules.calendar.days_after(rules.as_of, working_days)[-1]
    expiring = (
        expiry.filter(F.col("expired_at").between(rules.as_of, end_date))
        .select("order_id", "provider_id", "expired_at", "ohne_insurer_invoice")
        .join(order_doc.select("order_id", "net_amount"), "order_id")
        .withColumn(
            "working_days_left",
            rules.calendar.between(f"DATE'{rules.as_of}'", "expired_at"),
        )
    )
    return with_distributed_row_number(
        expiring, "provider_id", ["expired_at", "order_id"], "urgency_rank"
    )


def build_event_detail(
    appointment: DataFrame, order_line: DataFrame, rules: Rules
) -> DataFrame:
    """Return events no more than one retention period past expiry, with their count per order.

    The count is aggregated and joined back, because a window would put all of an order's events
    in a single task.
    """
    cutoff_date = rules.as_of - timedelta(2 * rules.retention_days)
    recent = appointment.filter(
        (F.col("datum") >= timestamp_ntz_lit(cutoff_date))
        & F.isnotnull("order_line_id")
    )
    events = recent.select("event_id", "order_line_id", "datum")
    lines = filter_assigned_lines(order_line)
    per_line = events.groupBy("order_line_id").count()
    per_order = (
        per_line.join(lines, "order_line_id")
        .groupBy("order_id")
        .agg(F.sum("count").alias("appointment_count"))
    )
    lines_with_counts = lookup_join(lines, per_order, "order_id", "inner")
    return salted_lookup_join(
        events, lines_with_counts, "order_line_id", per_line
    ).select(
        "event_id",
        "order_id",
        F.date_add(extract_date("datum"), rules.retention_days).alias("expiry_date"),
        "appointment_count",
    )


def replay_expiry_kpis(
    orders: DataFrame,
    order_line: DataFrame,
    appointment: DataFrame,
    first_day: date,
    rules: Rules,
) -> DataFrame:
    """Recompute daily expiry counts for the current `open_orders`, starting at `first_day`.

    Avoids a cross join of orders and dates. An order's expiry date is constant between services,
    so each interval emits +1 on its first day and -1 on the day after its last. A running sum of
    these deltas gives the daily counts.
    """
    intervals = _build_expiry_intervals(
        orders, order_line, appointment, first_day, rules
    )
    start = F.col("start")
    end = F.col("end")
    expiry_date = F.col("expired_at")
    expiry_month_bounds = (
        F.greatest(start, F.trunc(expiry_date, "month")),
        F.least(end, expiry_date),
    )
    measures = {
        "open_orders": (start, end, "orders"),
        "expiringe_vo_gesamt": (*expiry_month_bounds, "orders"),
        "d4_expiringe_vo_ohne_kr": (*expiry_month_bounds, "unbilled"),
        "bereits_expired": (
            F.greatest(start, F.date_add(expiry_date, 1)),
            end,
            "orders",
        ),
    }
    delta_structs = [
        F.struct(
            day.alias("abfragedatum"),
            F.lit(name).alias("measure"),
            F.when(valid_from < valid_to, sign * F.col(weight_col)).alias("step"),
        )
        for name, (valid_from, valid_to, weight_col) in measures.items()
        for day, sign in ((valid_from, 1), (valid_to, -1))
    ]
    deltas = intervals.select(F.inline(F.array(*delta_structs)))
    date_spine = create_date_range(
        orders.sparkSession, first_day, rules.as_of, "abfragedatum"
    )
    per_day = (
        union_by_name(
            [
                date_spine,
                deltas.filter(F.col("abfragedatum").between(first_day, rules.as_of)),
            ]
        )
        .groupBy("abfragedatum")
        .agg(
            *(
                sum_or_zero("step", F.col("measure") == name).alias(name)
                for name in measures
            )
        )
    )
    # An unpartitioned window is safe here: there is only one row per replayed day.
    date_window = Window.orderBy("abfragedatum")
    return per_day.select(
        "abfragedatum",
        *(F.sum(name).over(date_window).alias(name) for name in measures),
    )


def _build_expiry_intervals(
    orders: DataFrame,
    order_line: DataFrame,
    appointment: DataFrame,
    first_day: date,
    rules: Rules,
) -> DataFrame:
    """Count orders by expiry date and the date interval [start, end) in which it applies.

    Until a month before expiry, an order only counts as open, regardless of its expiry date.
    Services are therefore bucketed into periods of the retention length minus one month, and
    each bucket becomes one interval with the expiry date of its latest service.
    """
    # A service takes effect at the first midnight on or after its timestamp.
    effective_date = F.date_add(
        extract_date("datum"), to_indicator(~is_midnight("datum"))
    )
    start = F.greatest(effective_date, F.lit(first_day))
    # Period 0 is reserved for services already effective on `first_day`, which may be of any age.
    period_days = max(rules.retention_days - _MAX_DAYS_IN_MONTH, 1)
    period = F.ceil(F.datediff(start, F.lit(first_day)) / period_days)
    per_line = (
        filter_rendered_services(appointment, rules)
        .groupBy("order_line_id", period.alias("period"))
        .agg(F.min(start).alias("start"), F.max(extract_date("datum")).alias("latest"))
    )
    non_replacements = orders.filter(F.col("order_id_deleted") == 0)
    lines = lookup_join(
        order_line,
        non_replacements.select("order_id", "ohne_insurer_invoice"),
        "order_id",
        "inner",
    )
    # Pre-aggregate so the window processes at most one row per order and period.
    per_order = (
        per_line.join(lines, "order_line_id")
        .groupBy("order_id", "ohne_insurer_invoice", "period")
        .agg(
            F.min("start").alias("start"),
            F.date_add(F.max("latest"), rules.retention_days).alias("expired_at"),
        )
    )
    next_start = F.lead("start").over(Window.partitionBy("order_id").orderBy("start"))
    return (
        per_order.withColumn(
            "end", F.coalesce(next_start, F.lit(rules.as_of + timedelta(1)))
        )
        .groupBy("start", "end", "expired_at")
        .agg(
            F.count("*").alias("orders"),
            F.sum("ohne_insurer_invoice").alias("unbilled"),
        )
    )


def compute_expiry_value_schedule(
    orders: DataFrame, services: DataFrame, rules: Rules
) -> DataFrame:
    """Return the count and net value of `open_orders`, total and unbilled, by upcoming expiry date.

    Every day from `as_of` to the end of the retention period has a row, with 0 if nothing expires.
    Negative amounts are included; orders with a null amount contribute only to the counts.
    """
    end_date = rules.as_of + timedelta(rules.retention_days)
    date_spine = create_date_range(
        orders.sparkSession, rules.as_of, end_date, "expired_at"
    )
    is_unbilled = F.col("ohne_insurer_invoice") == 1
    measures = {
        "count_orders": F.count("order_id"),
        "net_sum": sum_or_zero("net_amount").cast(MONEY_SUM),
        "unbilled_orders": F.count_if(is_unbilled),
        "unbilled_net": sum_or_zero("net_amount", is_unbilled).cast(MONEY_SUM),
    }
    expiring = with_expiry(orders.join(services, "order_id"), rules)
    running_total = F.sum("unbilled_net").over(Window.orderBy("expired_at"))
    return (
        union_by_name([expiring.filter(F.col("expired_at") >= rules.as_of), date_spine])
        .groupBy("expired_at")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .withColumn("cumulative_unbilled_net", running_total.cast(MONEY_SUM))
    )
