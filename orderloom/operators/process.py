"""Process mining for the order lifecycle, from creation through scanning to capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import safe_divide, sum_or_zero, coalesce_zero
from orderloom.functions.dates import (
    clean_date,
    extract_date,
    is_in_valid_range,
    timestamp_ntz_lit,
    seconds_between,
)
from orderloom.operators.backlog import filter_manual_slots, slot_totals
from orderloom.operators.facts import has_provider, is_active
from orderloom.operators.shaping import union_by_name
from orderloom.rules import Rules
from orderloom.sources.literals import create_date_range

# Order steps in their expected sequence, mapped to their date columns.
STEP_COLUMNS = {
    "created": "erstellt_am",
    "scanned": "scan_date",
    "captured": "capture_date",
    "due": "payout_date",
}
STAGE_COLUMNS = {
    "create_to_scan": ("erstellt_am", "scan_date"),
    "scan_to_capture": ("scan_date", "capture_date"),
    "create_to_capture": ("erstellt_am", "capture_date"),
}
# Queues that an order enters on creation, mapped to their exit date columns.
QUEUE_EXIT_COLUMNS = {"scan": "scan_date", "capture": "capture_date"}


def _filter_active_orders(order_doc: DataFrame) -> DataFrame:
    return order_doc.filter(has_provider() & is_active())


def _is_valid_interval(start_col: str, end_col: str, rules: Rules) -> Column:
    return (
        is_in_valid_range(start_col, rules)
        & is_in_valid_range(end_col, rules)
        & (F.col(end_col) >= F.col(start_col))
    )


def compute_capture_lead_times(order_doc: DataFrame, rules: Rules) -> DataFrame:
    """Compute each order's lead time from creation to capture in working days."""
    return order_doc.select(
        "order_id",
        extract_date("erstellt_am").alias("from_date"),
        extract_date("capture_date").alias("to_date"),
    ).withColumn("working_days", rules.calendar.between("from_date", "to_date"))


def working_day_throughput(
    working_days: DataFrame, order_doc: DataFrame, rules: Rules
) -> DataFrame:
    """Add daily order counts for each step in `STEP_COLUMNS` to the working-day dimension.

    A step dated on a weekend or holiday counts toward the next working day.
    """
    calendar = rules.calendar
    step_dates = _filter_active_orders(order_doc).select(
        *(extract_date(column).alias(step) for step, column in STEP_COLUMNS.items())
    )
    count_columns = {step: f"{step}_orders" for step in STEP_COLUMNS}
    per_day = (
        step_dates.unpivot([], list(STEP_COLUMNS), "step", "day")
        .filter(F.col("day").between(calendar.first_day, calendar.last_day))
        .groupBy((calendar.number("date_sub(day, 1)") + 1).alias("working_days_nr"))
        .agg(
            *(
                F.count_if(F.col("step") == step).alias(name)
                for step, name in count_columns.items()
            )
        )
    )
    return working_days.join(per_day, "working_days_nr", "left").select(
        *working_days.columns,
        *(coalesce_zero(name).alias(name) for name in count_columns.values()),
    )


def compute_capacity_outlook(
    batches: DataFrame,
    providers: DataFrame,
    order_doc: DataFrame,
    counterparty: DataFrame,
    rules: Rules,
    observed_days: int = 20,
    volume_factor: float = 1.0,
) -> DataFrame:
    """Forecast whether each stage's recent throughput clears its backlog by each upcoming due date.

    Backlog and throughput cover the same orders: those in slots that need manual processing, using
    the ledger's definitions of scanned and finished. A slot's backlog is its announced orders minus
    returned and completed ones, floored at 0. Throughput is orders completed per working day over
    the last `observed_days`. Work is scheduled earliest due date first, starting on `rules.as_of`.
    `shortfall` is the work remaining on the due date with the backlog scaled by `volume_factor`.
    """
    lookback_dates = rules.calendar.days_before(rules.as_of, observed_days)
    completed_columns = {"scan": "gescans", "capture": "fertig"}

    def sum_recent_completions(stage: str) -> Column:
        completed_at = F.col(QUEUE_EXIT_COLUMNS[stage])
        is_recent = (completed_at >= timestamp_ntz_lit(lookback_dates[0])) & (
            completed_at < timestamp_ntz_lit(rules.as_of)
        )
        return sum_or_zero(completed_columns[stage], is_recent).alias(f"{stage}_lately")

    def aggregate_queue(stage: str) -> Column:
        remaining = (
            F.col("announced") - F.col("returned") - F.col(completed_columns[stage])
        )
        return F.struct(
            F.lit(stage).alias("stage"),
            F.sum(F.greatest(remaining, F.lit(0))).alias("open_orders"),
            F.sum(f"{stage}_lately").alias("lately"),
        )

    slots = slot_totals(
        batches,
        order_doc,
        counterparty,
        rules,
        *map(sum_recent_completions, completed_columns),
    )
    # After aggregation, the window functions only process one row per stage and due date.
    upcoming_backlog = (
        filter_manual_slots(slots, providers)
        .groupBy("invoice_print_date")
        .agg(F.array(*map(aggregate_queue, completed_columns)).alias("queues"))
        .select("invoice_print_date", F.inline("queues"))
        .withColumn(
            "orders_per_day",
            F.sum("lately").over(Window.partitionBy("stage")) / len(lookback_dates),
        )
        .filter(F.col("invoice_print_date") >= rules.as_of)
    )
    days_left = rules.calendar.between(
        f"date_sub(DATE'{rules.as_of}', 1)", "invoice_print_date"
    )
    cumulative_window = Window.partitionBy("stage").orderBy("invoice_print_date")
    capacity = F.col("orders_per_day") * F.col("working_days_left")
    return (
        upcoming_backlog.drop("lately")
        .withColumn("working_days_left", days_left)
        .withColumn("orders_due", F.sum("open_orders").over(cumulative_window))
        .withColumn(
            "shortfall",
            F.greatest(F.col("orders_due") * volume_factor - capacity, F.lit(0.0)),
        )
    )


def compute_daily_stage_backlog(
    order_doc: DataFrame, rules: Rules, aged_after_days: int = 2
) -> DataFrame:
    """Compute each queue's end-of-day backlog for every working day up to the reporting date.

    The backlog is a running sum of deltas (+1 on queue entry, -1 on exit), so the cost scales
    with the number of orders rather than orders times days.
    """
    calendar = rules.calendar
    exit_structs = [
        F.struct(F.lit(stage).alias("stage"), extract_date(exit_col).alias("left"))
        for stage, exit_col in QUEUE_EXIT_COLUMNS.items()
    ]
    queue_intervals = (
        _filter_active_orders(order_doc)
        .filter(F.col("erstellt_am").isNotNull())
        .select(
            extract_date("erstellt_am").alias("created"),
            F.inline(F.array(*exit_structs)),
        )
        .groupBy("stage", "created", "left")
        .count()
    )
    created_date = F.col("created")
    exit_date = F.col("left")
    entry_dates = {
        "open_orders": created_date,
        "aged_orders": F.date_add(created_date, aged_after_days),
    }
    delta_structs = [
        F.struct(
            F.when(day.isNotNull(), F.greatest(day, F.lit(calendar.first_day))).alias(
                "datum"
            ),
            F.lit(measure).alias("measure"),
            F.when(
                exit_date.isNull() | (exit_date > entry_date), sign * F.col("count")
            ).alias("step"),
        )
        for measure, entry_date in entry_dates.items()
        for day, sign in ((entry_date, 1), (exit_date, -1))
    ]
    deltas = queue_intervals.select("stage", F.inline(F.array(*delta_structs))).filter(
        F.col("datum") <= rules.as_of
    )
    date_spine = create_date_range(
        order_doc.sparkSession, calendar.first_day, rules.as_of, "datum"
    )
    per_day = (
        union_by_name(
            [
                date_spine.withColumn(
                    "stage", F.explode(F.lit(list(QUEUE_EXIT_COLUMNS)))
                ),
                deltas,
            ]
        )
        .groupBy("stage", "datum")
        .agg(
            *(
                sum_or_zero("step", F.col("measure") == name).alias(name)
                for name in entry_dates
            )
        )
    )
    cumulative_window = Window.partitionBy("stage").orderBy("datum")
    return per_day.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in entry_dates}
    ).filter(calendar.is_working_day("datum"))


def compute_stage_duration_stats(order_doc: DataFrame, rules: Rules) -> DataFrame:
    """Compute the exact mean, median, p95 and max duration in working days per channel and stage.

    Durations are whole days bounded by the calendar, so the quantiles are computed from a small
    histogram without sorting the orders.
    """
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            extract_date(start_col).alias("started"),
            F.when(
                _is_valid_interval(start_col, end_col, rules), extract_date(end_col)
            ).alias("ended"),
        )
        for stage, (start_col, end_col) in STAGE_COLUMNS.items()
    ]
    histogram = (
        _filter_active_orders(order_doc)
        .select("import_type", F.inline(F.array(*stage_structs)))
        .filter(F.col("ended").isNotNull())
        .groupBy(
            "import_type",
            "stage",
            rules.calendar.between("started", "ended").alias("days"),
        )
        .count()
    )
    group_window = Window.partitionBy("import_type", "stage")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("days")),
            "orders": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("orders") * percent, F.col("days"))
        )

    return cumulative.groupBy("import_type", "stage").agg(
        F.sum("count").alias("count_orders"),
        safe_divide(F.sum(F.col("days") * F.col("count")), F.sum("count")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def compute_process_variants(order_doc: DataFrame, rules: Rules) -> DataFrame:
    """Compute the order count, share and mean duration of each process variant (step sequence)."""
    step_dates = _filter_active_orders(order_doc).select(
        *(
            clean_date(column, rules).alias(step)
            for step, column in STEP_COLUMNS.items()
        )
    )
    step_structs = [
        F.struct(
            F.col(step).alias("day"),
            F.lit(position).alias("position"),
            F.when(F.col(step).isNotNull(), step).alias("step"),
        )
        for position, step in enumerate(STEP_COLUMNS)
    ]
    variants = (
        step_dates.dropna(how="all")
        .groupBy(
            F.array_join(F.sort_array(F.array(*step_structs))["step"], ">").alias(
                "variant"
            )
        )
        .agg(
            F.count("*").alias("count_orders"),
            F.avg(F.datediff(F.greatest(*STEP_COLUMNS), F.least(*STEP_COLUMNS))).alias(
                "mean_span_days"
            ),
        )
    )
    # The unpartitioned window is safe because four steps yield at most 64 variants.
    share = safe_divide(
        "count_orders", F.sum("count_orders").over(Window.partitionBy())
    )
    return variants.select(
        "variant", "count_orders", share.alias("share"), "mean_span_days"
    )


def estimate_processing_percentiles(
    order_doc: DataFrame, rules: Rules, accuracy: int = 1000
) -> DataFrame:
    """Estimate each provider's median and p90 time from creation to capture, in seconds.

    The relative rank error of the estimates is at most `1 / accuracy`.
    """
    processing_seconds = seconds_between(F.col("erstellt_am"), F.col("capture_date"))
    return (
        _filter_active_orders(order_doc)
        .filter(_is_valid_interval("erstellt_am", "capture_date", rules))
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("count_orders"),
            F.percentile_approx(processing_seconds, [0.5, 0.9], accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            "provider_id",
            "count_orders",
            F.col("quantiles")[0].alias("p50_seconds"),
            F.col("quantiles")[1].alias("p90_seconds"),
        )
    )
