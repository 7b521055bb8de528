"""What-if simulation of wait times for historical orders at higher volume and fixed capacity.

A FIFO queue needs no time-stepped simulation. An order's completion time is the cumulative work
up to it plus the cumulative idle time, and that idle time is a running maximum (Lindley, 1952).
It only changes between days, so the window functions run over days rather than orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import coalesce_zero
from orderloom.functions.dates import clean_date, extract_date, timestamp_ntz_lit
from orderloom.operators.facts import has_provider, is_active
from orderloom.operators.skew import with_distributed_row_number
from orderloom.rules import Rules

VOLUME_PERCENTAGES = (100, 125, 150, 200)
# The default capacity is the mean daily intake over this many most recent working days.
CAPACITY_DAYS = 20


def simulate_volume_spikes(
    order_doc: DataFrame,
    rules: Rules,
    volume_percentages: Sequence[int] = VOLUME_PERCENTAGES,
    daily_capacity: int | None = None,
) -> DataFrame:
    """Compute waits in working days and missed due dates per volume percentage and creation month.

    Active orders from the calendar's start to the day before `as_of` are processed by creation
    time, then id. At 150 percent, each order uses 1.5 of a working day's `daily_capacity` units.
    Backlog carries over, but unused capacity does not. Orders without a due date are never late.
    """
    if min(volume_percentages, default=0) < 1 or (
        daily_capacity is not None and daily_capacity < 1
    ):
        raise ValueError("Volumes and the daily capacity must be positive")
    calendar = rules.calendar
    created_at = F.col("erstellt_am")
    in_period = (created_at >= timestamp_ntz_lit(calendar.first_day)) & (
        created_at < timestamp_ntz_lit(rules.as_of)
    )
    orders = order_doc.filter(has_provider() & is_active() & in_period).select(
        "order_id",
        "erstellt_am",
        extract_date("erstellt_am").alias("created"),
        clean_date("payout_date", rules).alias("due"),
    )
    queued_orders = with_distributed_row_number(
        orders, "created", ["erstellt_am", "order_id"], "place"
    )
    # Small enough to broadcast: one row per volume percentage and calendar day.
    daily_offsets = F.broadcast(
        _compute_daily_start_offsets(orders, rules, volume_percentages, daily_capacity)
    )
    completion_day = F.expr(
        "(start + bigint(place) * volume_pct - 1) div (100 * daily_capacity)"
    )
    wait_days = completion_day - F.col("first_day")
    is_late = F.isnotnull("due") & (completion_day >= calendar.number("due"))
    return (
        queued_orders.join(daily_offsets, "created")
        .groupBy(
            "volume_pct",
            F.trunc("created", "month").alias("created_month"),
            "daily_capacity",
        )
        .agg(
            F.count("*").alias("count_orders"),
            F.count_if(is_late).alias("late_orders"),
            F.avg(wait_days).alias("mean_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )


def _compute_daily_start_offsets(
    orders: DataFrame,
    rules: Rules,
    volume_percentages: Sequence[int],
    daily_capacity: int | None,
) -> DataFrame:
    """Compute the `start` offset of each day's orders, in hundredths of a capacity unit.

    `first_day` is the zero-based index of the first working day on which they could be processed.
    """
    volume_window = Window.partitionBy("volume_pct")
    running_window = volume_window.orderBy("created")
    if daily_capacity is None:
        is_recent = (
            F.col("created")
            >= rules.calendar.days_before(rules.as_of, CAPACITY_DAYS)[0]
        )
        recent_intake = coalesce_zero(
            F.sum(F.when(is_recent, F.col("count"))).over(volume_window)
        )
        capacity = F.greatest(F.ceil(recent_intake / CAPACITY_DAYS), F.lit(1))
    else:
        capacity = F.lit(daily_capacity).cast("long")
    measures = {
        "daily_capacity": capacity,
        "first_day": rules.calendar.number("date_sub(created, 1)"),
        "earlier_work": (F.sum("count").over(running_window) - F.col("count"))
        * F.col("volume_pct"),
    }
    unused_capacity = 100 * F.col("daily_capacity") * F.col("first_day") - F.col(
        "earlier_work"
    )
    return (
        orders.groupBy("created")
        .count()
        .withColumn("volume_pct", F.explode(F.lit(sorted(set(volume_percentages)))))
        .withColumns(measures)
        .withColumn(
            "start", F.col("earlier_work") + F.max(unused_capacity).over(running_window)
        )
    )
