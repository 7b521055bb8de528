"""Tests for the order queue simulation with fixed daily capacity."""

from __future__ import annotations

import random
from bisect import bisect_left
from datetime import timedelta
from itertools import groupby

import pytest

from orderloom import DEFAULT_RULES
from orderloom.functions.calendar import BusinessCalendar
from orderloom.operators.workload import simulate_volume_spikes
from tests.builders import at, day, make_dataframe, make_order, collect_sorted_rows
from tests.comparison import assert_same_rows


def _simulate_reference_queue(
    orders: list[dict], volume_pct: int, capacity: int
) -> list[tuple]:
    working_days = BusinessCalendar(day("2020-01-01"), day("2060-01-01")).working_days
    day_index = 0
    remaining_capacity = 100 * capacity
    processed = []
    for row in sorted(orders, key=lambda row: (row["erstellt_am"], row["order_id"])):
        created_date = row["erstellt_am"].date()
        remaining_work = volume_pct
        if working_days[day_index] < created_date:
            day_index = bisect_left(working_days, created_date)
            remaining_capacity = 100 * capacity
        while remaining_work > remaining_capacity:
            day_index = day_index + 1
            remaining_work = remaining_work - remaining_capacity
            remaining_capacity = 100 * capacity
        remaining_capacity -= remaining_work
        is_late = (
            row["payout_date"] is not None
            and working_days[day_index] > row["payout_date"].date()
        )
        processed.append(
            (
                created_date.replace(day=1),
                day_index - bisect_left(working_days, created_date),
                is_late,
            )
        )
    monthly_groups = (zip(*rows) for _, rows in groupby(processed, lambda row: row[0]))
    return [
        (
            volume_pct,
            months[0],
            capacity,
            len(wait_days),
            sum(late_flags),
            sum(wait_days) / len(wait_days),
            max(wait_days),
        )
        for months, wait_days, late_flags in monthly_groups
    ]


def test_backlog_carries_over_easter_holidays(spark):
    order_dates = {
        "erstellt_am": at("2024-03-28 09:00"),
        "payout_date": at("2024-04-01"),
    }
    orders_df = make_dataframe(
        spark, "order_doc", [make_order(order_id, **order_dates) for order_id in (1, 2)]
    )
    result_df = simulate_volume_spikes(
        orders_df, DEFAULT_RULES, (100, 150), daily_capacity=2
    )
    actual = collect_sorted_rows(
        result_df, "volume_pct", "late_orders", "mean_wait_days", "max_wait_days"
    )
    assert actual == [(100, 0, 0.0, 0), (150, 1, 0.5, 1)]


def test_matches_sequential_reference_beyond_calendar_range(many_files):
    rng, orders = random.Random(5), []
    for order_id in range(400):
        day_offset = 30 if order_id % 3 == 0 else rng.randrange(200)
        created_at = at("2024-09-01") + timedelta(day_offset, hours=rng.randrange(3))
        payout_date = (
            created_at + timedelta(rng.randrange(-2, 40)) if order_id % 7 else None
        )
        orders.append(
            make_order(order_id, erstellt_am=created_at, payout_date=payout_date)
        )
    volume_pcts = (40, 125, 2000)
    orders_df = make_dataframe(many_files, "order_doc", orders)
    result_df = simulate_volume_spikes(
        orders_df, DEFAULT_RULES, volume_pcts, daily_capacity=3
    )
    expected = [
        row
        for volume_pct in volume_pcts
        for row in _simulate_reference_queue(orders, volume_pct, 3)
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_rejects_zero_daily_capacity(spark):
    with pytest.raises(ValueError, match="positive"):
        simulate_volume_spikes(
            make_dataframe(spark, "order_doc", []), DEFAULT_RULES, daily_capacity=0
        )
