"""Test that replayed expiry KPIs match the point-in-time counts for each day."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import pytest

from orderloom import Rules
from orderloom.queries.reports import expiry_kpi_replay
from tests.builders import at, day, make_order, collect_sorted_rows, write_tables
from tests.task_metrics import collect_task_metrics

DAYS = [day("2024-04-16") + timedelta(offset) for offset in range(366)]

ServiceDatesByOrder = dict[int, list[datetime]]


def make_source_tables(services: ServiceDatesByOrder) -> dict[str, list[dict]]:
    """Build orders whose services alternate between two lines. Orders with odd IDs are billed."""
    return {
        "order_doc": [
            make_order(order_id, invoice_insurer_id=order_id % 2 or None)
            for order_id in services
        ],
        "order_line": [
            {"order_line_id": 2 * order_id + line_index, "order_id": order_id}
            for order_id in services
            for line_index in (0, 1)
        ],
        "appointment": [
            {"order_line_id": 2 * order_id + index % 2, "datum": service_ts}
            for order_id, timestamps in services.items()
            for index, service_ts in enumerate(timestamps)
        ],
    }


def compute_reference_counts(
    as_of: date, services: ServiceDatesByOrder, retention_days: int = 180
) -> tuple:
    midnight = datetime.combine(as_of, time())
    expiry_by_order = {
        order_id: max(past_services).date() + timedelta(retention_days)
        for order_id, timestamps in services.items()
        if (
            past_services := [
                service_ts for service_ts in timestamps if service_ts <= midnight
            ]
        )
    }
    month_start = as_of.replace(day=1)
    expiring_ids = [
        order_id
        for order_id, expiry in expiry_by_order.items()
        if expiry > as_of and expiry.replace(day=1) == month_start
    ]
    unbilled_ids = [order_id for order_id in expiring_ids if order_id % 2 == 0]
    expired = [expiry for expiry in expiry_by_order.values() if expiry < as_of]
    return (
        as_of,
        len(expiry_by_order),
        len(expiring_ids),
        len(unbilled_ids),
        len(expired),
    )


@pytest.mark.parametrize("retention_days", [180, 400, 45, 33, 31, 0])
def test_replay_matches_reference_for_varying_service_gaps(
    spark, tmp_path, retention_days
):
    start_times = [
        at("2024-04-13") + timedelta(hours=12 * index) for index in range(740)
    ]
    start_times += [at("2023-01-01"), at("2023-10-25")]
    gaps = [
        timedelta(abs(retention_days - days))
        for days in (40, 32, 31, 30, 29, 28, 0, -2)
    ]
    service_pairs = ([start, start + gap] for start in start_times for gap in gaps)
    services = dict(enumerate(service_pairs, 1))
    location = write_tables(tmp_path, **make_source_tables(services))
    rules = Rules(as_of=DAYS[-1], retention_days=retention_days)
    result_df = expiry_kpi_replay(spark, location, rules)
    assert collect_sorted_rows(result_df) == [
        compute_reference_counts(as_of, services, retention_days) for as_of in DAYS
    ]


def test_duplicates_and_null_keys_do_not_affect_counts(spark, tmp_path):
    services = {
        1: [at("2024-05-01"), at("2024-06-01")],
        2: [at("2024-01-01"), at("2024-09-01")],
    }
    tables = {name: rows * 2 for name, rows in make_source_tables(services).items()}
    tables["order_line"] += [{"order_line_id": 9}, {"order_id": 1}]
    tables["appointment"] += [
        {"order_line_id": line_id, "datum": service_date and at(service_date)}
        for line_id, service_date in [
            (None, "2024-08-01"),
            (9, "2024-08-01"),
            (2, None),
            (2, "1999-12-31"),
        ]
    ]
    result_df = expiry_kpi_replay(spark, write_tables(tmp_path, **tables))
    assert collect_sorted_rows(result_df) == [
        compute_reference_counts(as_of, services) for as_of in DAYS
    ]


def test_closely_spaced_services_are_merged_before_shuffle(spark, tmp_path):
    daily_services = [at("2024-05-01") + timedelta(offset) for offset in range(100)]
    tables = make_source_tables(dict.fromkeys(range(1, 101), daily_services))
    result_df = expiry_kpi_replay(spark, write_tables(tmp_path, **tables))
    assert (
        collect_task_metrics(spark, result_df.collect).rows_shuffled
        < len(tables["appointment"]) / 4
    )
