"""Test that sketch-based reports match the exact values within their error bounds."""

from __future__ import annotations

from math import ceil, floor

import pytest

from orderloom.queries import hosts, reports
from orderloom.queries.specifications import render_specification
from tests.comparison import connect

CUSTOMERS_SERVED_SQL = """
SELECT coalesce(month, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM (SELECT *, strftime(datum, '%Y-%m') AS month FROM appointment)
JOIN order_line USING (order_line_id)
JOIN order_doc USING (order_id)
WHERE datum BETWEEN '2000-01-01' AND '2025-04-16'
GROUP BY ROLLUP (month)
"""
SECONDS_TO_CAPTURE_SQL = """
SELECT provider_id, list_sort(list((epoch_us(capture_date) - epoch_us(erstellt_am)) // 1000000))
FROM order_doc
WHERE provider_id > 0 AND deleted = 0 AND erstellt_am >= '2000-01-01'
    AND capture_date BETWEEN erstellt_am AND '2026-04-16'
GROUP BY provider_id
"""


@pytest.fixture(params=["sample", "odd", "empty"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def _get_values_near_quantile(
    sorted_values: list, quantile: float, tolerance: float
) -> list:
    min_rank = max(floor((quantile - tolerance) * len(sorted_values)), 1)
    return sorted_values[
        min_rank - 1 : ceil((quantile + tolerance) * len(sorted_values))
    ]


def test_distinct_order_and_customer_counts_within_tolerance(spark, location):
    exact = {
        period: counts
        for period, *counts in connect(location).sql(CUSTOMERS_SERVED_SQL).fetchall()
    }
    estimates = reports.approx_customers_served(spark, location).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        appointments, *distinct_counts = exact[row.period]
        assert row.appointments == appointments
        for estimate, count in zip(
            (row.approx_orders, row.approx_customers), distinct_counts
        ):
            assert abs(estimate - count) <= 0.05 * count


def test_processing_percentiles_within_tolerance(spark, location):
    exact = dict(connect(location).sql(SECONDS_TO_CAPTURE_SQL).fetchall())
    estimates = reports.approx_processing_percentiles(spark, location).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        seconds = exact[row.provider_id]
        assert row.count_orders == len(seconds)
        assert row.p50_seconds in _get_values_near_quantile(seconds, 0.5, 0.01)
        assert row.p90_seconds in _get_values_near_quantile(seconds, 0.9, 0.01)


def test_statement_latency_percentiles_within_tolerance(spark, location):
    calls_sql = render_specification("statement_calls")
    sql = f"SELECT host, list_sort(list(duration_ms::DOUBLE)) FROM ({calls_sql}) GROUP BY host"
    exact = dict(connect(location).sql(sql).fetchall())
    estimates = hosts.approx_statement_latency(spark, location).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        durations = exact[row.host]
        assert (row.calls, row.slow_calls) == (
            len(durations),
            sum(ms >= 5000 for ms in durations),
        )
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert estimate in _get_values_near_quantile(durations, quantile, 0.005)
