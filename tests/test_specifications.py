"""Compare queries with their SQL specifications on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom import Rules
from orderloom.queries import get_available_queries
from orderloom.queries.specifications import render_specification
from tests.builders import day
from tests.comparison import assert_matches_sql

# Queries that compute another query's result in a different way and share its specification.
SPECIFICATION_ALIASES = {
    "refresh_expiry": "fact_expiry_calculation",
    "stream_order_sorting": "kpi_order_sorting",
    "stream_capture_status": "kpi_capture_status",
}
# These are covered by separate error-bound, holdout accuracy or round-trip tests.
QUERIES_WITHOUT_SQL = {
    "approx_customers_served",
    "approx_processing_percentiles",
    "approx_statement_latency",
    "host_load_anomalies",
    "intake_forecast",
    "kpi_anomalies",
    "kpi_forecast",
    "late_capture_risk",
    "processing_time_model",
    "repaired_documents",
    "workflow_recommendations",
}
DATASETS = ("sample", "odd", "empty")


def _assert_matches_specification(spark, name: str, location: str) -> None:
    session = spark.newSession()
    # Results must not depend on the time zone, so use one with daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    result_df = get_available_queries()[name](session, location)
    assert_matches_sql(
        result_df, render_specification(SPECIFICATION_ALIASES.get(name, name)), location
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on query planning."""
    locations = {dataset: request.getfixturevalue(dataset) for dataset in DATASETS}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            _assert_matches_specification, spark, name, locations[dataset]
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "as_of"),
    [
        ("kpi_dashboard", "2025-04-18"),
        ("kpi_capture_status", "2025-04-12"),
        ("kpi_expiry", "2025-04-30"),
        ("working_day_throughput", "2025-04-20"),
        ("fact_order", "2024-02-29"),
    ],
)
def test_matches_specification_on_holidays_weekends_and_month_ends(
    spark, odd, name, as_of
):
    result_df = get_available_queries()[name](spark, odd, Rules(day(as_of)))
    assert_matches_sql(result_df, render_specification(name, day(as_of)), odd)
