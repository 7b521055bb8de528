"""KPI tests with manually calculated results, as of Wednesday 2025-04-16 (just before Easter)."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from orderloom import DEFAULT_RULES, Sources, Warehouse
from orderloom.operators.dashboard import dashboard_status
from orderloom.operators.history import dashboard_to_snapshot
from orderloom.operators.process import compute_capacity_outlook
from tests.builders import (
    at,
    day,
    make_order,
    collect_sorted_rows,
    make_service_tables,
    write_tables,
)

MANUAL_PROVIDER = [{"provider_id": 1}]


def _make_intake_batch(
    batch_id: int, intake_date: str, due_date: str, order_count: int
) -> dict:
    return {
        "order_intakeid": batch_id,
        "provider_id": 1,
        "count_orders": order_count,
        "intake_date": at(f"2025-{intake_date}"),
        "invoice_print_date": at(f"2025-{due_date}"),
    }


@pytest.fixture(scope="module")
def backlog(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("backlog"),
        provider=MANUAL_PROVIDER,
        order_intake=[
            _make_intake_batch(1, "04-11", "04-16", 3),
            _make_intake_batch(2, "04-14", "04-17", 1),
            _make_intake_batch(3, "04-14", "04-18", 4),
            _make_intake_batch(4, "04-15", "04-22", 7),
            _make_intake_batch(5, "04-15", "04-28", 2),
        ],
        order_doc=[
            *(
                make_order(
                    order_id,
                    payout_date=at("2025-04-17"),
                    capture_date=at("2025-04-15 10:00"),
                )
                for order_id in (1, 2, 3)
            ),
            make_order(4, payout_date=at("2025-04-22"), deleted=1),
        ],
    )


@pytest.fixture(scope="module")
def expiring(tmp_path_factory) -> str:
    """Write orders with -1, 0, 10, 14, 15, 20, 21, 30, 31, 60 and 61 days until expiry."""
    service_dates = (
        "10-17 10-18 10-28 11-01 11-02 11-07 11-08 11-17 11-18 12-17 12-18".split()
    )
    last_services = {
        100 - index: f"2024-{month_day}"
        for index, month_day in enumerate(service_dates)
    }
    return write_tables(
        tmp_path_factory.mktemp("expiring"),
        provider=MANUAL_PROVIDER,
        order_doc=[make_order(order_id) for order_id in last_services],
        **make_service_tables(last_services),
    )


def test_capture_status_allows_negative_backlog_and_uses_sentinel_for_holidays(
    spark, backlog
):
    status_df = Warehouse.over(spark, backlog).kpi_capture_status
    assert collect_sorted_rows(
        status_df, "working_days_relative", "rest", "pending_scan"
    ) == [
        (0, 3, 3),
        (1, -2, -2),
        (2, 6, 6),
        (6, 2, 2),
        (999, 4, 4),
    ]


def test_dashboard_clamps_ranges_after_summing_and_totals_per_day(spark, backlog):
    row = dashboard_to_snapshot(Warehouse.over(spark, backlog).kpi_dashboard).first()
    assert (row.e1, row.e2) == (5, 17)
    assert (row.s1, row.s2, row.s3) == (4, 6, 12)
    assert (row.d0, row.d1, row.d2, row.d3) == (3, 7, 7, 15)


def test_live_status_with_custom_thresholds_and_zero_e1_lag(spark, backlog):
    live_df = Warehouse.over(
        spark, backlog, replace(DEFAULT_RULES, e1_lag=0)
    ).kpi_dashboard
    status_df = dashboard_status(
        dashboard_to_snapshot(live_df), warning_above=11, critical_above=12
    )
    assert collect_sorted_rows(status_df, "e1", "s3_status", "s3_color") == [
        (9, "Warnung", "#ffc107")
    ]


def _run_capacity_outlook(spark, location: str, **options):
    warehouse = Warehouse.over(spark, location)
    tables = (warehouse.sources[name] for name in ("order_doc", "counterparty"))
    return compute_capacity_outlook(
        warehouse.fact_order_intake,
        warehouse.dim_provider,
        *tables,
        DEFAULT_RULES,
        **options,
    )


def test_throughput_and_backlog_use_same_order_filters(spark, tmp_path):
    processing_dates = dict.fromkeys(
        ("scan_date", "capture_date"), at("2025-04-15 10:00")
    )
    future_date = at("2025-04-17")
    past_date = at("2025-04-15")
    location = write_tables(
        tmp_path,
        provider=[*MANUAL_PROVIDER, {"provider_id": 2, "service_type_id": 10}],
        order_intake=[
            _make_intake_batch(1, "04-14", "04-17", 12),
            _make_intake_batch(2, "04-14", "04-15", 1),
            _make_intake_batch(3, "04-14", "04-17", 50) | {"provider_id": 2},
        ],
        order_doc=[
            make_order(1, payout_date=future_date, **processing_dates),
            make_order(2, payout_date=future_date, in_progress=1, **processing_dates),
            make_order(3, payout_date=past_date, **processing_dates),
            make_order(4, payout_date=future_date, provider_id=2, **processing_dates),
            make_order(5, payout_date=at("2025-04-30"), **processing_dates),
        ],
    )
    outlook_df = _run_capacity_outlook(spark, location, observed_days=1)
    assert collect_sorted_rows(
        outlook_df, "stage", "open_orders", "orders_per_day", "shortfall"
    ) == [
        ("capture", 11, 2, 7),
        ("scan", 10, 3, 4),
    ]


def test_shortfall_with_doubled_backlog(spark, backlog):
    outlook_df = _run_capacity_outlook(spark, backlog, observed_days=1, volume_factor=2)
    capture_rows = collect_sorted_rows(
        outlook_df.filter("stage = 'capture'"), "invoice_print_date", "shortfall"
    )
    assert [shortfall for _, shortfall in capture_rows] == [3, 0, 8, 17, 9]


def test_expiry_buckets(spark, expiring):
    assert Warehouse.over(spark, expiring).kpi_expiry.first().asDict() == {
        "abfragedatum": day("2025-04-16"),
        "monatsende": day("2025-04-30"),
        "working_days_to_month_end": 8,
        "expiringe_vo_gesamt": 2,
        "d4_expiringe_vo_ohne_kr": 2,
        "kritisch_naechste_20_tage": 5,
        "warnung_naechste_30_tage": 2,
        "kritisch_ohne_kr": 5,
        "bereits_expired": 1,
        "durchschnitt_days_until_expiry": pytest.approx(26.2),
    }


def test_critical_order_ids_are_sorted_by_days_until_expiry(spark, expiring):
    detail_df = Warehouse.over(spark, expiring).kpi_expiry_detail
    assert collect_sorted_rows(
        detail_df, "expiry_status", "count_orders", "kritische_order_ids"
    ) == [
        ("Kritisch (<=20 Tage)", 5, "99, 98"),
        ("Warnung (<=30 Tage)", 2, None),
    ]


def test_shorter_retention_expires_more_orders(spark, expiring):
    warehouse = Warehouse.over(
        spark, expiring, replace(DEFAULT_RULES, retention_days=150)
    )
    assert warehouse.kpi_expiry.first().bereits_expired == 7


def test_payout_date_with_time_component_matches_only_in_sorting_basis(spark, tmp_path):
    location = write_tables(
        tmp_path,
        provider=MANUAL_PROVIDER,
        order_intake=[_make_intake_batch(1, "04-14", "04-17", 5)],
        order_doc=[make_order(1, import_type=1, payout_date=at("2025-04-17 09:30"))],
    )
    warehouse = Warehouse.over(spark, location)
    assert warehouse.kpi_order_sorting.first().sorting == 5
    assert warehouse.batch_capture_ledger.first().manual_capture == 5
    assert (
        warehouse.kpi_order_sorting_basis.first().sortier_grund
        == "Bereits elektronisch"
    )


def test_unconfirmed_invoice_counts_once_and_only_if_non_empty(spark, tmp_path):
    def make_invoice(invoice_id: int, **overrides: object) -> dict:
        unconfirmed = {"kind": "insurer", "status": 1, "istdeleted": 0}
        return {
            "invoice_id": invoice_id,
            "net_amount": Decimal(invoice_id),
            **unconfirmed,
            **overrides,
        }

    location = write_tables(
        tmp_path,
        invoice=[
            make_invoice(2),
            make_invoice(20, zusatzposition=[None]),
            make_invoice(200, zusatzposition=[]),
        ],
        order_doc=[
            make_order(order_id, invoice_insurer_id=invoice_id)
            for order_id, invoice_id in enumerate((2, 2, 200))
        ],
        importfehler=[{"order_id": 2}, {"order_id": None}],
    )
    row = Warehouse.over(spark, location).kpi_controlling.first()
    assert (row.c1_nettosumme_unbestaetigte_kr, row.c2_count_unbestaetigte_kr) == (
        22,
        2,
    )
    assert (row.summe_0_14_tage, row.summe_ueber_90_tage) == (0, 22)


def test_customer_names_and_codes(spark, empty):
    customers_df = spark.createDataFrame(
        [(7, "über", "Ada"), (8, "ßeta", None), (9, "", ""), (1234567, None, "Bo")],
        "customer_id bigint, last_name string, first_name string",
    )
    dimension_df = Warehouse(
        Sources(spark, empty).replacing(customer=customers_df)
    ).dim_customer
    assert collect_sorted_rows(
        dimension_df, "customer_code", "full_name", "leading_letter"
    ) == [
        ("CUST-000007", "über, Ada", "Ü"),
        ("CUST-000008", None, "ß"),
        ("CUST-000009", ", ", ""),
        ("CUST-1234567", None, None),
    ]
