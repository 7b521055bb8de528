"""Tests for data quality and throughput reports, with manually calculated results."""

from __future__ import annotations

from decimal import Decimal

from orderloom.queries import reports
from tests.builders import at, day, make_order, collect_sorted_rows, write_tables

DUE_DATE = at("2025-04-17")


def _make_intake_batch(batch_id: int, **overrides: object) -> dict:
    dates = {"intake_date": at("2025-04-14"), "invoice_print_date": DUE_DATE}
    return {
        "order_intakeid": batch_id,
        "provider_id": 1,
        "count_orders": 5,
        **dates,
        **overrides,
    }


def test_unmatched_orders_report_first_applicable_reason(spark, tmp_path):
    location = write_tables(
        tmp_path,
        provider=[{"provider_id": 1}],
        order_intake=[_make_intake_batch(1)],
        order_doc=[
            make_order(1, payout_date=DUE_DATE),
            make_order(2, provider_id=9),
            make_order(3),
            make_order(4, payout_date=at("1999-12-31")),
            make_order(5, payout_date=at("2025-04-18 09:00")),
            make_order(6, payout_date=at("2025-04-17 09:00")),
            make_order(7, deleted=1),
        ],
    )
    assert collect_sorted_rows(
        reports.unmatched_orders(spark, location), "order_id", "reason"
    ) == [
        (2, "unknown_provider"),
        (3, "no_due_date"),
        (4, "implausible_due_date"),
        (5, "no_batch"),
        (6, "time_of_day"),
    ]


def test_duplicate_batches_must_match_on_provider_dates_and_count(spark, tmp_path):
    batches = [
        _make_intake_batch(3),
        _make_intake_batch(2),
        _make_intake_batch(4, intake_date=at("2025-04-14 15:00")),
        _make_intake_batch(5, count_orders=6),
        _make_intake_batch(6, provider_id=2),
        _make_intake_batch(7, intake_date=None),
        _make_intake_batch(8, intake_date=None),
    ]
    duplicates_df = reports.duplicate_batches(
        spark, write_tables(tmp_path, order_intake=batches)
    )
    assert collect_sorted_rows(
        duplicates_df, "order_intakeid", "original_id", "entries"
    ) == [(3, 2, 3), (4, 2, 3)]


def test_import_error_blocked_amount_includes_only_otherwise_valid_orders(
    spark, tmp_path
):
    march_fields = {"erstellt_am": at("2025-03-31 23:00"), "net_amount": Decimal(10)}
    location = write_tables(
        tmp_path,
        order_doc=[
            *(make_order(order_id, **march_fields) for order_id in (1, 2, 3)),
            make_order(4, deleted=1, **march_fields),
            make_order(5, provider_id=0, **march_fields),
            make_order(6, import_type=4),
        ],
        importfehler=[{"order_id": order_id} for order_id in (1, 1, 4, 5, 99, None)],
    )
    assert collect_sorted_rows(reports.import_error_report(spark, location)) == [
        (0, day("2025-03-01"), 4, 2, 3, 0.5, Decimal(10)),
        (4, None, 1, 0, 0, 0.0, Decimal(0)),
    ]


def test_easter_throughput_rolls_forward_to_next_working_day(spark, tmp_path):
    thursday, good_friday, easter_monday = (
        at(f"2025-04-{day_of_month} 12:00") for day_of_month in (17, 18, 21)
    )
    orders = [
        make_order(
            1, erstellt_am=thursday, scan_date=good_friday, capture_date=easter_monday
        ),
        make_order(
            2, erstellt_am=thursday, scan_date=thursday, payout_date=at("2025-04-22")
        ),
        make_order(3, erstellt_am=thursday, deleted=1),
    ]
    throughput_df = reports.working_day_throughput(
        spark, write_tables(tmp_path, order_doc=orders)
    )
    count_columns = [
        f"{step}_orders" for step in ("created", "scanned", "captured", "due")
    ]
    assert [
        row
        for row in collect_sorted_rows(throughput_df, "datum", *count_columns)
        if any(row[1:])
    ] == [
        (day("2025-04-17"), 2, 1, 0, 0),
        (day("2025-04-22"), 0, 1, 1, 1),
    ]
