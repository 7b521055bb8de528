"""The nightly sync and the full nightly cycle, including recovery from partial failures."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderloom import DEFAULT_RULES, Sources, Store
from orderloom.errors import DataQualityError
from orderloom.operators import changes
from orderloom.plans import sync
from orderloom.plans.history import create_history
from orderloom.plans.store import KPI_HISTORY, QUARANTINE, SYNCED_ORDERS
from orderloom.queries.inputs import read_snapshots
from orderloom.queries.specifications import render_specification
from tests.builders import (
    at,
    make_order_change,
    make_dataframe,
    make_order,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql

EARLY, NOON, LATE = (f"2025-04-10 {hour}:00:00" for hour in ("08", "12", "18"))


def test_export_rows_are_parsed_or_quarantined_with_first_reject_reason(spark, store):
    # The malformed values are synthetic test data.
    export_rows = [
        make_order_change(
            1, 1, f" {NOON}.5 ", deleted="True", scan_date="", net_amount="-$1,234.505"
        ),
        make_order_change(2, None, NOON, deleted="maybe"),
        make_order_change(3, 1, "2025-02-30 12:00:00", deleted="maybe"),
        make_order_change(4, 1, "2025-02-30 12:00:00", net_amount="1e3"),
        make_order_change(5, 1, None, net_amount="1e3"),
        make_order_change(6, 1, " "),
    ]
    load_result = sync.load_order_export(
        make_dataframe(spark, "order_export", export_rows * 2), store
    )
    assert load_result == sync.ExportLoadResult(changes=6, accepted=1, rejected=5)
    accepted_df = store[sync.ACCEPTED_CHANGES].read()
    assert collect_sorted_rows(
        accepted_df, "geaendert_am", "deleted", "scan_date", "net_amount"
    ) == [(at(f"{NOON}.500"), 1, None, Decimal("-1234.51"))]
    quarantine_df = store[QUARANTINE].read()
    assert collect_sorted_rows(
        quarantine_df, "change_id", "reject_reason", "original.net_amount"
    ) == [
        (2, "missing_key", None),
        (3, "bad_flag", None),
        (4, "bad_time", "1e3"),
        (5, "bad_amount", "1e3"),
        (6, "missing_version", None),
    ]


def test_load_fails_on_conflicting_rows_with_same_change_id(spark, store):
    export_df = make_dataframe(
        spark,
        "order_export",
        [make_order_change(1, 1, NOON), make_order_change(1, 2, NOON)],
    )
    with pytest.raises(DataQualityError, match="not copies"):
        sync.load_order_export(export_df, store)
    assert not store[sync.ACCEPTED_CHANGES].exists()


def test_merge_keeps_latest_version_regardless_of_arrival_order(spark, store):
    existing_orders = [
        make_order(1, geaendert_am=at(NOON)),
        make_order(2, geaendert_am=at(NOON)),
        make_order(3),
        make_order(4),
    ]
    nightly_exports = [
        [
            make_order_change(10, 1, EARLY),
            make_order_change(21, 2, NOON),
            make_order_change(30, 3, EARLY),
            make_order_change(50, 5, NOON),
        ],
        [make_order_change(20, 2, NOON), make_order_change(51, 5, LATE)],
    ]
    merge_counts = []
    for export_rows in nightly_exports:
        converted_df = changes.convert_export(
            make_dataframe(spark, "order_export", export_rows)
        )
        accepted_df = changes.accepted_changes(converted_df)
        merge_counts.append(
            sync.merge_orders(
                make_dataframe(spark, "order_doc", existing_orders), accepted_df, store
            )
        )
    assert [(counts["rows_before"], counts["inserts"]) for counts in merge_counts] == [
        (4, 1),
        (5, 0),
    ]
    assert collect_sorted_rows(
        store[SYNCED_ORDERS].read(), "order_id", "change_id", "sync_action"
    ) == [
        (1, None, "KEEP"),
        (2, 21, "UPDATE"),
        (3, 30, "UPDATE"),
        (4, None, "KEEP"),
        (5, 51, "INSERT"),
    ]


def test_daily_cycle_logs_failure_and_recovers_on_restart(spark, odd, store):
    def inject_failure(*args):
        raise OSError("storage is gone")

    sources = Sources(spark, odd)
    create_history(store, read_snapshots(spark, odd))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sync, "cleanup_history", inject_failure)
        sync.daily_cycle(sources, store, DEFAULT_RULES)
    assert [
        entry[1:]
        for entry in collect_sorted_rows(store.run_log(), "entry", "stage", "outcome")
    ] == [
        ("convert_export", "OK"),
        ("merge_orders", "OK"),
        ("refresh_expiry", "OK"),
        ("compute_dashboard", "OK"),
        ("snapshot_kpis", "OK"),
        ("cleanup_history", "FAILED"),
    ]
    rows_before_restart = {
        name: collect_sorted_rows(store[name].read())
        for name in (SYNCED_ORDERS, QUARANTINE)
    }

    reopened_store = Store(spark, store.location)
    assert (
        sync.daily_cycle(
            sources, reopened_store, DEFAULT_RULES, incremental=True
        ).count()
        == 10
    )
    assert {
        name: collect_sorted_rows(store[name].read()) for name in rows_before_restart
    } == rows_before_restart
    assert_matches_sql(
        store[KPI_HISTORY].read(), render_specification("daily_cycle"), odd
    )


def test_incremental_merge_rewrites_only_affected_file(many_files, tmp_path):
    store = Store(many_files, tmp_path)
    orders_df = make_dataframe(
        many_files, "order_doc", [make_order(key) for key in range(800)]
    )
    files_per_run = []
    for export_rows in (
        [make_order_change(1, 5, NOON)],
        [make_order_change(2, 790, NOON), make_order_change(3, 900, NOON)],
    ):
        converted_df = changes.convert_export(
            make_dataframe(many_files, "order_export", export_rows)
        )
        counts = sync.merge_orders(
            orders_df, changes.accepted_changes(converted_df), store
        )
        files_per_run.append(set(store[SYNCED_ORDERS].read().inputFiles()))
    assert (len(files_per_run[0]), len(files_per_run[0] - files_per_run[1])) == (8, 1)
    assert counts == {
        "rows_before": 800,
        "inserts": 1,
        "rows_after": 801,
        "repeated_ids": 0,
    }
    affected_keys = {
        key
        for (key,) in collect_sorted_rows(
            store[SYNCED_ORDERS].touched_since(1), "order_id"
        )
    }
    assert {790, 900} <= affected_keys and len(affected_keys) < 200


def test_sparse_upserts_do_not_rewrite_base_files(many_files, tmp_path):
    store = Store(many_files, tmp_path)
    orders_df = make_dataframe(
        many_files, "order_doc", [make_order(key) for key in range(800)]
    )
    sparse_keys = [*range(0, 800, 90), 900]
    files_per_run = []
    for keys, version in (([5], EARLY), (sparse_keys, LATE), ([1, *sparse_keys], NOON)):
        export_df = make_dataframe(
            many_files,
            "order_export",
            [make_order_change(key, key, version) for key in keys],
        )
        accepted_df = changes.accepted_changes(changes.convert_export(export_df))
        counts = sync.merge_orders(orders_df, accepted_df, store)
        files_per_run.append(set(store[SYNCED_ORDERS].read().inputFiles()))
    assert (
        len(files_per_run[0]) == 8
        and files_per_run[0] <= files_per_run[1] & files_per_run[2]
    )
    assert counts == {
        "rows_before": 801,
        "inserts": 0,
        "rows_after": 801,
        "repeated_ids": 0,
    }
    changed_df = store[SYNCED_ORDERS].read().filter("geaendert_am IS NOT NULL")
    expected = {5: at(EARLY), 1: at(NOON), **dict.fromkeys(sparse_keys, at(LATE))}
    assert collect_sorted_rows(changed_df, "order_id", "geaendert_am") == sorted(
        expected.items()
    )


def test_change_history_records_validity_intervals_and_changed_columns(spark):
    orders_df = make_dataframe(
        spark, "order_doc", [make_order(1, geaendert_am=at(EARLY)), make_order(2)]
    )
    export_rows = [
        make_order_change(11, 1, LATE, exported="1", net_amount="5"),
        make_order_change(10, 1, NOON, net_amount="5"),
        make_order_change(12, 3, NOON),
    ]
    converted_df = changes.convert_export(
        make_dataframe(spark, "order_export", export_rows * 2)
    )
    assert collect_sorted_rows(
        changes.build_order_change_history(
            orders_df, changes.accepted_changes(converted_df)
        )
    ) == [
        (1, 1, None, at(EARLY), at(NOON), 0, None),
        (1, 2, 10, at(NOON), at(LATE), 0, "net_amount"),
        (1, 3, 11, at(LATE), None, 1, "exported"),
        (3, 1, 12, at(NOON), None, 1, None),
    ]
