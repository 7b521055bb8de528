"""Change data capture (CDC) for order lines and service events."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from orderloom import DEFAULT_RULES, Rules, Sources, Store
from orderloom.cli import main
from orderloom.errors import DataQualityError
from orderloom.operators import service_changes
from orderloom.plans import expiry, reporting, service_sync, sync
from orderloom.plans.store import FACT_EXPIRY
from tests.builders import (
    at,
    day,
    deliver,
    make_order,
    collect_sorted_rows,
    write_tables,
)
from tests.task_metrics import collect_task_metrics

_NO_LINE, _NO_EVENT = (None,) * 2, (None,) * 4


def make_service_event(
    order_line_id: int | None, service_date: str, event_id: int | None = 1
) -> tuple:
    return event_id, order_line_id, at(service_date), at("2025-01-01")


@pytest.fixture
def sources(spark, tmp_path) -> Sources:
    events = [make_service_event(line_id, "2025-01-10") for line_id in (1, 2, 3, None)]
    events += [make_service_event(1, "2025-03-01", None)] * 2 + [
        make_service_event(3, "2025-02-01")
    ] * 3
    columns = ("event_id", "order_line_id", "datum", "erstellt_am")
    location = write_tables(
        tmp_path / "source",
        order_doc=[make_order(key) for key in (1, 2, 3, 4)],
        order_line=[{"order_line_id": key, "order_id": key} for key in (1, 2, 3)],
        appointment=[dict(zip(columns, row)) for row in events],
    )
    return Sources(spark, location)


def write_change_log(spark, log_dir: Path, **changes_by_table: list[tuple]) -> str:
    for table in ("order_line", "appointment"):
        rows = [
            (change_id, op, *before, *after)
            for change_id, op, before, after in changes_by_table.get(table, [])
        ]
        changes_df = spark.createDataFrame(
            rows, service_changes.get_change_log_schema(table)
        )
        changes_df.write.parquet(f"{log_dir}/{table}.parquet")
    return str(log_dir)


def apply_change_log(log_path: str, sources: Sources, store: Store, **options):
    reopened_store = Store(store.spark, store.location)
    return service_sync.sync_service_changes(
        log_path, sources, reopened_store, DEFAULT_RULES, **options
    )


@pytest.fixture
def log(spark, tmp_path) -> str:
    """Write a change log that reassigns line 2 to order 4 and deletes service events.

    The deletes cover order 1's latest service date and one of order 3's three duplicate events.
    """
    deletions = [
        (change_id, "DELETE", make_service_event(1, "2025-03-01", None), _NO_EVENT)
        for change_id in (11, 12, 12)
    ]
    return write_change_log(
        spark,
        tmp_path / "log",
        order_line=[(1, "UPDATE", (2, 2), (2, 9)), (2, "UPDATE", (2, 9), (2, 4))],
        appointment=[
            *deletions,
            (13, "DELETE", make_service_event(3, "2025-02-01"), _NO_EVENT),
        ],
    )


EXPECTED_SERVICES_AFTER_SYNC = [
    (1, day("2025-01-10"), 1),
    (3, day("2025-02-01"), 3),
    (4, day("2025-01-10"), 1),
]


def read_stored_services(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        store[FACT_EXPIRY].read(), "order_id", "last_service_date", "event_count"
    )


def test_changes_are_applied_once_and_preserved_by_later_jobs(
    spark, sources, store, log, tmp_path
):
    reporting.build_expiry_value_schedule(sources, store, DEFAULT_RULES)
    result_df = apply_change_log(
        log, sources, store, also_queue=spark.range(7, 8).toDF("order_id")
    )
    expected_actions = [(1, "UPDATE"), (2, "DELETE"), (3, "UPDATE"), (4, "INSERT")]
    assert collect_sorted_rows(result_df, "order_id", "action") == expected_actions
    assert collect_sorted_rows(store[service_sync.SERVICE_QUEUE].read()) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
        (9,),
    ]
    assert (
        collect_sorted_rows(apply_change_log(log, sources, store), "action")
        == [("KEEP",)] * 3
    )
    sync.daily_sync(sources, store, DEFAULT_RULES)
    assert read_stored_services(store) == EXPECTED_SERVICES_AFTER_SYNC

    lower_id_changes = [(5, "INSERT", _NO_EVENT, make_service_event(2, "2025-04-01"))]
    late_log = write_change_log(spark, tmp_path / "late", appointment=lower_id_changes)
    common_args = ["--warehouse", store.location, "--as-of", "2025-04-16"]
    assert main(["sync-services", "--changes", late_log, *common_args]) == 0
    assert read_stored_services(store)[-1] == (4, day("2025-04-01"), 2)
    assert (
        main(["expiry-schedule", "--output", f"{tmp_path}/schedule", *common_args]) == 0
    )
    expiring_df = spark.read.parquet(f"{tmp_path}/schedule").filter("count_orders > 0")
    assert collect_sorted_rows(expiring_df, "expired_at") == collect_sorted_rows(
        store[FACT_EXPIRY].read(), "expired_at"
    )


def test_retry_completes_interrupted_sync(sources, store, log):
    def inject_failure(*args):
        raise OSError("stopped")

    for patch_target in (
        (service_changes, "repeated"),
        (service_sync, "refresh_expiry_incrementally"),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(*patch_target, inject_failure)
            apply_change_log(log, sources, store)
        assert [order_id for order_id, *_ in read_stored_services(store)] == [1, 2, 3]
    apply_change_log(log, sources, store)
    assert read_stored_services(store) == EXPECTED_SERVICES_AFTER_SYNC
    assert store["appointment"].read().count() == 6


def test_rejects_invalid_change_logs(spark, sources, store, tmp_path):
    invalid_changes = {
        "not stored": (1, "DELETE", (1, 2), _NO_LINE),
        "repeated": (1, "INSERT", _NO_LINE, (1, 2)),
        "operations": (1, None, (1, 1), _NO_LINE),
    }
    for index, (error_pattern, change) in enumerate(invalid_changes.items()):
        with pytest.raises(DataQualityError, match=error_pattern):
            apply_change_log(
                write_change_log(spark, tmp_path / str(index), order_line=[change]),
                sources,
                store,
            )
    assert collect_sorted_rows(store["order_line"].read()) == [(1, 1), (2, 2), (3, 3)]


def test_each_change_affects_one_row_with_null_keys_or_duplicates(
    spark, sources, store, tmp_path
):
    log = write_change_log(
        spark,
        tmp_path / "log",
        order_line=[
            (1, "UPDATE", (1, 1), (1, None)),
            (2, "INSERT", _NO_LINE, (3, 8)),
            (3, "DELETE", (3, 8), _NO_LINE),
        ],
        appointment=[
            (1, "DELETE", make_service_event(None, "2025-01-10"), _NO_EVENT),
            (2, "INSERT", _NO_EVENT, make_service_event(1, "2025-03-01", None)),
            (3, "UPDATE", make_service_event(3, "2025-02-01"), _NO_EVENT),
        ],
    )
    actions = collect_sorted_rows(
        apply_change_log(log, sources, store), "order_id", "action"
    )
    assert actions == [(1, "DELETE"), (2, "KEEP"), (3, "UPDATE")]
    assert collect_sorted_rows(store["order_line"].read()) == [
        (1, None),
        (2, 2),
        (3, 3),
    ]
    unique_events = [
        _NO_EVENT,
        *(make_service_event(line_id, "2025-01-10") for line_id in (1, 2, 3)),
    ]
    duplicate_counts = {
        make_service_event(1, "2025-03-01", None): 3,
        make_service_event(3, "2025-02-01"): 2,
    }
    assert (
        Counter(collect_sorted_rows(store["appointment"].read()))
        == dict.fromkeys(unique_events, 1) | duplicate_counts
    )


@pytest.fixture
def scans_of_events(spark, sources, store, tmp_path):
    """Return a function that syncs one event deletion and reports rows read as full table scans."""
    events_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id event_id",
        "1L order_line_id",
        "TIMESTAMP_NTZ'2025-01-10' datum",
        "TIMESTAMP_NTZ'2025-01-01' erstellt_am",
    )

    def delete_and_count_scans(event_id: int) -> float:
        change = (
            event_id,
            "DELETE",
            make_service_event(1, "2025-01-10", event_id),
            _NO_EVENT,
        )
        log = write_change_log(
            spark, tmp_path / f"log-{event_id}", appointment=[change]
        )
        metrics = collect_task_metrics(
            spark,
            lambda: apply_change_log(
                log, sources.replacing(appointment=events_df), store
            ),
        )
        return metrics.rows_read / 20_000

    return delete_and_count_scans


def test_looks_up_stored_events_once_per_change_log(store, scans_of_events):
    scans_of_events(1)
    assert scans_of_events(2) < 5.5
    assert read_stored_services(store) == [(1, day("2025-01-10"), 19_998)]


def test_new_event_detection_skips_already_processed_events(scans_of_events):
    scans_of_events(1)
    assert scans_of_events(2) < 4.5


def test_future_events_take_effect_when_due_without_change_records(
    spark, sources, store, tmp_path
):
    empty_log = write_change_log(spark, tmp_path / "log")
    service_sync.sync_service_changes(
        empty_log, sources, store, Rules(as_of=day("2025-02-15"))
    )
    actions = collect_sorted_rows(
        apply_change_log(empty_log, sources, store), "order_id", "action"
    )
    assert actions == [(1, "UPDATE"), (2, "KEEP"), (3, "KEEP")]


def test_detects_events_that_arrived_before_initial_snapshot(
    spark, sources, store, tmp_path
):
    expiry.refresh_expiry(sources, store, DEFAULT_RULES)
    unlogged_event = {
        "event_id": 1,
        "order_line_id": 2,
        "datum": at("2025-04-01"),
        "erstellt_am": None,
    }
    deliver(sources.location, "appointment", [unlogged_event])
    result_df = apply_change_log(
        write_change_log(spark, tmp_path / "log"),
        Sources(spark, sources.location),
        store,
    )
    assert collect_sorted_rows(result_df, "order_id", "action") == [
        (1, "KEEP"),
        (2, "UPDATE"),
        (3, "KEEP"),
    ]


def test_row_replication_handles_large_and_zero_counts(spark):
    counts_df = spark.createDataFrame([(1, 150_000), (2, 0)], "key int, copies bigint")
    assert collect_sorted_rows(
        service_changes.repeated(counts_df).groupBy("key").count()
    ) == [(1, 150_000)]
