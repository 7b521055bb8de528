"""Test that an incremental expiry refresh produces the same rows as a full refresh."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import pytest

from orderloom import DEFAULT_RULES, Rules, Sources, Warehouse
from orderloom.errors import DataQualityError
from orderloom.operators.changes import apply_order_export
from orderloom.plans import expiry
from orderloom.plans.store import FACT_EXPIRY
from tests.builders import (
    at,
    day,
    deliver,
    make_dataframe,
    make_order,
    collect_sorted_rows,
    make_service_tables,
    write_tables,
)

LAST_WEEK_RULES = Rules(as_of=day("2025-04-09"))


def test_incremental_refresh_queues_only_affected_orders_and_is_idempotent(
    spark, tmp_path, store
):
    service_tables = make_service_tables(
        {1: "2025-01-10", 2: "2025-01-10", 3: "2025-01-10", 4: "2025-04-12"}
    )
    for event in service_tables["appointment"]:
        event["erstellt_am"] = at("2025-01-10")
    location = write_tables(
        tmp_path,
        order_doc=[make_order(order_id) for order_id in (1, 2, 3, 4)],
        **service_tables,
    )
    assert (
        expiry.refresh_expiry(Sources(spark, location), store, LAST_WEEK_RULES).rows
        == 3
    )

    late_event = {
        "order_line_id": 2,
        "datum": at("2025-02-01"),
        "erstellt_am": at("2025-04-10"),
    }
    deliver(location, "appointment", [late_event])
    orders_df = make_dataframe(
        spark,
        "order_doc",
        [make_order(1), make_order(2), make_order(3, exported=1), make_order(4)],
    )
    sources = Sources(spark, location).replacing(order_doc=orders_df)
    result = expiry.refresh_expiry_incrementally(sources, store, DEFAULT_RULES)
    assert result == expiry.IncrementalRefreshResult(
        queued=3, inserted=1, updated=1, removed=1
    )
    assert collect_sorted_rows(store[expiry.EXPIRY_QUEUE].read()) == [(2,), (3,), (4,)]

    rerun_result = expiry.refresh_expiry_incrementally(sources, store, DEFAULT_RULES)
    assert rerun_result == expiry.IncrementalRefreshResult(
        queued=0, inserted=0, updated=0, removed=0
    )
    stored_df = store[FACT_EXPIRY].read()
    assert collect_sorted_rows(stored_df, "order_id", "days_until_expiry") == [
        (1, 84),
        (2, 106),
        (4, 176),
    ]


def test_refresh_with_duplicate_orders_fails_and_preserves_stored_fact(
    spark, tmp_path, store
):
    location = write_tables(
        tmp_path, order_doc=[make_order(1)], **make_service_tables({1: "2025-01-10"})
    )
    expiry.refresh_expiry(Sources(spark, location), store, LAST_WEEK_RULES)
    deliver(location, "order_doc", [make_order(1)])
    with pytest.raises(DataQualityError):
        expiry.refresh_expiry(Sources(spark, location), store, DEFAULT_RULES)
    fact_df = expiry.get_expiry_fact(Sources(spark, location), DEFAULT_RULES, store)
    assert collect_sorted_rows(fact_df, "days_until_expiry", "fact_as_of") == [
        (91, LAST_WEEK_RULES.as_of)
    ]
    assert not any("appointment" in file for file in fact_df.inputFiles())


def test_incremental_refresh_detects_changes_outside_order_table(
    spark, tmp_path, store
):
    service_tables = make_service_tables(dict.fromkeys(range(1, 8), "2024-01-10"))
    events = [
        event | {"erstellt_am": at("2024-01-10")}
        for event in service_tables["appointment"]
    ]
    order_overrides = {4: {"counterparty_id": 9}, 5: {"payout_date": at("2026-04-12")}}
    unchanged_tables = {
        "order_doc": [
            make_order(order_id, **order_overrides.get(order_id, {}))
            for order_id in range(1, 8)
        ],
        "order_line": service_tables["order_line"],
    }
    import_errors = [{"order_id": 2}]
    initial_location = write_tables(
        tmp_path / "a",
        appointment=events,
        importfehler=import_errors,
        **unchanged_tables,
    )
    expiry.refresh_expiry(Sources(spark, initial_location), store, LAST_WEEK_RULES)

    # Changes by order: 1 gets an event with no creation timestamp, 2 has its import error cleared,
    # 3 gets a new import error, the counterparty of 4 becomes retail, the due date of 5 enters the
    # valid date range, and the event of 7 is deleted.
    updated_location = write_tables(
        tmp_path / "b",
        appointment=[*events[:6], {"order_line_id": 1, "datum": at("2025-03-01")}],
        importfehler=[{"order_id": 3}],
        counterparty=[{"counterparty_id": 9, "account_class": "retail"}],
        **unchanged_tables,
    )
    sources = Sources(spark, updated_location)
    queue_df = make_dataframe(spark, "importfehler", [{"order_id": 7}])
    expiry.refresh_expiry_incrementally(
        sources, store, DEFAULT_RULES, queue_df, queue_df.limit(0)
    )
    assert collect_sorted_rows(store[expiry.EXPIRY_QUEUE].read()) == [
        (order_id,) for order_id in (1, 2, 3, 4, 5, 7)
    ]
    assert collect_sorted_rows(store[FACT_EXPIRY].read()) == collect_sorted_rows(
        Warehouse(sources).fact_expiry
    )


def _measure_shuffle_write_bytes(spark, job: Callable[[], object]) -> int:
    """Run `job` and return its total shuffle write bytes from the Spark event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    start_offset = get_log_size()
    job()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        byte_counts = re.findall(
            rb'"Shuffle Bytes Written":(\d+)',
            log_file.read(get_log_size() - start_offset),
        )
    return sum(map(int, byte_counts))


def test_daily_incremental_refresh_shuffles_less_than_full_refresh(
    spark, data_dir, store
):
    sources = Sources(spark, data_dir / "sf0.1")
    previous_day_rules = Rules(as_of=day("2025-04-15"))
    daily_export_df = sources["order_export"].filter("export_date = '2025-04-16'")
    full_bytes = _measure_shuffle_write_bytes(
        spark, lambda: expiry.refresh_expiry(sources, store, previous_day_rules)
    )
    incremental_bytes = _measure_shuffle_write_bytes(
        spark,
        lambda: expiry.refresh_expiry_incrementally(
            sources, store, DEFAULT_RULES, None, daily_export_df
        ),
    )
    assert incremental_bytes < full_bytes / 3
