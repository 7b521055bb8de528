"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import DEFAULT_RULES, Sources, Store
from orderloom.plans.store import QUARANTINE, SYNCED_ORDERS
from orderloom.queries.specifications import render_specification
from orderloom.sources.adapters import LogFileSource
from orderloom.streaming import hosts, orders, runner
from tests.builders import (
    at,
    make_order_change,
    day,
    deliver,
    make_log_lines,
    make_order,
    collect_sorted_rows,
    make_service_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, connect
from tests.odd_rows import generate_edge_case_tables
from tests.task_metrics import collect_task_metrics

INPUT_BATCH_COUNT = 3


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    inputs: tuple[str, ...]
    table: str


def _bind_default_rules(start_stream: Callable) -> Callable:
    return partial(start_stream, rules=DEFAULT_RULES)


# Keyed by the name of the SQL specification that defines each stream's expected output.
STREAM_CASES = {
    "stream_order_sync": StreamCase(
        orders.start_order_sync, ("order_export",), SYNCED_ORDERS
    ),
    "stream_expiry_fact": StreamCase(
        _bind_default_rules(orders.start_expiry), ("appointment",), orders.LIVE_EXPIRY
    ),
    "kpi_order_sorting": StreamCase(
        _bind_default_rules(orders.start_order_sorting),
        ("order_intake",),
        orders.LIVE_SORTING,
    ),
    "kpi_capture_status": StreamCase(
        _bind_default_rules(orders.start_capture_status),
        ("order_intake", "order_doc"),
        orders.LIVE_CAPTURE_STATUS,
    ),
    "stream_host_metrics_hourly": StreamCase(
        hosts.start_hourly_metrics, ("host_log",), hosts.HOURLY_METRICS
    ),
    "stream_alert_cooldown": StreamCase(
        hosts.start_alert_cooldown, ("host_log",), hosts.SENT_ALERTS
    ),
    "monitor_and_alert": StreamCase(
        hosts.start_monitor, ("host_log",), hosts.MONITOR_ALERTS
    ),
}


def _get_input_batch(rows: list[dict], batch_index: int) -> list[dict]:
    return rows[
        len(rows)
        * batch_index
        // INPUT_BATCH_COUNT : len(rows)
        * (batch_index + 1)
        // INPUT_BATCH_COUNT
    ]


@pytest.mark.parametrize("expected", STREAM_CASES)
def test_stream_recovers_from_restarts_and_mid_batch_failure(
    spark, tmp_path, store, expected
):
    stream = STREAM_CASES[expected]
    tables = generate_edge_case_tables(seed=2)
    location = write_tables(tmp_path, **{**tables, **dict.fromkeys(stream.inputs, [])})

    def ingest_batch(batch_index: int) -> None:
        for name in stream.inputs:
            deliver(location, name, _get_input_batch(tables[name], batch_index))
        stream.start(
            Sources(spark, location), Store(spark, store.location)
        ).awaitTermination()

    def inject_failure(*args):
        raise OSError("stopped after the first table was changed")

    ingest_batch(0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner.BatchWriter, "_tidy", inject_failure)
        with pytest.raises(
            StreamingQueryException, match="stopped after the first table"
        ):
            ingest_batch(1)
    ingest_batch(2)

    sql = render_specification(expected)
    result_df = store[stream.table].read().select(*connect(location).sql(sql).columns)
    assert_matches_sql(result_df, sql, location)


def test_hourly_metrics_are_pre_aggregated_before_shuffle(many_files, tmp_path):
    # The log lines are synthetic test data.
    metric_pairs = " ".join(f"METRIC_{index}=1" for index in range(10))
    times = [
        f"{hour:02}:{minute:02}:00" for hour in range(24) for minute in (0, 15, 30, 45)
    ]
    lines = [
        f"[2025-04-{date} {time}] {metric_pairs}"
        for date in range(10, 15)
        for time in times
    ]
    sources = Sources(
        many_files, write_tables(tmp_path, host_log=make_log_lines("metrics", *lines))
    )
    store = Store(many_files, tmp_path / "warehouse")
    task_metrics = collect_task_metrics(
        many_files, lambda: _run_hourly_metrics(sources, store)
    )
    sample_counts = collect_sorted_rows(store[hosts.HOURLY_METRICS].read(), "samples")
    assert sample_counts == [(4,)] * 1200
    assert task_metrics.rows_shuffled < 2.1 * (len(lines) + len(sample_counts))


def test_hot_host_and_timestamp_key_is_distributed_across_tasks(many_files, tmp_path):
    # The log lines are synthetic test data.
    skewed_lines = make_log_lines(
        "metrics", *["[2025-04-10 03:00:00] CPU_LOAD=1%"] * 4000
    )
    sources = Sources(many_files, write_tables(tmp_path, host_log=skewed_lines))
    store = Store(many_files, tmp_path / "warehouse")
    task_metrics = collect_task_metrics(
        many_files, lambda: _run_hourly_metrics(sources, store)
    )
    assert collect_sorted_rows(store[hosts.HOURLY_METRICS].read(), "samples") == [
        (4000,)
    ]
    assert task_metrics.most_shuffled_to_a_task < len(skewed_lines) / 4


def test_hourly_metrics_skip_duplicate_and_malformed_lines(spark, tmp_path, store):
    # The log lines, including the malformed ones, are synthetic test data.
    format_line = "[2025-04-10 03:10:00] CPU_LOAD={}".format
    valid, *malformed = make_log_lines(
        "metrics", format_line(1), format_line("N/A"), None, "", "[2025-02-30 03:00"
    )
    same_id = {**valid, "text": format_line(3)}
    null_host = {**valid, "line_id": 8, "host": None}
    null_id = {**valid, "line_id": None}
    late = {**valid, "line_id": 9, "text": format_line(7)}
    location = write_tables(tmp_path)
    for lines in (
        [valid, valid, same_id, null_host, null_id, null_id, *malformed],
        [valid, late],
        [late],
    ):
        deliver(location, "host_log", lines)
        _run_hourly_metrics(Sources(spark, location), store)
    hourly_df = store[hosts.HOURLY_METRICS].read()
    assert collect_sorted_rows(
        hourly_df, "samples", "min_value", "mean_value", "max_value"
    ) == [(4, 1, 3, 7)]


def _run_hourly_metrics(sources: Sources, store: Store) -> None:
    hosts.start_hourly_metrics(sources, store).awaitTermination()


def test_scrubbing_writes_each_record_exactly_once_across_restarts(
    spark, tmp_path, store
):
    location = write_tables(tmp_path)
    records = generate_edge_case_tables(seed=2)["host_log"]
    for batch_index in range(INPUT_BATCH_COUNT):
        deliver(location, "host_log", _get_input_batch(records, batch_index))
        hosts.start_scrubbing(Sources(spark, location), store).awaitTermination()
    assert_matches_sql(
        hosts.read_scrubbed_logs(store),
        render_specification("stream_redact_logs"),
        location,
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, store):
    location = write_tables(
        tmp_path, order_doc=[make_order(1)], **make_service_tables({1: "2025-01-10"})
    )
    options = runner.Pace(interval="100 milliseconds")
    query = orders.start_expiry(Sources(spark, location), store, DEFAULT_RULES, options)
    try:
        query.processAllAvailable()
        older_event = {"event_id": 2, "order_line_id": 1, "datum": at("2024-01-10")}
        deliver(location, "appointment", [older_event])
        # A trigger that listed the directory just before the file arrived can end the first wait.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    expiry_df = store[orders.LIVE_EXPIRY].read()
    assert collect_sorted_rows(expiry_df, "last_service_date", "event_count") == [
        (day("2025-01-10"), 2)
    ]


def test_reads_late_file_with_old_modification_time(spark, tmp_path, store):
    location = write_tables(tmp_path, host_log=make_log_lines("server", "on time"))
    hosts.start_scrubbing(Sources(spark, location), store).awaitTermination()
    os.utime(
        deliver(location, "host_log", make_log_lines("server", "late")), (1e9, 1e9)
    )
    hosts.start_scrubbing(Sources(spark, location), store).awaitTermination()
    assert collect_sorted_rows(hosts.read_scrubbed_logs(store), "redacted") == [
        ("late",),
        ("on time",),
    ]


def test_compacts_small_batches_and_quarantines_invalid_changes_once(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    invalid_change = make_order_change(9, None, None)
    version = "2025-04-10 12:00:00"
    location = write_tables(
        tmp_path, order_export=[make_order_change(1, 1, version), invalid_change]
    )
    deliver(
        location, "order_export", [make_order_change(2, 2, version), invalid_change]
    )
    query = orders.start_order_sync(
        Sources(spark, location), store, runner.Pace(max_files=1)
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert len(store[SYNCED_ORDERS].read().inputFiles()) == 1
    assert collect_sorted_rows(store[SYNCED_ORDERS].read(), "order_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        store[QUARANTINE].read(), "change_id", "reject_reason"
    ) == [(9, "missing_key")]


def test_batch_writer_skips_replayed_batch_and_raises_on_lost_checkpoint(spark, store):
    for _ in range(2):
        runner.BatchWriter("alerts", 5).append(store["log"], spark.range(1), ["id"])
    assert store["log"].read().count() == 1
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        runner.BatchWriter("alerts", 0).append(store["log"], spark.range(1), ["id"])


def test_monitor_stores_no_credentials_and_only_warns_on_low_cache_hit_ratio(
    spark, tmp_path, store
):
    # The password is a dummy test value.
    line = "[2025-04-09 03:00:30] CPU_LOAD=91% PG_CACHE_HIT=90% password=madeup"
    location = write_tables(tmp_path, host_log=make_log_lines("metrics", line, line))
    hosts.start_monitor(Sources(spark, location), store).awaitTermination()
    alerts_df = store[hosts.MONITOR_ALERTS].read()
    warnings_df = store[hosts.MONITOR_WARNINGS].read()
    assert collect_sorted_rows(alerts_df, "line_id", "alert_key") == [
        (1, "perf_high_cpu")
    ]
    assert collect_sorted_rows(warnings_df, "line_id", "alert_key") == [
        (1, "low_cache_hit"),
        (2, "low_cache_hit"),
    ]
    for file in Path(store.location).rglob("*.parquet"):
        assert "madeup" not in str(pq.read_table(file).to_pylist())


@pytest.mark.parametrize(
    ("name", "log_name", "message"),
    [
        ("stream_alert_cooldown", "alerts", "disk_full"),
        ("monitor_and_alert", "metrics", "CPU_LOAD=91%"),
    ],
)
def test_alerts_on_out_of_order_lines_but_not_duplicates(
    spark, tmp_path, name, log_name, message
):
    stream = STREAM_CASES[name]
    location = str(tmp_path / "source")
    first, second, third = make_log_lines(
        log_name, *(f"[2025-04-09 0{h}:00:00] {message}" for h in "159")
    )
    for batches in ([[first, third], [second]], [[first, second, third]]):
        for mtime_offset, lines in enumerate(batches):
            os.utime(
                deliver(location, "host_log", lines),
                (1e9 + mtime_offset, 1e9 + mtime_offset),
            )
        store = Store(spark, tmp_path / "store")
        options = runner.Pace(max_files=1)
        stream.start(Sources(spark, location), store, pace=options).awaitTermination()
        assert collect_sorted_rows(store[stream.table].read(), "line_id") == [
            (1,),
            (2,),
            (3,),
        ]


def test_monitor_resumes_reading_plain_log_files_after_restart(spark, tmp_path):
    (tmp_path / "logs/db1").mkdir(parents=True)
    for file_index, times in enumerate(
        [("01:00", "01:30", "03:00"), ("01:00", "03:59", "04:00")]
    ):
        lines = "".join(f"[2025-04-09 {time}:00] CPU_LOAD=91%\n" for time in times)
        (tmp_path / f"logs/db1/metrics.{file_index}.log").write_text(
            f"no stamp\n{lines}"
        )
        store = Store(spark, tmp_path / "store")
        hosts.start_monitor(
            LogFileSource(spark, tmp_path / "logs"), store
        ).awaitTermination()
    assert collect_sorted_rows(store[hosts.MONITOR_ALERTS].read(), "host", "ts") == [
        ("db1", at(f"2025-04-09 {time}")) for time in ("01:00", "03:00", "04:00")
    ]


@pytest.mark.parametrize(
    ("name", "table", "late_rows"),
    [
        (
            "stream_order_sync",
            SYNCED_ORDERS,
            [make_order_change(1, 790, "2025-04-10 12:00:00")],
        ),
        (
            "stream_expiry_fact",
            orders.LIVE_EXPIRY,
            make_service_tables({790: "2025-02-01"})["appointment"],
        ),
        (
            "kpi_capture_status",
            orders.LIVE_SLOTS,
            [make_order(900, payout_date=at("2025-03-28"))],
        ),
    ],
)
def test_small_batch_rewrites_only_affected_file(
    many_files, tmp_path, name, table, late_rows
):
    due_orders = [
        make_order(key, payout_date=at(f"2025-03-{key % 28 + 1:02}"))
        for key in range(800)
    ]
    service_tables = make_service_tables(dict.fromkeys(range(800), "2025-01-10"))
    location = write_tables(tmp_path, order_doc=due_orders, **service_tables)
    store = Store(many_files, tmp_path / "store")

    def run_and_list_files() -> set[str]:
        STREAM_CASES[name].start(
            Sources(many_files, location), store
        ).awaitTermination()
        return set(store[table].read().inputFiles())

    initial_files = run_and_list_files()
    deliver(location, STREAM_CASES[name].inputs[-1], late_rows)
    assert (len(initial_files), len(initial_files - run_and_list_files())) == (8, 1)


@pytest.mark.parametrize(
    ("name", "table", "late_row", "column"),
    [
        (
            "stream_order_sync",
            SYNCED_ORDERS,
            lambda key, ts: make_order_change(key, key, ts),
            "geaendert_am",
        ),
        (
            "stream_expiry_fact",
            orders.LIVE_EXPIRY,
            lambda key, ts: make_service_tables({key: ts})["appointment"][0],
            "last_service_date",
        ),
    ],
)
def test_sparse_updates_do_not_rewrite_base_files(
    many_files, tmp_path, name, table, late_row, column
):
    service_tables = make_service_tables(dict.fromkeys(range(800), "2025-01-10"))
    location = write_tables(
        tmp_path, order_doc=[make_order(key) for key in range(800)], **service_tables
    )

    def run_and_read_table():
        store = Store(many_files, tmp_path / "store")
        STREAM_CASES[name].start(
            Sources(many_files, location), store
        ).awaitTermination()
        return store[table].read()

    initial_files = set(run_and_read_table().inputFiles())
    sparse_keys = range(0, 800, 90)
    for timestamp in ("2025-02-01 00:00:00", "2025-03-01 00:00:00"):
        deliver(
            location,
            STREAM_CASES[name].inputs[-1],
            [late_row(key, timestamp) for key in sparse_keys],
        )
        result_df = run_and_read_table()
        assert len(initial_files) == 8 and initial_files < set(result_df.inputFiles())
        changed_df = result_df.filter(f"{column} = '{timestamp}'")
        assert (result_df.count(), collect_sorted_rows(changed_df, "order_id")) == (
            800,
            [(key,) for key in sparse_keys],
        )
