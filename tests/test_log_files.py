"""Tests for the plain-text log monitor. All log lines, including the password, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Store
from orderloom.cli import main
from orderloom.streaming import log_files, runner
from tests.builders import at, collect_sorted_rows


def write_log_file(root: Path, host: str, file_number: int, *lines: str) -> None:
    (root / host).mkdir(parents=True, exist_ok=True)
    text = "".join(f"{line}\n" for line in lines)
    (root / host / f"metrics.{file_number}.log").write_text(text, encoding="utf-8")


def make_high_cpu_line(time: str) -> str:
    return f"[2025-04-09 {time}:00] CPU_LOAD=91%"


def test_line_numbers_and_cooldowns_persist_across_restarts_and_batch_failure(
    spark, tmp_path, store
):
    root, host = tmp_path / "logs", "db 1+a"

    def run_monitor() -> None:
        log_files.start_file_monitor(
            str(root), Store(spark, store.location)
        ).awaitTermination()

    def fail_after_cooldown_write(writer, table, cluster_by):
        if table.location.endswith(log_files.COOLDOWN_TIMESTAMPS):
            raise OSError("stopped half way")

    write_log_file(root, host, 10, make_high_cpu_line("01:30"), " grün ")
    write_log_file(root, host, 9, make_high_cpu_line("01:00") + " password=hunter2", "")
    run_monitor()
    write_log_file(
        root,
        host,
        11,
        make_high_cpu_line("01:59") + " PG_CACHE_HIT=90",
        *[make_high_cpu_line("02:00")] * 2,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner.BatchWriter, "_tidy", fail_after_cooldown_write)
        with pytest.raises(StreamingQueryException, match="stopped half way"):
            run_monitor()
    write_log_file(root, host, 12, "[2025-04-09 02:01:00] CPU_LOAD=99 MEM_USAGE=86")
    assert (
        main(["monitor-logs", "--source", str(root), "--warehouse", store.location])
        == 0
    )

    lines_df = log_files.read_monitored_lines(store)
    assert collect_sorted_rows(lines_df.drop("text")) == [
        (host, 1, at("2025-04-09 01:00"), 1, 0, 0),
        (host, 2, None, 0, 0, 0),
        (host, 3, at("2025-04-09 01:30"), 0, 0, 0),
        (host, 4, None, 0, 0, 0),
        (host, 5, at("2025-04-09 01:59"), 0, 0, 1),
        (host, 6, at("2025-04-09 02:00"), 1, 0, 0),
        (host, 7, at("2025-04-09 02:00"), 0, 0, 0),
        (host, 8, at("2025-04-09 02:01"), 0, 1, 0),
    ]
    assert collect_sorted_rows(lines_df.filter("ts IS NULL"), "text") == [
        ("",),
        (" grün ",),
    ]
    alert_bodies = [
        body
        for (body,) in collect_sorted_rows(store[log_files.LOG_ALERTS].read(), "body")
    ]
    assert len(alert_bodies) == 3 and not any(
        "hunter2" in body for body in alert_bodies
    )


def test_preserves_line_order_across_input_partitions(many_files, tmp_path):
    many_files.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for host in ("db1", "db2"):
        write_log_file(tmp_path / "logs", host, 1, *map(str, range(1, 2001)))
    store = Store(many_files, tmp_path / "store")
    log_files.start_file_monitor(f"{tmp_path}/logs", store).awaitTermination()
    expected = [
        (host, line_no, str(line_no))
        for host in ("db1", "db2")
        for line_no in range(1, 2001)
    ]
    assert (
        collect_sorted_rows(
            log_files.read_monitored_lines(store), "host", "line_no", "text"
        )
        == expected
    )
