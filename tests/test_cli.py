"""End-to-end CLI tests, from the initial load to querying the results."""

from __future__ import annotations

import json
import shlex

import pytest

from orderloom.cli import main
from orderloom.plans.reporting import ORDER_ROLLUP
from orderloom.plans.store import FACT_EXPIRY, KPI_HISTORY
from orderloom.streaming.hosts import SENT_ALERTS
from orderloom.streaming.orders import LIVE_EXPIRY
from tests.builders import (
    at,
    make_order_change,
    day,
    make_log_lines,
    make_order,
    collect_sorted_rows,
    make_service_tables,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> int:
    return main(shlex.split(command))


@pytest.fixture
def source(tmp_path) -> str:
    """Write two orders that expire on 2025-04-30 and a change record marking one as exported."""
    return write_tables(
        tmp_path / "source",
        order_doc=[make_order(1, erstellt_am=at("2024-11-04")), make_order(2)],
        host_log=make_log_lines("metrics", "[2025-04-09 03:00:30] CPU_LOAD=14.1%"),
        order_export=[make_order_change(1, 2, "2025-04-15 12:00:00", exported="true")],
        kpi_historie=[
            {"snapshot_date": day("2025-01-02"), "origin": "legacy", "d4": 8}
        ],
        **make_service_tables({1: "2024-11-01", 2: "2024-11-01"}),
    )


def test_load_deploy_nightly_and_sql_end_to_end(spark, source, store, tmp_path):
    warehouse_arg = f"--warehouse {store.location}"
    assert run(f"load --source {source} {warehouse_arg}") == 0
    assert run(f"deploy {warehouse_arg} --as-of 2025-04-15") == 0
    date_args = "--as-of 2025-04-16 --now 2025-04-16T05:30"
    assert run(f"nightly {warehouse_arg} --export {source} {date_args}") == 0
    assert collect_sorted_rows(store[KPI_HISTORY].read(), "d4", "erstellt_am") == [
        (1, at("2025-04-16 05:30"))
    ]

    statement = "SELECT order_id, days_until_expiry FROM vw_fact_expiry"
    assert (
        run(f"sql {warehouse_arg} --statement '{statement}' --output {tmp_path}/result")
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [(1, 14)]


def test_nightly_steps_run_individually(source, store):
    common_args = f"--warehouse {store.location} --as-of 2025-04-16"
    assert run(f"refresh-expiry --source {source} {common_args}") == 0
    assert store[FACT_EXPIRY].read().count() == 2
    for command in ("sync-orders", "snapshot", "validate", "rollup"):
        assert run(f"{command} {common_args}") == 0
    assert collect_sorted_rows(store[KPI_HISTORY].read(), "d4") == [(1,)]
    rollup = collect_sorted_rows(store[ORDER_ROLLUP].read(), "datum", "count_orders")
    assert rollup == [(None, 1), (day("2024-11-04"), 1)]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("partition-events", "appointment_by_year", 2),
        ("validate-sources --as-of 2025-04-16", "migration_checks", 13),
        ("load-metrics", "metric_samples", 1),
        (
            "predict --model processing-time --as-of 2025-04-16 --cutoff 2024-01-01",
            "processing_time",
            1,
        ),
    ],
)
def test_single_table_commands_write_expected_row_counts(
    source, store, command, table, rows
):
    assert run(f"{command} --source {source} --warehouse {store.location}") == 0
    assert store[table].read().count() == rows


def test_dashboard_is_printed_as_json(source, capsys):
    assert run(f"dashboard --source {source} --as-of 2025-04-20") == 0
    dashboard = json.loads(capsys.readouterr().out)
    assert (dashboard["wochentag"], dashboard["d4_expiringe_vo_ohne_kr"]) == (
        "Sonntag",
        2,
    )


def test_history_backfill_and_cleanup(source, store):
    common_args = f"--warehouse {store.location} --as-of 2025-04-16"
    assert run(f"backfill-history --source {source} {common_args}") == 0
    assert run(f"backfill-history --source {source} {common_args}") == 1
    assert store[KPI_HISTORY].read().count() == 1
    assert run(f"cleanup-history {common_args} --months 3") == 0
    assert store[KPI_HISTORY].read().count() == 0


def test_stream_and_query_use_as_of_date(spark, source, store, tmp_path):
    common_args = f"--source {source} --as-of 2025-04-29"
    assert run(f"stream --job expiry {common_args} --warehouse {store.location}") == 0
    assert (
        run(
            f"query --name fact_expiry_calculation {common_args} --output {tmp_path}/result"
        )
        == 0
    )
    for result_df in (
        store[LIVE_EXPIRY].read(),
        spark.read.parquet(f"{tmp_path}/result"),
    ):
        assert collect_sorted_rows(result_df, "days_until_expiry") == [(1,), (1,)]


def test_failed_checks_return_exit_code_one(store, tmp_path):
    assert run(f"validate --warehouse {store.location} --as-of 2025-04-16") == 1
    page = tmp_path / "tree/docs/how-to/a.md"
    page.parent.mkdir(parents=True)
    page.write_text("[next](b.md)")
    assert (
        run(
            f"audit-links --source {tmp_path}/tree --plain-files --output {tmp_path}/out"
        )
        == 1
    )
    assert list(tmp_path.glob("out/*/findings/finding=broken/*.json"))


def test_link_repair_plain_log_streaming_and_queued_refresh(
    spark, source, store, tmp_path
):
    files = {
        "tree/docs/how-to/a.md": "[b](old.md)",
        "tree/docs/how-to/new.md": "",
        "logs/db1/alerts.log": "[2025-04-09 03:14:35] disk_full\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    repair_command = (
        f"repair-links --source {tmp_path}/tree --plain-files --rename old new"
    )
    assert run(f"{repair_command} --output {tmp_path}/pages") == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/pages"), "text") == [
        ("[b](new.md)",)
    ]

    warehouse_arg = f"--warehouse {store.location}"
    log_args = f"--source {tmp_path}/logs --plain-files"
    assert run(f"stream --job alert-cooldown {log_args} {warehouse_arg}") == 0
    assert collect_sorted_rows(store[SENT_ALERTS].read(), "alert_key") == [
        ("disk_full",)
    ]

    refresh_command = f"refresh-expiry {warehouse_arg} --as-of 2025-04-16 --incremental"
    assert run(f"{refresh_command} --source {source}") == 0
    source_without_events = write_tables(
        tmp_path / "emptied", order_doc=[make_order(1), make_order(2)]
    )
    spark.range(2, 3).toDF("order_id").write.parquet(f"{tmp_path}/queue")
    assert (
        run(
            f"{refresh_command} --source {source_without_events} --queue {tmp_path}/queue"
        )
        == 0
    )
    assert collect_sorted_rows(store[FACT_EXPIRY].read(), "order_id") == [(1,)]
