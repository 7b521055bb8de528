"""Tests for the initial load, appointment partitioning and deployment."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom import DEFAULT_RULES, Sources, Store, Warehouse
from orderloom.errors import DataQualityError
from orderloom.plans import (
    deployment,
    expiry,
    history,
    loading,
    reporting,
    sync,
    validation,
)
from orderloom.plans.store import KPI_HISTORY
from orderloom.queries.inputs import read_snapshots
from orderloom.queries.specifications import render_specification
from orderloom.sources.adapters import POSITION_COLUMN, build_nested_tables
from tests.builders import (
    at,
    make_order_change,
    day,
    make_dataframe,
    make_log_lines,
    make_order,
    collect_sorted_rows,
    make_service_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql


def test_load_is_idempotent_and_flattening_preserves_kpis(spark, odd, store):
    for _ in range(2):
        report_df = loading.load_sources(Sources(spark, odd), store)
    assert_matches_sql(report_df, render_specification("load_sources"), odd)
    warehouse = Warehouse(loading.read_loaded_sources(store))
    for name in ("dim_provider", "fact_invoice_provider", "kpi_controlling"):
        assert_matches_sql(getattr(warehouse, name), render_specification(name), odd)


def test_array_round_trip_preserves_order_nulls_and_duplicates(spark, tmp_path, store):
    group_ids = [9, None, 2, 9]
    amounts = [Decimal("5.00"), None, Decimal("-1.50"), Decimal("5.00")]
    location = write_tables(
        tmp_path,
        provider=[
            {"provider_id": 1, "provider_group_ids": group_ids},
            {"provider_id": 2},
        ],
        invoice=[
            {"invoice_id": invoice_id, "kind": "insurer", "zusatzposition": line_items}
            for invoice_id, line_items in enumerate([amounts, [None], [], None])
        ],
    )
    loading.load_sources(Sources(spark, location), store)
    loaded = loading.read_loaded_sources(store)
    invoice_columns = ("invoice_id", "zusatzposition")
    providers = collect_sorted_rows(
        loaded["provider"], "provider_id", "provider_group_ids"
    )
    assert providers == [(1, group_ids), (2, None)]
    assert collect_sorted_rows(loaded["invoice"], *invoice_columns) == [
        (0, amounts),
        (1, [None]),
        (2, None),
        (3, None),
    ]

    flat_tables = loading.flatten_sources(Sources(spark, location))
    without_positions = build_nested_tables(
        {name: df.drop(POSITION_COLUMN) for name, df in flat_tables.items()}
    )
    assert collect_sorted_rows(without_positions["invoice"], *invoice_columns)[:2] == [
        (0, [Decimal("8.50")]),
        (1, [None]),
    ]


def test_rejects_null_and_duplicate_primary_keys_before_writing(spark, tmp_path, store):
    location = write_tables(
        tmp_path, order_doc=[make_order(7), make_order(7)], provider=[{}]
    )
    with pytest.raises(
        DataQualityError, match="order_doc.order_id .* 7; provider.provider_id"
    ):
        loading.load_sources(Sources(spark, location), store)
    assert not Path(store.location).exists()


def test_appointments_are_partitioned_by_year_and_sorted_by_order_line(
    spark, odd, store
):
    appointments_df = Sources(spark, odd)["appointment"]
    for _ in range(2):
        loading.partition_appointments(appointments_df, store)
    stored_df = store[loading.APPOINTMENTS_BY_YEAR].read()
    assert collect_sorted_rows(
        stored_df, *appointments_df.columns
    ) == collect_sorted_rows(appointments_df)
    for file in Path(store.location).rglob("*.parquet"):
        line_ids = pq.ParquetFile(file).read()["order_line_id"].drop_null().to_pylist()
        assert line_ids == sorted(line_ids)
    for year, partition in ((2024, "2024"), (2008, "other")):
        files = (
            loading.read_appointments_for_year(store, year)
            .select(F.input_file_name())
            .collect()
        )
        assert len(files) == appointments_df.filter(F.year("datum") == year).count()
        assert {Path(file).parent.name for (file,) in files} == {
            f"partition_name={partition}"
        }


def test_redeploy_preserves_history_and_is_visible_to_other_sessions(spark, odd, store):
    sources = Sources(spark, odd)
    deployment.deploy(sources, store, DEFAULT_RULES)
    assert spark.table(KPI_HISTORY).count() == 0
    snapshot_df = make_dataframe(
        spark, "kpi_historie", [{"snapshot_date": day("2025-01-02"), "e1": 4}]
    )
    history.backfill_history(snapshot_df, store, DEFAULT_RULES)

    deployment.deploy(sources, store, DEFAULT_RULES, database="back_office")
    input_files = spark.table("vw_kpi_expiry").inputFiles()
    assert input_files and all("/fact_expiry/" in file for file in input_files)
    client = spark.newSession()
    assert collect_sorted_rows(client.table(f"back_office.{KPI_HISTORY}"), "e1") == [
        (4,)
    ]
    dashboard_df = client.sql("SELECT * FROM back_office.vw_kpi_dashboard_gesamt")
    assert_matches_sql(dashboard_df, render_specification("kpi_dashboard"), odd)
    reopened = deployment.open_warehouse(Store(client, store.location))
    assert_matches_sql(
        reopened.kpi_expiry_detail, render_specification("kpi_expiry_detail"), odd
    )


def test_deploy_registers_report_views_and_calendar_functions_in_catalog(
    spark, odd, store
):
    history.create_history(store, read_snapshots(spark, odd))
    deployment.deploy(Sources(spark, odd), store, DEFAULT_RULES, database="reports")
    client = spark.newSession()
    for name in (
        "dashboard_status",
        "history_trends",
        "provider_scorecard",
        "dim_service_type",
    ):
        assert_matches_sql(
            client.table(f"reports.vw_{name}"), render_specification(name), odd
        )
    live_df = client.table("reports.dashboard_live")
    assert collect_sorted_rows(live_df) == collect_sorted_rows(
        spark.table("dashboard_live")
    )
    assert_matches_sql(
        live_df.select(*live_df.columns[:-4]),
        render_specification("kpi_dashboard"),
        odd,
    )
    sql_expr = "reports.fn_working_days_between(DATE'2025-04-14', reports.fn_easter_sunday(2025))"
    assert collect_sorted_rows(client.sql(f"SELECT {sql_expr} AS days")) == [(3,)]


def test_catalog_views_reflect_later_snapshots_and_refreshes(spark, tmp_path, store):
    service_tables = make_service_tables({1: "2024-11-01", 2: "2024-11-01"})
    tables = {
        "order_doc": [make_order(1), make_order(2)],
        "provider": [{"provider_id": 1}],
        **service_tables,
    }
    sources = Sources(spark, write_tables(tmp_path, **tables))
    client = spark.newSession()
    deployment.deploy(sources, store, DEFAULT_RULES, database="live")

    def collect_view_rows() -> list[list[tuple]]:
        return [
            collect_sorted_rows(
                client.table("live.dashboard_live"), "d4_expiringe_vo_ohne_kr"
            ),
            collect_sorted_rows(
                client.table("live.vw_provider_scorecard"), "expiring_30_days"
            ),
            collect_sorted_rows(
                client.table("live.history_trends").filter("kpi = 'd4'"), "value"
            ),
            collect_sorted_rows(client.table("live.dashboard_status"), "s3_status"),
        ]

    assert collect_view_rows() == [[(2,)], [(2,)], [], []]
    reopened_store = Store(spark.newSession(), store.location)
    filtered_sources = sources.replacing(
        order_doc=sources["order_doc"].filter("order_id = 1")
    )
    expiry.refresh_expiry(filtered_sources, reopened_store, DEFAULT_RULES)
    history.snapshot_kpis(
        deployment.open_warehouse(reopened_store).kpi_dashboard,
        reopened_store,
        DEFAULT_RULES,
    )
    assert collect_view_rows() == [[(1,)], [(1,)], [(1,)], [("OK",)]]


def test_view_reflects_only_most_recently_exposed_table(spark, store):
    for name in ("first", "second"):
        store[name].replace(spark.range(1))
        store[name].expose("default.exposed")
    store["second"].append(spark.range(1, 2))
    store["first"].append(spark.range(5, 6))
    assert collect_sorted_rows(spark.newSession().table("exposed")) == [(0,), (1,)]
    store["first"].annotate({"views": ["`in another catalog`.exposed"]})


def test_value_schedule_prunes_partitions_outside_retention_period(
    spark, tmp_path, store
):
    orders = [
        make_order(1, net_amount=Decimal("10.00"), invoice_insurer_id=5),
        make_order(2, net_amount=Decimal("-2.50")),
        make_order(3),
        make_order(4, net_amount=Decimal("99.00")),
    ]
    service_tables = make_service_tables(
        {1: "2025-04-14", 2: "2025-04-14 18:00", 3: "2025-04-16", 4: "2024-04-15"}
    )
    sources = Sources(
        spark, write_tables(tmp_path / "source", order_doc=orders, **service_tables)
    )
    loading.ensure_appointments_partitioned(sources, store)
    # Deliberately corrupt the 2024 partition so that reading it would fail.
    (old_partition_file,) = Path(store.location).rglob("partition_name=2024/*.parquet")
    old_partition_file.write_text("not Parquet")
    rules = replace(DEFAULT_RULES, retention_days=2)
    assert collect_sorted_rows(
        reporting.build_expiry_value_schedule(sources, store, rules)
    ) == [
        (day("2025-04-16"), 2, 7.5, 1, -2.5, -2.5),
        (day("2025-04-17"), 0, 0, 0, 0, -2.5),
        (day("2025-04-18"), 1, 0, 1, 0, -2.5),
    ]


def test_redeploy_loads_new_source_and_preserves_synced_changes(spark, tmp_path, store):
    changes = [make_order_change(1, 1, "2025-04-10 12:00:00", exported="1")]
    old_location = write_tables(
        tmp_path / "old", order_doc=[make_order(1), make_order(9)], order_export=changes
    )
    sync.daily_sync(Sources(spark, old_location), store, DEFAULT_RULES)
    new_location = write_tables(
        tmp_path / "new", order_doc=[make_order(order_id) for order_id in (1, 2, 3)]
    )
    warehouse = deployment.deploy(Sources(spark, new_location), store, DEFAULT_RULES)
    assert collect_sorted_rows(warehouse.fact_order, "order_id", "exported") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_loaded_sources_use_partitioned_appointments_until_next_load(
    spark, tmp_path, store
):
    sources = Sources(
        spark,
        write_tables(
            tmp_path, **make_service_tables({1: "2021-01-10", 2: "2025-01-10"})
        ),
    )
    loading.load_sources(sources, store)
    loading.partition_appointments(store["appointment"].read(), store)
    appointments_df = loading.read_loaded_sources(store)["appointment"]
    assert collect_sorted_rows(appointments_df) == collect_sorted_rows(
        sources["appointment"]
    )
    assert all(
        loading.APPOINTMENTS_BY_YEAR in file for file in appointments_df.inputFiles()
    )
    loading.load_sources(sources, store)
    appointments_df = loading.read_loaded_sources(store)["appointment"]
    assert not any(
        loading.APPOINTMENTS_BY_YEAR in file for file in appointments_df.inputFiles()
    )


def test_validation_continues_when_warehouse_tables_are_missing(store):
    history.create_history(store)
    report_df = validation.validate_warehouse(store, DEFAULT_RULES)
    statuses = dict(collect_sorted_rows(report_df, "check_name", "status"))
    assert (statuses["easter_sunday"], statuses["history_rows"]) == ("OK", "INFO")
    with pytest.raises(
        DataQualityError, match="dashboard_date, e1_range, expiry_rows, s3_range"
    ):
        validation.raise_on_failed_checks(report_df)


def test_rollup_includes_only_trailing_window(spark, tmp_path, store):
    creation_times = ("2025-04-08 23:59", "2025-04-09", "2025-04-09 12:00")
    orders = [
        make_order(order_id, erstellt_am=at(created_at))
        for order_id, created_at in enumerate(creation_times)
    ]
    sources = Sources(spark, write_tables(tmp_path, order_doc=orders))
    reporting.refresh_order_rollup(sources, store, DEFAULT_RULES, trailing_days=7)
    stored_df = store[reporting.ORDER_ROLLUP].read()
    assert collect_sorted_rows(stored_df, "datum", "count_orders") == [
        (day("2025-04-09"), 2)
    ]


def test_malformed_metric_lines_are_counted_and_skipped(spark, store):
    # The corrupted lines are synthetic test data.
    lines = make_log_lines(
        "metrics", "[2025-04-09 03:00:30] A=1 B=2", "[2025-02-30 03:00:30] A=1", None
    )
    result = reporting.load_metric_logs(
        make_dataframe(spark, "host_log", lines * 2), store
    )
    assert result == reporting.MetricLoadResult(samples=2, unreadable_lines=2)
