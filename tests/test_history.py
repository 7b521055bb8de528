"""Tests for KPI history snapshots, retention, backfill and drift detection."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom import DEFAULT_RULES, Store, Warehouse
from orderloom.errors import DataQualityError
from orderloom.operators.history import compute_kpi_drift
from orderloom.plans import history
from orderloom.plans.store import KPI_HISTORY
from tests.builders import at, day, make_dataframe, collect_sorted_rows


def _make_snapshots(spark, e1_by_day: dict[str, int | None]):
    rows = [
        {"snapshot_date": day(snapshot_date), "e1": value}
        for snapshot_date, value in e1_by_day.items()
    ]
    return make_dataframe(spark, "kpi_historie", rows).drop("origin")


def test_snapshot_upsert_updates_values_and_preserves_creation_time(
    spark, empty, store
):
    dashboard_df = Warehouse.over(spark, empty).kpi_dashboard
    afternoon_rules = replace(DEFAULT_RULES, run_at=at("2025-04-16 14:00"))
    assert history.snapshot_kpis(dashboard_df, store, DEFAULT_RULES) == "INSERT"
    updated_df = dashboard_df.withColumn("s3_gesamt", F.lit(9))
    assert history.snapshot_kpis(updated_df, store, afternoon_rules) == "UPDATE"
    assert collect_sorted_rows(
        store[KPI_HISTORY].read(), "s3", "erstellt_am", "aktualisiert_am"
    ) == [(9, at("2025-04-16 06:00"), at("2025-04-16 14:00"))]


def test_cleanup_retains_cutoff_date_and_reclaims_storage(spark, store):
    history.create_history(
        store, _make_snapshots(spark, {"2025-01-15": 1, "2025-01-16": 2})
    )
    rules = replace(DEFAULT_RULES, history_months=3)
    assert history.cleanup_history(store, rules) == history.CleanupResult(
        day("2025-01-16"), 1, []
    )
    assert history.cleanup_history(store, rules).deleted_rows == 0
    on_disk_df = spark.read.parquet(f"{store[KPI_HISTORY].location}/data/*")
    assert collect_sorted_rows(on_disk_df, "e1") == [(2,)]


def test_cleanup_in_later_run_unpublishes_old_rows_and_reports_unused_folders(
    spark, store
):
    history.create_history(
        store, _make_snapshots(spark, {"2023-01-15": 1, "2025-01-16": 2})
    )
    result = history.cleanup_history(Store(spark, store.location), DEFAULT_RULES)
    assert collect_sorted_rows(store[KPI_HISTORY].read(), "e1") == [(2,)]
    (folder,) = result.unused_folders
    assert str(result).endswith(f"unpublished, still on storage in: {folder}")
    assert collect_sorted_rows(spark.read.parquet(folder), "e1") == [(1,), (2,)]
    assert not any(
        folder[-32:] in file for file in store[KPI_HISTORY].read().inputFiles()
    )


def test_backfill_skips_existing_dates_and_reports_conflicts(spark, store, caplog):
    history.create_history(store, _make_snapshots(spark, {"2024-01-02": 1}))
    backfill_df = _make_snapshots(spark, {"2024-01-01": None, "2024-01-02": 99})
    result = history.backfill_history(backfill_df, store, DEFAULT_RULES)
    assert result == history.BackfillResult(
        imported_rows=1, conflicts=[day("2024-01-02")]
    )
    assert "2024-01-02 not imported" in caplog.text
    assert (
        history.backfill_history(backfill_df, store, DEFAULT_RULES).imported_rows == 0
    )
    stored_df = store[KPI_HISTORY].read()
    assert collect_sorted_rows(stored_df, "e1", "erstellt_am") == [
        (None, DEFAULT_RULES.now),
        (1, None),
    ]
    with pytest.raises(DataQualityError):
        history.backfill_history(backfill_df.union(backfill_df), store, DEFAULT_RULES)


def test_drift_levels_at_threshold_boundaries(spark):
    candidates = {
        f"2024-01-0{n}": e1 for n, e1 in enumerate((102, 95, 110, 111, 89, None), 1)
    }
    baseline_df = _make_snapshots(spark, dict.fromkeys(candidates, 100))
    drift_df = compute_kpi_drift(
        baseline_df, _make_snapshots(spark, candidates)
    ).filter("kpi = 'e1'")
    assert [
        row[1:]
        for row in collect_sorted_rows(drift_df, "snapshot_date", "level", "sustained")
    ] == [
        ("OK", 0),
        ("WATCH", 0),
        ("ALERT", 0),
        ("ROLLBACK", 0),
        ("ROLLBACK", 1),
        ("MISSING", 0),
    ]
