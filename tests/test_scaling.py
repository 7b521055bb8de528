"""Query plan properties that only matter on large or skewed tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom import Warehouse
from orderloom.operators.skew import (
    lookup_join,
    salted_lookup_join,
    with_distributed_row_number,
)
from orderloom.plans.warehouse import PUBLISHED_OBJECTS
from orderloom.session import SKEW_SETTINGS
from tests.builders import at, make_order, collect_sorted_rows, write_tables

ROW_COUNT = 60_000


def _get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _find_table_scans(df: DataFrame, table: str) -> list[str]:
    return [
        node
        for node in _get_query_plan(df).split("\n\n")
        if f"/{table}.parquet" in node
    ]


def _measure_max_task_share(df: DataFrame) -> float:
    tasks_pdf = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(tasks_pdf) == ROW_COUNT
    return tasks_pdf.task.value_counts(normalize=True).max()


@pytest.fixture(scope="module")
def cluster(spark):
    """Simulate large tables by disabling automatic broadcasts and lowering AQE size thresholds."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def warehouse(cluster, sample) -> Warehouse:
    return Warehouse.over(cluster, sample)


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one hot key."""
    return cluster.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("name", PUBLISHED_OBJECTS)
def test_star_schema_avoids_python_udfs_nested_loop_joins_and_broadcasts(
    warehouse, name
):
    plan = _get_query_plan(getattr(warehouse, name))
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|BroadcastExchange", plan
    )


def test_dashboard_scans_only_events_within_retention_period(warehouse):
    (scan,) = _find_table_scans(warehouse.kpi_dashboard, "appointment")
    assert "GreaterThanOrEqual(datum,2024-10-18T00:00)" in scan
    assert "ReadSchema: struct<order_line_id:bigint,datum:timestamp_ntz>" in scan


def test_backlog_pushes_down_due_date_filter(warehouse):
    (order_scan,) = _find_table_scans(warehouse.kpi_capture, "order_doc")
    (intake_scan,) = _find_table_scans(warehouse.kpi_capture, "order_intake")
    assert "GreaterThanOrEqual(payout_date,2025-04-16T00:00)" in order_scan
    assert "GreaterThanOrEqual(invoice_print_date,2025-04-16T00:00)" in intake_scan


def test_intake_kpis_push_down_intake_date_filter(warehouse):
    (intake_scan,) = _find_table_scans(warehouse.kpi_order_intake, "order_intake")
    assert "GreaterThanOrEqual(intake_date,2025-03-05T00:00)" in intake_scan


@pytest.mark.parametrize(
    ("name", "first_intake"),
    [
        ("kpi_order_sorting_basis", "2025-01-16"),
        ("kpi_order_intake", "2025-03-05"),
        ("kpi_dashboard", "2025-04-11"),
    ],
)
def test_recent_intake_due_dates_are_pushed_down_to_order_scan(
    spark, tmp_path, name, first_intake
):
    def make_intake_batch(intake_id: int, intake_date: str, due_date: str) -> dict:
        dates = {"intake_date": at(intake_date), "invoice_print_date": at(due_date)}
        return {
            "order_intakeid": intake_id,
            "provider_id": 1,
            "count_orders": 10**intake_id,
            **dates,
        }

    location = write_tables(
        tmp_path,
        provider=[{"provider_id": 1}],
        order_intake=[
            make_intake_batch(0, "2025-04-15", "2025-04-22"),
            make_intake_batch(1, "2025-04-15", "2019-05-06"),
            make_intake_batch(2, "2023-01-02", "2023-01-09"),
        ],
        order_doc=[make_order(1, import_type=2, payout_date=at("2019-05-06"))],
    )
    result_df = getattr(Warehouse.over(spark, location), name)
    plan = _get_query_plan(result_df)
    assert f"GreaterThanOrEqual(intake_date,{first_intake}T00:00)" in plan
    assert (
        "(payout_date,2019-05-06T00:00),LessThan(payout_date,2019-05-07T00:00)" in plan
    )
    assert "2023-01" not in plan
    # The batch that was due years ago still matches its electronic order, so one order remains.
    (metric_column,) = {"count_zu_sorting", "sorting", "e2_letzte_3_working_days"} & {
        *result_df.columns
    }
    assert result_df.agg(F.sum(metric_column)).first()[0] == 1


def test_lookup_join_splits_skewed_partition_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count().where("count > 0")
    assert _measure_max_task_share(skewed.join(counts_df, "key")) > 1 / 3
    assert _measure_max_task_share(lookup_join(skewed, counts_df, "key", "inner")) < 0.1


def test_lookup_join_applies_skew_defaults_only_when_unset(spark):
    force_skew_key, threshold_key = SKEW_SETTINGS
    session = spark.newSession()
    session.conf.unset(force_skew_key)
    session.conf.set(threshold_key, "1g")
    assert session.conf.get(force_skew_key) == "false"
    assert lookup_join(session.range(3), session.range(2), "id", "inner").count() == 2
    assert (session.conf.get(force_skew_key), session.conf.get(threshold_key)) == (
        "true",
        "1g",
    )


def test_salted_lookup_join_distributes_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert (
        _measure_max_task_share(salted_lookup_join(skewed, counts_df, "key", counts_df))
        < 0.1
    )


def test_distributed_row_number_matches_window_row_number(skewed):
    df = skewed.selectExpr("key % 50 AS key", "hash(id) % 7 AS priority", "id")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("priority", "id")
    )
    ranked_df = with_distributed_row_number(df, "key", ["priority", "id"], "place")
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        df.withColumn("place", row_number)
    )
