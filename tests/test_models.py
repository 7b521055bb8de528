"""Tests that evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import DEFAULT_RULES, Sources, Warehouse
from orderloom.models import anomalies, forecasting, orders
from orderloom.plans import learning
from orderloom.queries import predictions
from orderloom.queries.inputs import read_snapshots
from tests.builders import (
    at,
    day,
    make_dataframe,
    make_order,
    collect_sorted_rows,
    write_tables,
)

ORDER_CUTOFF = day("2025-02-01")
FORECAST_CUTOFF = day("2025-03-19")


def _to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _compute_roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    differences = np.subtract.outer(
        score[is_positive].to_numpy(), score[~is_positive].to_numpy()
    )
    return float(np.mean(np.sign(differences) + 1) / 2)


def test_late_risk_ranks_held_out_orders_without_label_leakage(spark, sample, store):
    sources = Sources(spark, sample)
    evaluation = learning.score_late_risk(sources, store, DEFAULT_RULES, ORDER_CUTOFF)
    labelled_pdf = _to_pandas(evaluation.predictions).dropna()
    auc = _compute_roc_auc(labelled_pdf.late == 1, labelled_pdf.risk)
    assert auc > 0.9
    assert evaluation.quality["area_under_curve"] == pytest.approx(auc, abs=0.002)

    masked_capture_date = F.when(
        F.col("erstellt_am") < ORDER_CUTOFF, F.col("capture_date")
    )
    masked_sources = sources.replacing(
        order_doc=sources["order_doc"].withColumn("capture_date", masked_capture_date)
    )
    masked_evaluation = learning.score_late_risk(
        masked_sources, store, DEFAULT_RULES, ORDER_CUTOFF
    )
    risks = dict(collect_sorted_rows(evaluation.predictions, "order_id", "risk"))
    assert dict(
        collect_sorted_rows(masked_evaluation.predictions, "order_id", "risk")
    ) == pytest.approx(risks)


def test_processing_time_model_outperforms_median_baseline(spark, sample, store):
    sources = Sources(spark, sample)
    evaluation = learning.score_processing_time(
        sources, store, DEFAULT_RULES, ORDER_CUTOFF
    )
    labelled_pdf = _to_pandas(evaluation.predictions).dropna()
    mae = (labelled_pdf.predicted_days - labelled_pdf.actual_days).abs().mean()
    assert evaluation.quality["model_error"] == pytest.approx(mae)
    assert (
        mae
        < 0.7
        * (labelled_pdf.actual_days.median() - labelled_pdf.actual_days).abs().mean()
    )
    assert mae < 0.7 * evaluation.quality["baseline_error"]


def test_intake_forecast_outperforms_recent_mean(spark, data_dir):
    warehouse = Warehouse.over(spark, data_dir / "sf0.1")
    backtest_df = forecasting.intake_backtest(
        warehouse.fact_order_intake,
        warehouse.dim_provider,
        DEFAULT_RULES,
        FORECAST_CUTOFF,
        20,
    )
    errors_pdf = _to_pandas(forecasting.forecast_errors(backtest_df))
    assert errors_pdf.days.tolist() == [20] * 5
    assert errors_pdf.model_error.sum() < 0.8 * errors_pdf.baseline_error.sum()


def test_kpi_forecast_outperforms_recent_mean_without_data_leakage(spark, sample):
    history_df = read_snapshots(spark, sample)
    backtest_df = forecasting.kpi_backtest(history_df, FORECAST_CUTOFF, 28)
    assert _to_pandas(forecasting.forecast_errors(backtest_df)).error_ratio.mean() < 0.6
    train_df = history_df.where(F.col("snapshot_date") < FORECAST_CUTOFF)
    train_only_backtest_df = forecasting.kpi_backtest(train_df, FORECAST_CUTOFF, 28)
    forecasts = [
        [row[2] for row in collect_sorted_rows(df, "name", "day", "forecast")]
        for df in (backtest_df, train_only_backtest_df)
    ]
    assert len(forecasts[0]) == 12 * 28
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_oldest_observation_affects_intake_and_kpi_forecasts(spark, tmp_path):
    days = DEFAULT_RULES.calendar.days_before(FORECAST_CUTOFF, 260)

    def compute_forecasts(oldest_value: int) -> list[float]:
        rng = Random(1)
        values = {date: rng.randrange(80, 120) for date in days} | {
            days[0]: oldest_value
        }
        batches = [
            {"provider_id": 1, "intake_date": at(str(date)), "count_orders": value}
            for date, value in values.items()
        ]
        source_dir = tmp_path / str(oldest_value)
        warehouse = Warehouse.over(
            spark,
            write_tables(
                source_dir, order_intake=batches, provider=[{"provider_id": 1}]
            ),
        )
        intake_backtest_df = forecasting.intake_backtest(
            warehouse.fact_order_intake,
            warehouse.dim_provider,
            DEFAULT_RULES,
            FORECAST_CUTOFF,
            1,
        )
        rows = [{"snapshot_date": date, "e1": value} for date, value in values.items()]
        kpi_backtest_df = forecasting.kpi_backtest(
            make_dataframe(spark, "kpi_historie", rows), FORECAST_CUTOFF, 1
        )
        return [
            df.agg(F.max("forecast")).first()[0]
            for df in (intake_backtest_df, kpi_backtest_df)
        ]

    for low, high in zip(compute_forecasts(80), compute_forecasts(120)):
        assert 0.001 < abs(low - high) < 1 and 85 < low < 115


def test_late_risk_keeps_decreasing_for_large_slack_values(spark, sample, store):
    sources = Sources(spark, sample)
    examples_df = orders.build_order_examples(
        sources["order_doc"], sources["provider"], DEFAULT_RULES
    )
    model, _ = learning.train_model(orders.train_late_risk, examples_df, store)
    slack_variants_df = examples_df.limit(1).withColumn(
        "slack", F.explode(F.lit([30, 40, 80]))
    )
    risks = [
        risk
        for _, risk in collect_sorted_rows(
            model.predict(slack_variants_df), "slack", "prediction"
        )
    ]
    assert risks[0] > risks[1] > risks[2]


def test_kpi_scores_separate_clear_outliers(spark, sample):
    scored_pdf = _to_pandas(predictions.kpi_anomalies(spark, sample)).astype(
        {"value": float}
    )
    values = {
        (row.kpi, row.snapshot_date): row.value for row in scored_pdf.itertuples()
    }

    def compute_weekday_median(kpi: str, snapshot_date) -> float:
        same_weekday_keys = (
            (kpi, snapshot_date + timedelta(weeks=offset)) for offset in range(-4, 5)
        )
        return np.median([values[key] for key in same_weekday_keys if key in values])

    medians = np.array([compute_weekday_median(*key) for key in values])
    is_outlier = (scored_pdf.value > 2 * medians) | (scored_pdf.value < medians / 2)
    assert _compute_roc_auc(is_outlier, scored_pdf.score) > 0.95


def test_spike_and_dip_score_higher_than_weekly_seasonality(spark):
    rng = Random(1)
    days = [day("2025-01-01") + timedelta(offset) for offset in range(100)]
    values = {
        date: (900 if date.weekday() < 5 else 200) + rng.randrange(30) for date in days
    }
    busy_sunday = day("2025-02-09")
    quiet_tuesday = day("2025-03-04")
    values |= {busy_sunday: 900, quiet_tuesday: 200}
    rows = [
        {"snapshot_date": date, "e1": value, "e2": 7} for date, value in values.items()
    ]
    scored_df = anomalies.kpi_anomalies(make_dataframe(spark, "kpi_historie", rows))
    ranked_rows = collect_sorted_rows(scored_df, "score", "snapshot_date")
    assert len(ranked_rows) == 2 * len(days)
    assert {date for _, date in ranked_rows[-2:]} == {busy_sunday, quiet_tuesday}


def test_host_scores_separate_clear_outliers(spark, sample):
    scored_pdf = _to_pandas(predictions.host_load_anomalies(spark, sample))
    abs_deviation = (
        scored_pdf.value - scored_pdf.groupby("host").value.transform("median")
    ).abs()
    is_outlier = abs_deviation > 5 * abs_deviation.groupby(scored_pdf.host).transform(
        "median"
    )
    assert scored_pdf.line_id.is_unique
    assert _compute_roc_auc(is_outlier, scored_pdf.score) > 0.98


def test_recommends_switch_only_for_providers_on_slow_channel(spark, tmp_path):
    def make_processed_order(order_id: int) -> dict:
        provider_id = order_id % 6 + 1
        created_at = at("2025-02-03") + timedelta(weeks=order_id % 7)
        channel, processing_days = (0, 9) if provider_id <= 3 else (4, 1)
        dates = {
            "payout_date": created_at + timedelta(3),
            "capture_date": created_at + timedelta(processing_days),
        }
        return make_order(
            order_id,
            provider_id=provider_id,
            import_type=channel,
            erstellt_am=created_at,
            **dates,
        )

    location = write_tables(
        tmp_path,
        order_doc=[make_processed_order(order_id) for order_id in range(600)],
        provider=[{"provider_id": provider_id} for provider_id in range(1, 7)],
    )
    recommendations_df = predictions.workflow_recommendations(spark, location)
    assert collect_sorted_rows(
        recommendations_df, "provider_id", "action", "new_channel"
    ) == [
        *((provider_id, "switch_channel", "Channel_B") for provider_id in (1, 2, 3)),
        *((provider_id, "keep", None) for provider_id in (4, 5, 6)),
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (predictions.intake_forecast, "forecast"),
        (predictions.kpi_anomalies, "score"),
        (predictions.host_load_anomalies, "score"),
        (predictions.late_capture_risk, "risk"),
        (predictions.processing_time_model, "predicted_days"),
    ],
)
def test_outputs_are_finite_and_non_negative_on_edge_cases(
    spark, request, tables, query, column
):
    values = _to_pandas(query(spark, request.getfixturevalue(tables)))[column]
    assert len(values) > 0 or tables == "empty"
    assert (np.isfinite(values) & (values >= 0)).all()


def test_forecast_is_missing_only_for_kpis_without_history(spark):
    rows = [{"snapshot_date": day("2020-01-01"), "e1": 5, "e2": 0, "s1": -3}]
    backtest_df = forecasting.kpi_backtest(
        make_dataframe(spark, "kpi_historie", rows), FORECAST_CUTOFF, 1
    )
    forecasts = dict(
        collect_sorted_rows(backtest_df.dropna(subset="forecast"), "name", "forecast")
    )
    assert forecasts == pytest.approx({"e1": 5, "e2": 0, "s1": 0})
