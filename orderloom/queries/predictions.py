"""Forecasts, anomaly scores, order predictions and recommendations.

Forecasts and predictions hold out the most recent weeks by default, so each run is a backtest.
Pass the reporting date as `cutoff` to predict future values instead.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.models import anomalies, forecasting, orders, recommendations
from orderloom.operators import logs
from orderloom.plans import learning
from orderloom.plans.store import Store
from orderloom.plans.warehouse import Warehouse
from orderloom.queries.inputs import read_metric_lines, read_snapshots
from orderloom.rules import DEFAULT_RULES, Rules
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch

# Orders from the current month and this many prior months are held out of training and scored.
HOLDOUT_MONTHS = 2


def _get_holdout_start(rules: Rules) -> date:
    return rules.months_back(HOLDOUT_MONTHS).replace(day=1)


def intake_forecast(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
    working_days: int = 20,
) -> DataFrame:
    """Return forecast and actual daily order intake per sorting category, for staff planning."""
    cutoff = cutoff or rules.calendar.days_before(rules.as_of, working_days)[0]
    warehouse = Warehouse.over(spark, location, rules)
    backtest = forecasting.intake_backtest(
        warehouse.fact_order_intake, warehouse.dim_provider, rules, cutoff, working_days
    )
    stored_backtest = learning.store_backtest(
        backtest, Store.temporary(spark, "forecast"), "intake_forecast"
    )
    return stored_backtest.predictions.select(
        F.col("name").alias("sorting_category"),
        F.col("day").alias("datum"),
        F.col("actual").cast("bigint"),
        "forecast",
    )


def kpi_forecast(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Forecast all twelve KPIs from their history and include the actual snapshot values."""
    cutoff = cutoff or rules.as_of - timedelta(days)
    backtest = forecasting.kpi_backtest(read_snapshots(spark, location), cutoff, days)
    stored_backtest = learning.store_backtest(
        backtest, Store.temporary(spark, "forecast"), "kpi_forecast"
    )
    return stored_backtest.predictions.select(
        F.col("name").alias("kpi"),
        F.col("day").alias("snapshot_date"),
        "actual",
        "forecast",
    )


def kpi_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Compute an anomaly score for each snapshot value relative to its KPI's level and weekday."""
    return anomalies.kpi_anomalies(read_snapshots(spark, location))


def host_load_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Compute an anomaly score for each CPU load sample relative to its host's baseline."""
    metric_lines = read_metric_lines(spark, location)
    samples = logs.with_first_metric_values(metric_lines, ["CPU_LOAD"]).select(
        "line_id", "host", "ts", "value"
    )
    # Scoring takes three passes, so materialize the samples to avoid reparsing the log.
    return anomalies.score_host_anomalies(
        Scratch(spark, "load-samples").save(samples.distinct()).rows
    )


def late_capture_risk(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each new order's risk of being captured after its due date."""
    sources = Sources(spark, location)
    store = Store.temporary(spark, "late-risk")
    cutoff = cutoff or _get_holdout_start(rules)
    return learning.score_late_risk(sources, store, rules, cutoff).predictions


def processing_time_model(
    spark: SparkSession,
    location: str,
    rules: Rules = DEFAULT_RULES,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each new order's processing time in days."""
    sources = Sources(spark, location)
    store = Store.temporary(spark, "processing-time")
    cutoff = cutoff or _get_holdout_start(rules)
    return learning.score_processing_time(sources, store, rules, cutoff).predictions


def workflow_recommendations(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recommend channel or due date changes for providers and estimate the savings."""
    sources = Sources(spark, location)
    store = Store.temporary(spark, "workflow")
    warehouse = Warehouse(sources, rules)
    examples = orders.build_order_examples(
        sources["order_doc"], sources["provider"], rules
    )
    model, _ = learning.train_model(orders.train_late_risk, examples, store)
    return recommendations.workflow_recommendations(
        model, examples, warehouse.fact_order_intake, warehouse.dim_provider, rules
    )
