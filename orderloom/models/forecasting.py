"""Forecast daily time series from their trend and their weekly and monthly seasonality.

Spark aggregates the facts to one value per series and day. Each series is then fitted in its own
task on all its observations, with older days weighted less.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import MONEY_SUM, to_indicator, safe_divide, sum_or_zero
from orderloom.operators.dimensions import SORTING_CATEGORIES
from orderloom.operators.history import unpivot_kpis
from orderloom.operators.shaping import union_by_name
from orderloom.rules import Rules
from orderloom.sources.literals import create_literal_df
from orderloom.sources.schemas import KPIS

# Scale of the trend feature in days, which also determines how strongly it is regularized.
TREND_DAYS = 182
# Half-life of the exponential decay applied to sample weights.
HALF_LIFE_DAYS = 63
FITTING_STEPS = 40
# Keeps a degenerate fit finite: forecasts stay within a factor of e^10 of the series mean.
MAX_LOG_FACTOR = 10
MONTH_START_DAYS = 5

INTAKE_BASELINE_WORKING_DAYS = 60
KPI_BASELINE_DAYS = 28


def _calendar_features(day: Column, cutoff: date) -> Column:
    features = [
        F.lit(1),
        F.datediff(day, F.lit(cutoff)) / TREND_DAYS,
        to_indicator(F.dayofmonth(day) <= MONTH_START_DAYS),
        F.dayofmonth(day) / F.dayofmonth(F.last_day(day)) - 0.5,
        *(to_indicator(F.weekday(day) == weekday) for weekday in range(7)),
    ]
    return F.array(*features).cast("array<double>")


def backtest(series: DataFrame, cutoff: date, baseline_start: date) -> DataFrame:
    """Forecast each row of `series` (`name`, `day`, `value`) on or after `cutoff`.

    Training uses only values before the cutoff and treats nulls as missing. The model is a
    log-linear regression with Huber weights, which makes it robust to spikes and outages. A
    series with no training data gets null forecasts. The naive `baseline` is the series mean
    from `baseline_start` up to, but excluding, the cutoff.
    """

    def fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        test = pdf[pdf["age"] <= 0]
        train = pdf[pdf["learned"].notna()].sort_values("age")
        result = test[["name", "day", "actual"]].assign(baseline=pdf["recent"].mean())
        if test.empty or train.empty:
            return result.assign(forecast=np.nan)
        weights = 0.5 ** (
            (train["age"] - train["age"].min()).to_numpy() / HALF_LIFE_DAYS
        )
        level = np.average(train["learned"], weights=weights)
        if not level > 0:
            return result.assign(forecast=level)
        design = np.stack(train["features"])
        target = train["learned"].to_numpy() / level
        # Ridge penalty: the noisier the series, the more trend and seasonality shrink towards zero.
        penalty = np.diag([1e-9] + [1] * (design.shape[1] - 1))
        coefficients = np.zeros(design.shape[1])
        for _ in range(FITTING_STEPS):
            log_fitted = np.clip(design @ coefficients, -MAX_LOG_FACTOR, MAX_LOG_FACTOR)
            residuals = target / np.exp(log_fitted) - 1
            sort_idx = np.argsort(np.abs(residuals))
            median_idx = sort_idx[
                np.searchsorted(np.cumsum(weights[sort_idx]), weights.sum() / 2)
            ]
            huber_delta = max(2 * abs(residuals[median_idx]), 0.01)
            weighted_design = (
                design.T * weights / np.maximum(np.abs(residuals) / huber_delta, 1)
            )
            normal_matrix = weighted_design @ design + penalty * huber_delta**2
            coefficients = np.linalg.solve(
                normal_matrix, weighted_design @ (log_fitted + residuals)
            )
        log_forecast = np.clip(
            np.stack(test["features"]) @ coefficients, -MAX_LOG_FACTOR, MAX_LOG_FACTOR
        )
        return result.assign(forecast=level * np.exp(log_forecast))

    day = F.col("day")
    value = F.col("value").cast("double")
    past_value = F.when(day < cutoff, value)
    examples = series.select(
        "name",
        "day",
        F.col("value").cast(MONEY_SUM).alias("actual"),
        F.datediff(F.lit(cutoff), day).alias("age"),
        _calendar_features(day, cutoff).alias("features"),
        F.when(past_value < 0, 0).otherwise(past_value).alias("learned"),
        F.when(day >= baseline_start, past_value).alias("recent"),
    )
    schema = (
        f"name string, day date, actual {MONEY_SUM}, forecast double, baseline double"
    )
    return examples.groupBy("name").applyInPandas(fit_and_predict, schema)


def forecast_errors(backtest_results: DataFrame) -> DataFrame:
    """Compute the model and baseline mean absolute error for each series of a `backtest`."""
    actual = F.col("actual").cast("double")
    return (
        backtest_results.groupBy("name")
        .agg(
            F.count("actual").alias("days"),
            F.avg(F.abs(F.col("forecast") - actual)).alias("model_error"),
            F.avg(F.abs(F.col("baseline") - actual)).alias("baseline_error"),
        )
        .withColumn("error_ratio", safe_divide("model_error", "baseline_error"))
    )


def _build_date_spine(
    df: DataFrame, series_names: tuple[str, ...], days: list[date]
) -> DataFrame:
    spine = create_literal_df(
        df.sparkSession, ({"day": day} for day in days), "day date"
    )
    return spine.withColumn("name", F.explode(F.lit(list(series_names))))


def intake_backtest(
    batches: DataFrame,
    providers: DataFrame,
    rules: Rules,
    cutoff: date,
    working_days: int,
) -> DataFrame:
    """Backtest order intake per sorting category over the working days starting at `cutoff`.

    Training covers every working day since the first intake; days with no intake are zero-filled.
    """
    calendar = rules.calendar
    past_days = [day for day in calendar.working_days if day < cutoff]
    baseline_start = past_days[-INTAKE_BASELINE_WORKING_DAYS:][0]
    days = [*past_days, *calendar.days_after(cutoff - timedelta(1), working_days)]
    categories = providers.select(
        "provider_id", F.col("sorting_category").alias("name")
    )
    daily_intake = (
        batches.where(F.col("intake_date").between(days[0], days[-1]))
        .where(calendar.is_working_day("intake_date"))
        .groupBy("provider_id", F.col("intake_date").alias("day"))
        .agg(F.sum("count_orders").alias("orders"))
        .join(categories, "provider_id")
    )
    series = (
        union_by_name(
            [_build_date_spine(batches, SORTING_CATEGORIES, days), daily_intake]
        )
        .groupBy("name", "day")
        .agg(sum_or_zero("orders").alias("value"))
    )
    # An unpartitioned window is safe here: only one row per category and calendar day remains.
    has_started = F.max("value").over(Window.orderBy("day")) > 0
    trimmed = series.withColumn(
        "counts", has_started | (F.col("day") >= baseline_start)
    ).where("counts")
    return backtest(trimmed, cutoff, baseline_start)


def kpi_backtest(history: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Backtest each KPI over calendar days from `cutoff`. Missing snapshots are null, not 0."""
    forecast_dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    snapshots = history.where(F.col("snapshot_date") <= forecast_dates[-1])
    kpi_values = unpivot_kpis(snapshots).toDF("day", "name", "value")
    series = (
        union_by_name([_build_date_spine(history, KPIS, forecast_dates), kpi_values])
        .groupBy("name", "day")
        .agg(F.max("value").alias("value"))
    )
    return backtest(series, cutoff, cutoff - timedelta(KPI_BASELINE_DAYS))
