"""Anomaly scores: a value's distance from its series baseline, in median absolute deviations (MAD).

Baselines and deviations use medians, so outliers cannot mask themselves by inflating the spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.history import unpivot_kpis
from orderloom.operators.skew import lookup_join

# Days on either side of the rolling window used to estimate a KPI's level.
LEVEL_DAYS = 14

# Lower bounds on the MAD, which keep the scores of a constant series finite:
# 1% for a KPI and 0.01 points for host load.
MIN_KPI_DEVIATION = 0.01
MIN_LOAD_DEVIATION = 0.01
MAX_SCORE = 1e12


def kpi_anomalies(history: DataFrame) -> DataFrame:
    """Score each snapshot value against its KPI's local level and weekly seasonality.

    The model is multiplicative, so half the expected value is as anomalous as twice that value.
    """
    by_kpi = Window.partitionBy("kpi")
    by_day = by_kpi.orderBy(F.unix_date("snapshot_date"))
    level_window = by_day.rangeBetween(-LEVEL_DAYS, LEVEL_DAYS)
    by_weekday = Window.partitionBy("kpi", F.weekday("snapshot_date"))

    def subtract_median(column: str, window) -> Column:
        return F.col(column) - F.percentile(column, 0.5).over(window)

    value = F.col("value").cast("double")
    return (
        unpivot_kpis(history)
        .filter(value.isNotNull())
        .withColumn("size", F.signum(value) * F.log1p(F.abs(value)))
        .withColumn("within_week", subtract_median("size", by_day.rangeBetween(-3, 3)))
        .withColumn(
            "adjusted",
            F.col("size") - F.percentile("within_week", 0.5).over(by_weekday),
        )
        .withColumn("deviation", F.abs(subtract_median("adjusted", level_window)))
        .withColumn("typical", F.percentile("deviation", 0.5).over(by_kpi))
        .select("snapshot_date", "kpi", "value", _anomaly_score(MIN_KPI_DEVIATION))
    )


def score_host_anomalies(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score each sample's `value` against the median and MAD of its `host`.

    Both are approximated with mergeable sketches to avoid gathering a host's samples in one task.
    """

    def median_per_host(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.groupBy("host").agg(
            F.percentile_approx(column, 0.5, accuracy).alias(alias)
        )

    deviations = lookup_join(
        samples, median_per_host(samples, "value", "level"), "host"
    ).withColumn(
        "deviation", F.nanvl(F.abs(F.col("value") - F.col("level")), F.lit(0.0))
    )
    with_mad = lookup_join(
        deviations, median_per_host(deviations, "deviation", "typical"), "host"
    )
    return with_mad.select(*samples.columns, _anomaly_score(MIN_LOAD_DEVIATION))


def _anomaly_score(min_deviation: float) -> Column:
    # Spark orders NaN above every number, so the cap also covers infinite readings.
    score = F.col("deviation") / F.greatest("typical", F.lit(min_deviation))
    return F.least(score, F.lit(MAX_SCORE)).alias("score")
