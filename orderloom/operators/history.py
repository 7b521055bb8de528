"""KPI history: daily snapshots and the trends and comparisons derived from them.

A history has one row per calendar day regardless of source data volume, so its window
partitions stay small.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import MONEY_SUM, to_indicator, safe_divide
from orderloom.rules import Rules
from orderloom.sources.schemas import HISTORY_COLUMNS, HISTORY_VALUE_COLUMNS, KPIS

WAREHOUSE_ORIGIN = "warehouse"
LEGACY_ORIGIN = "legacy"

# Maximum percentage deviation for each drift level; anything higher calls for a rollback.
DRIFT_THRESHOLDS = {"OK": 2, "WATCH": 5, "ALERT": 10}


def filter_snapshots_by_origin(history: DataFrame, origin: str) -> DataFrame:
    """Return the snapshots from the given source system."""
    return history.filter(F.col("origin") == origin).select(*HISTORY_COLUMNS)


def dashboard_to_snapshot(dashboard: DataFrame) -> DataFrame:
    """Map the dashboard row to the history schema, excluding the audit columns."""
    cols_by_code = {name.split("_")[0]: name for name in dashboard.columns}
    return dashboard.select(
        F.col("datum").alias("snapshot_date"),
        *(
            F.col(cols_by_code[name] if name in KPIS else name)
            .cast(data_type)
            .alias(name)
            for name, data_type in HISTORY_VALUE_COLUMNS.items()
        ),
    )


def unpivot_kpis(history: DataFrame, value_col: str = "value") -> DataFrame:
    """Unpivot to one row per snapshot and KPI, keeping null values."""
    kpi_values = history.select(
        "snapshot_date", *(F.col(kpi).cast(MONEY_SUM) for kpi in KPIS)
    )
    return kpi_values.unpivot("snapshot_date", list(KPIS), "kpi", value_col)


def _lag_one_day(value: Column) -> Column:
    """Return the KPI's value on the previous calendar day, or null if that day has no snapshot."""
    kpi_window = Window.partitionBy("kpi").orderBy(F.unix_date("snapshot_date"))
    is_consecutive = (
        F.datediff("snapshot_date", F.lag("snapshot_date").over(kpi_window)) == 1
    )
    return F.when(is_consecutive, F.lag(value).over(kpi_window))


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Return snapshots dated more than a day after the previous one from the same origin."""
    prev_date = F.lag("snapshot_date").over(
        Window.partitionBy("origin").orderBy("snapshot_date")
    )
    return (
        history.select("origin", "snapshot_date", prev_date.alias("previous_date"))
        .withColumn("tage_seit_letztem", F.datediff("snapshot_date", "previous_date"))
        .filter(F.col("tage_seit_letztem") > 1)
    )


def build_history_trends_sql(table_name: str) -> str:
    """Build the `history_trends` query for a table, for use in a view definition."""
    kpi_casts = ", ".join(f"{kpi}::{MONEY_SUM} AS {kpi}" for kpi in KPIS)
    kpi_window = "PARTITION BY kpi ORDER BY unix_date(snapshot_date)"
    return f"""
        SELECT snapshot_date, kpi, value,
            CASE WHEN datediff(snapshot_date, lag(snapshot_date) OVER by_day) = 1
                THEN (value - lag(value) OVER by_day)::{MONEY_SUM} END AS delta,
            try_divide(double(sum(value) OVER last_week), count(value) OVER last_week)
                AS mean_7_days,
            dense_rank() OVER ({kpi_window} DESC) AS recency
        FROM (SELECT snapshot_date, {kpi_casts} FROM {table_name})
        UNPIVOT INCLUDE NULLS (value FOR kpi IN ({", ".join(KPIS)}))
        WINDOW by_day AS ({kpi_window}), last_week AS ({kpi_window} RANGE 6 PRECEDING)
    """


def history_trends(history: DataFrame) -> DataFrame:
    """Compute each KPI's daily delta, seven-day moving average and recency rank (1 = latest)."""
    return history.sparkSession.sql(
        build_history_trends_sql("{history}"), history=history
    )


def compare_kpis_week_over_week(history: DataFrame, rules: Rules) -> DataFrame:
    """Compare each KPI on the last working day with the same weekday a week earlier."""
    (last_working_day,) = rules.calendar.days_before(rules.as_of, 1)
    comparison_dates = {
        "value": last_working_day,
        "previous_value": last_working_day - timedelta(7),
    }

    def get_kpi_value(day: date, kpi: str) -> Column:
        return F.max(F.when(F.col("snapshot_date") == day, F.col(kpi))).cast(MONEY_SUM)

    kpi_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.lit(last_working_day).alias("datum"),
            *(
                get_kpi_value(day, kpi).alias(name)
                for name, day in comparison_dates.items()
            ),
        )
        for kpi in KPIS
    ]
    current = F.col("value")
    previous = F.col("previous_value")
    return (
        history.filter(F.col("snapshot_date").isin(*comparison_dates.values()))
        .agg(F.array(*kpi_structs).alias("kpis"))
        .select(F.inline("kpis"))
        .withColumn(
            "trend", F.when(previous > 0, safe_divide(current - previous, previous))
        )
    )


def compute_kpi_drift(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Compute per-KPI drift between two histories on the dates present in both.

    Thresholds are compared as exact decimals, so rounding never pushes a deviation of exactly 2%
    into the next level.
    """
    old, new = F.col("baseline"), F.col("candidate")
    deviation = F.abs(new - old) * 100
    level = F.coalesce(
        F.when(old.isNull() | new.isNull(), "MISSING"),
        F.when((old == 0) & (new != 0), "ALERT"),
        *(
            F.when(deviation <= F.abs(old) * limit, name)
            for name, limit in DRIFT_THRESHOLDS.items()
        ),
        F.lit("ROLLBACK"),
    )
    is_rollback = F.col("level") == "ROLLBACK"
    return (
        unpivot_kpis(baseline, "baseline")
        .join(unpivot_kpis(candidate, "candidate"), ["snapshot_date", "kpi"])
        .withColumns({"drift_pct": safe_divide(deviation, F.abs(old)), "level": level})
        .withColumn("sustained", to_indicator(is_rollback & _lag_one_day(is_rollback)))
    )
