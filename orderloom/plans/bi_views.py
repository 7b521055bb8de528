"""SQL views for BI reports, defined over the stored KPI history and expiry fact.

The catalog stores the SQL text and resolves it at query time, so these views reflect later
snapshots and expiry refreshes. Their other metrics come from the latest release.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import sum_or_zero
from orderloom.functions.dates import date_key
from orderloom.operators.dashboard import STATUS_COLUMNS, build_presentation_sql
from orderloom.operators.history import build_history_trends_sql
from orderloom.operators.shaping import union_by_name
from orderloom.plans.store import FACT_EXPIRY, KPI_HISTORY
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.catalog import quote_identifier

# The column that is summed to get each view's control total.
CONTROL_COLUMNS = {
    "dashboard_status": "s3",
    "history_trends": "value",
    "provider_scorecard": "valid_net",
    "dim_service_type": "nummer",
    "dashboard_live": "s3_gesamt",
}


def build_live_view_queries(
    warehouse: Warehouse, database: str, release_tables: Mapping[str, str]
) -> dict[str, str]:
    """Build the query for each live view; `release_tables` maps names to SQL table references."""
    rules = warehouse.rules
    history_table, fact_table = (
        f"{quote_identifier(database)}.{name}" for name in (KPI_HISTORY, FACT_EXPIRY)
    )
    expiring_this_month = (
        f"FROM {fact_table} WHERE order_id_deleted = 0 "
        f"AND expired_at > DATE'{rules.as_of}' AND expired_at <= DATE'{rules.month_end}'"
    )
    dashboard_select = _build_select_list(
        warehouse.kpi_dashboard,
        expiringe_vo_gesamt=f"(SELECT count(*) {expiring_this_month})",
        d4_expiringe_vo_ohne_kr=f"(SELECT count_if(ohne_insurer_invoice = 1) {expiring_this_month})",
    )
    scorecard_select = _build_select_list(
        warehouse.provider_scorecard, expiring_30_days="coalesce(expiring, 0)"
    )
    return {
        "dashboard_status": (
            f"SELECT {', '.join(STATUS_COLUMNS)} "
            f"FROM (SELECT *, {', '.join(build_presentation_sql('e1', 's3'))} FROM {history_table})"
        ),
        "history_trends": build_history_trends_sql(history_table),
        "dashboard_live": (
            f"SELECT {dashboard_select}, {', '.join(_build_presentation_exprs(warehouse.kpi_dashboard))} "
            f"FROM {release_tables['kpi_dashboard']}"
        ),
        "provider_scorecard": (
            f"SELECT {scorecard_select} FROM {release_tables['provider_scorecard']} LEFT JOIN ("
            f"SELECT provider_id, count(*) AS expiring FROM {fact_table} "
            f"WHERE days_until_expiry BETWEEN 0 AND {rules.warning_days} GROUP BY provider_id"
            ") USING (provider_id)"
        ),
    }


def dashboard_live(dashboard: DataFrame) -> DataFrame:
    """Add the formatted intake and scan backlog, and the backlog status, to the dashboard row."""
    return dashboard.selectExpr("*", *_build_presentation_exprs(dashboard))


def _build_presentation_exprs(dashboard: DataFrame) -> list[str]:
    columns_by_code = {name.split("_")[0]: name for name in dashboard.columns}
    return build_presentation_sql(columns_by_code["e1"], columns_by_code["s3"])


def _build_select_list(df: DataFrame, **overrides: str) -> str:
    return ", ".join(f"{overrides.get(name, name)} AS {name}" for name in df.columns)


def compute_control_totals(warehouse: Warehouse, database: str) -> DataFrame:
    """Query each BI view and calendar function by its SQL name for row counts and control totals.

    The Easter total is its date in the reporting year as yyyymmdd. Working days are summed from
    each order's creation to its capture. Functions have a null row count, and an empty sum is 0.
    """
    spark = warehouse.sources.spark
    quoted_db = quote_identifier(database)
    views = {
        name: spark.sql(f"SELECT {column} FROM {quoted_db}.{name}")
        for name, column in CONTROL_COLUMNS.items()
    }
    easter = spark.sql(
        f"SELECT {quoted_db}.fn_easter_sunday({warehouse.rules.as_of.year}) AS day"
    )
    lead_time_sql = (
        f"{quoted_db}.fn_working_days_between(date(erstellt_am), date(capture_date))"
    )
    functions = {
        "fn_easter_sunday": easter.select(date_key(F.col("day"))),
        "fn_working_days_between": warehouse.sources["order_doc"].selectExpr(
            lead_time_sql
        ),
    }
    return union_by_name(
        df.toDF("value").agg(
            F.lit(name).alias("object_name"),
            F.lit("view" if name in views else "function").alias("kind"),
            F.when(F.lit(name in views), F.count("*")).alias("row_count"),
            sum_or_zero("value").cast("decimal(38,2)").alias("control_total"),
        )
        for name, df in {**views, **functions}.items()
    )
