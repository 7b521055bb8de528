"""Single-row KPI dashboard and its display formatting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import coalesce_zero
from orderloom.functions.calendar import WEEKDAY_NAMES
from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.operators.backlog import scan_and_capture_backlog
from orderloom.operators.intake import compute_latest_intake
from orderloom.operators.shaping import combine_single_rows
from orderloom.rules import Rules

# Display colour for each backlog status.
STATUS_COLORS = {"Kritisch": "#dc3545", "Warnung": "#ffc107", "OK": "#28a745"}
# Scan backlog thresholds above which the status is warning or critical, respectively.
WARNING_BACKLOG, CRITICAL_BACKLOG = 500, 1000

STATUS_COLUMNS = (
    "snapshot_date",
    "e1",
    "e1_formatiert",
    "s3",
    "s3_formatiert",
    "s3_status",
    "s3_color",
)


def kpi_dashboard(
    sorting: DataFrame,
    capture_status: DataFrame,
    expiry: DataFrame,
    controlling: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Combine intake, backlog, expiry and open invoice KPIs in exactly one row; nulls become 0."""
    measures = combine_single_rows(
        [
            compute_latest_intake(sorting, rules),
            scan_and_capture_backlog(capture_status, rules),
            expiry.select(
                "working_days_to_month_end",
                "expiringe_vo_gesamt",
                "d4_expiringe_vo_ohne_kr",
            ),
            controlling.select(
                "c1_nettosumme_unbestaetigte_kr", "c2_count_unbestaetigte_kr"
            ),
        ]
    )
    return measures.select(
        F.lit(rules.as_of).alias("datum"),
        F.lit(WEEKDAY_NAMES[rules.as_of.weekday()]).alias("wochentag"),
        F.lit(f"{rules.as_of:%d.%m.%Y}").alias("date_formatiert"),
        *(coalesce_zero(name).alias(name) for name in measures.columns),
        timestamp_ntz_lit(rules.now).alias("last_update"),
    )


def build_presentation_sql(
    intake_column: str,
    backlog_column: str,
    warning_above: int = WARNING_BACKLOG,
    critical_above: int = CRITICAL_BACKLOG,
) -> list[str]:
    """Build SQL expressions for formatted E1 and S3 and S3's status and colour, usable in views."""

    def build_status_case(format_status: Callable[[str], str]) -> str:
        return (
            f"CASE WHEN {backlog_column} > {critical_above} THEN '{format_status('Kritisch')}' "
            f"WHEN {backlog_column} > {warning_above} THEN '{format_status('Warnung')}' ELSE '{format_status('OK')}' END"
        )

    return [
        f"format_number({intake_column}, 0) AS e1_formatiert",
        f"format_number({backlog_column}, 0) AS s3_formatiert",
        f"{build_status_case(str)} AS s3_status",
        f"{build_status_case(STATUS_COLORS.get)} AS s3_color",
    ]


def dashboard_status(
    snapshots: DataFrame,
    warning_above: int = WARNING_BACKLOG,
    critical_above: int = CRITICAL_BACKLOG,
) -> DataFrame:
    """Format intake and scan backlog, and add a status and colour for the backlog.

    Expects history rows; use `history.dashboard_to_snapshot` to convert the live dashboard.
    """
    presentation_exprs = build_presentation_sql(
        "e1", "s3", warning_above, critical_above
    )
    return snapshots.selectExpr(
        "snapshot_date", "e1", "s3", *presentation_exprs
    ).select(*STATUS_COLUMNS)
