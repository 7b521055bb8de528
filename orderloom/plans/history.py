"""Maintain the stored KPI history: daily snapshots, retention and backfills.

The history has only one row per day, so every change republishes the whole table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.operators.history import dashboard_to_snapshot
from orderloom.operators.quality import validate_primary_keys
from orderloom.plans.store import KPI_HISTORY, Store
from orderloom.rules import Rules
from orderloom.sources.schemas import HISTORY_COLUMNS, to_ddl

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanupResult:
    """The result of deleting snapshots older than `cutoff` from the history."""

    cutoff: date
    deleted_rows: int
    # Superseded files written by earlier runs. They may still contain expired snapshots.
    unused_folders: list[str]

    def __str__(self) -> str:
        summary = f"{self.deleted_rows} snapshots from before {self.cutoff}"
        if not self.unused_folders:
            return f"{summary} removed from storage"
        return f"{summary} unpublished, still on storage in: {' '.join(self.unused_folders)}"


@dataclass(frozen=True)
class BackfillResult:
    """The number of snapshots a backfill imported and the conflicting dates it rejected."""

    imported_rows: int
    conflicts: list[date]


def create_history(store: Store, snapshots: DataFrame | None = None) -> None:
    """Create the history table if it does not exist, either empty or seeded from `snapshots`."""
    table = store[KPI_HISTORY]
    if snapshots is None:
        table.create(to_ddl(HISTORY_COLUMNS))
    elif not table.exists():
        table.replace(snapshots.select(*HISTORY_COLUMNS))


def snapshot_kpis(dashboard: DataFrame, store: Store, rules: Rules) -> str:
    """Upsert the dashboard row for the reporting date; return 'INSERT' or 'UPDATE'.

    An update preserves the row's creation timestamp.
    """
    create_history(store)
    history = store[KPI_HISTORY].read()
    is_reporting_date = F.col("snapshot_date") == rules.as_of
    existing_rows = history.filter(is_reporting_date).select("erstellt_am").take(1)
    created_at = existing_rows[0].erstellt_am if existing_rows else rules.now
    snapshot = dashboard_to_snapshot(dashboard).withColumns(
        {
            "snapshot_date": F.lit(rules.as_of),
            "erstellt_am": (
                timestamp_ntz_lit(created_at)
                if created_at
                else F.lit(None).cast("timestamp_ntz")
            ),
            "aktualisiert_am": timestamp_ntz_lit(rules.now),
        }
    )
    store[KPI_HISTORY].replace(history.filter(~is_reporting_date).unionByName(snapshot))
    action = "UPDATE" if existing_rows else "INSERT"
    logger.info("%s of the KPI snapshot for %s", action, rules.as_of)
    return action


def cleanup_history(store: Store, rules: Rules) -> CleanupResult:
    """Delete snapshots older than the retention period of `rules.history_months`.

    The deletion is visible to readers immediately. Only files written by this run are removed;
    those from earlier runs are listed in the result and left to the storage retention job.
    """
    table = store[KPI_HISTORY]
    cutoff = rules.months_back(rules.history_months)
    history = table.read()
    is_expired = F.col("snapshot_date") < cutoff
    deleted_count = history.filter(is_expired).count()
    if deleted_count:
        table.replace(history.filter(~is_expired))
        table.vacuum(keep_versions=1)
    result = CleanupResult(cutoff, deleted_count, table.unused_folders(keep_versions=1))
    level = logging.WARNING if result.unused_folders else logging.INFO
    logger.log(level, "KPI history: %s", result)
    return result


def backfill_history(
    snapshots: DataFrame, store: Store, rules: Rules
) -> BackfillResult:
    """Backfill older snapshots, skipping and reporting dates that are already in the history."""
    create_history(store)
    history = store[KPI_HISTORY].read()
    dates = snapshots.select("snapshot_date")
    validate_primary_keys({"snapshot_date": dates})
    existing_dates = dates.join(history, "snapshot_date", "left_semi")
    conflicts = sorted(row.snapshot_date for row in existing_dates.collect())
    for snapshot_date in conflicts:
        logger.error(
            "Snapshot of %s not imported: the history already has that date",
            snapshot_date,
        )
    new_snapshots = snapshots.join(history, "snapshot_date", "left_anti").withColumns(
        dict.fromkeys(("erstellt_am", "aktualisiert_am"), timestamp_ntz_lit(rules.now))
    )
    return BackfillResult(store[KPI_HISTORY].append(new_snapshots), conflicts)
