"""Start streaming queries and apply each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.plans.store import Store
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import VersionedTable, filter_by_keys

# A reader's snapshot is retained for this many micro-batches.
RETAINED_VERSIONS = 20
# Number of micro-batches between small-file compactions.
BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options. By default a query processes the available files, then stops."""

    # Processing-time trigger interval, such as "1 minute". If set, the query keeps running.
    interval: str | None = None
    # Limit the size of a micro-batch; Spark accepts only one of the two.
    max_files: int | None = None
    max_bytes: int | None = None

    @property
    def source_options(self) -> dict[str, int]:
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        return {name: limit for name, limit in limits.items() if limit is not None}


def start(
    writer: DataStreamWriter, store: Store, name: str, pace: Pace
) -> StreamingQuery:
    """Start a query that checkpoints to the store, alongside its output tables."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint = f"{store.location}/checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class BatchWriter:
    """Idempotent table writer for a single micro-batch.

    The batch id is committed together with the rows. When Spark replays a batch after a restart,
    tables that have already committed it are skipped.
    """

    def __init__(self, stream_name: str, batch_id: int):
        self._key = f"last_batch_of_{stream_name}"
        self._batch_id = batch_id

    def append(
        self, table: VersionedTable, rows: DataFrame, cluster_by: Sequence[str]
    ) -> None:
        """Append rows to a log table, which compaction clusters by `cluster_by`."""
        if self._is_due(table):
            table.append(rows, {self._key: self._batch_id})
            self._tidy(table, cluster_by)

    def upsert(
        self, table: VersionedTable, rows: DataFrame, key: Sequence[str]
    ) -> None:
        """Insert rows, replacing existing rows with the same key."""
        if self._is_due(table):
            table.upsert(rows, key, {self._key: self._batch_id})
            self._tidy(table, key)

    def accumulate(
        self,
        table: VersionedTable,
        increments: DataFrame,
        aggregates: Mapping[str, Callable[[str], Column]],
        add_derived_columns: Callable[[DataFrame], DataFrame] = lambda totals: totals,
    ) -> None:
        """Merge a batch's aggregates into the stored totals, keyed by all non-aggregated columns.

        Keeping running totals in the result table avoids a second copy in a state store.
        `add_derived_columns` computes the table's remaining columns from the totals.
        """
        key = [name for name in increments.columns if name not in aggregates]
        with Scratch(table.spark, "increments") as scratch:
            if table.has_files():
                # Materialize the batch so its size is known and a small batch can filter the scan.
                increments = scratch.save(increments).rows
                existing_totals = filter_by_keys(table.read(), increments, key).select(
                    *increments.columns
                )
                agg_exprs = (
                    agg_func(name).alias(name) for name, agg_func in aggregates.items()
                )
                increments = (
                    existing_totals.unionByName(increments)
                    .groupBy(*key)
                    .agg(*agg_exprs)
                )
            self.upsert(table, add_derived_columns(increments), key)

    def _is_due(self, table: VersionedTable) -> bool:
        last_batch_id = table.properties.get(self._key, -1)
        if last_batch_id > self._batch_id:
            raise RuntimeError(f"{table.location} is ahead of the stream's checkpoint")
        return last_batch_id < self._batch_id

    def _tidy(self, table: VersionedTable, cluster_by: Sequence[str]) -> None:
        if (self._batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            table.compact(cluster_by)
        table.vacuum(keep_versions=RETAINED_VERSIONS)


def start_foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, BatchWriter], None],
    store: Store,
    name: str,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` for each micro-batch."""
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, batch_id: process_batch(batch, BatchWriter(name, batch_id))
    )
    return start(writer, store, name, pace)
