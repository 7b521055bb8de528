"""Alert throttling: a sent alert suppresses requests with the same host and key during a cooldown.

Whether a request is sent depends on which earlier ones were, so a window function cannot express
it. Instead, Spark sorts, deduplicates and groups the requests into blocks in parallel. A sequential
scan then skips from one sent alert to the next, so its step count scales with the number of sent
alerts rather than the number of requests.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import to_indicator
from orderloom.functions.dates import timestamp_ntz_lit, seconds_between
from orderloom.operators.skew import lookup_join

ALERT = ["host", "alert_key"]
REQUEST_KEY_COLUMNS = ["line_id", *ALERT]
LAST_SENT_SCHEMA = "host string, alert_key string, stamp timestamp_ntz"

# Maximum number of consecutive requests for an alert that one task groups into a block.
LINES_PER_BLOCK = 1 << 16

_EPOCH = date(1970, 1, 1)
# Sentinel value in epoch seconds, earlier than any real timestamp.
_NEVER_SENT_SECONDS = -(1 << 50)


@dataclass(frozen=True)
class CooldownPolicy:
    """Cooldown durations in seconds by alert key prefix. A value of 0 disables throttling."""

    default: int = 3600
    by_prefix: Mapping[str, int] = field(default_factory=lambda: {"backup_": 86400})

    def seconds(self) -> Column:
        key = F.col("alert_key")
        overrides = (
            F.when(key.startswith(prefix), cooldown)
            for prefix, cooldown in self.by_prefix.items()
        )
        return F.coalesce(*overrides, F.lit(self.default))


def _to_epoch_seconds(column: str) -> Column:
    return seconds_between(timestamp_ntz_lit(_EPOCH), F.col(column))


def _scan_request_blocks(blocks: DataFrame, steps: Accumulator | None) -> DataFrame:
    """Return the sent requests by scanning each alert's numbered blocks from its initial `stamp`.

    A step is one vectorised comparison of a chunk of requests with the last sent timestamp. Chunks
    grow while no request is due. Blocks are streamed, so memory use is independent of burst size.
    """

    def iter_sent_indices(
        seconds: np.ndarray, last_sent: int, cooldown: int
    ) -> Iterator[int]:
        start, chunk_size = 0, 256
        while start < len(seconds):
            if steps is not None:
                steps.add(1)
            chunk = seconds[start : start + chunk_size]
            is_due = (chunk < last_sent) | (chunk >= last_sent + cooldown)
            first_due = is_due.argmax()
            if is_due[first_due]:
                yield start + first_due
                start = start + first_due + 1
                chunk_size = 256
                last_sent = chunk[first_due]
            else:
                start = start + chunk_size
                chunk_size = 16 * chunk_size

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = last_sent = None
        for batch in batches:
            requests = batch["requests"].flatten()
            seconds = requests.field("second").to_numpy()
            block_ends = np.cumsum(batch["requests"].value_lengths())
            block_metadata = (
                batch[name].to_pylist() for name in (*ALERT, "stamp", "wait")
            )
            sent_indices = []
            for *key, initial_last_sent, cooldown, start, end in zip(
                *block_metadata, [0, *block_ends], block_ends
            ):
                if key != current_key:
                    current_key, last_sent = key, initial_last_sent
                for index in iter_sent_indices(seconds[start:end], last_sent, cooldown):
                    sent_indices.append(start + index)
                    last_sent = seconds[start + index]
            if sent_indices:
                block_indices = np.searchsorted(block_ends, sent_indices, side="right")
                key_columns = {name: batch[name].take(block_indices) for name in ALERT}
                line_ids = requests.field("line_id").take(sent_indices)
                yield pa.record_batch(
                    {
                        "line_id": line_ids,
                        **key_columns,
                        "second": seconds[sent_indices],
                    }
                )

    sent_requests = (
        blocks.repartition(*ALERT)
        .sortWithinPartitions(*ALERT, "block")
        .mapInArrow(
            scan_partition,
            "line_id bigint, host string, alert_key string, second bigint",
        )
    )
    ts = F.timestamp_add("SECOND", F.col("second"), timestamp_ntz_lit(_EPOCH))
    return sent_requests.select(*REQUEST_KEY_COLUMNS, ts.alias("ts"))


def apply_alert_cooldown(
    requests: DataFrame,
    policy: CooldownPolicy = CooldownPolicy(),
    steps: Accumulator | None = None,
) -> DataFrame:
    """Flag each request as sent or suppressed in event-time order, and add its `last_sent_ts`.

    Time is bucketed into periods of one cooldown, each containing at most one sent alert. Only the
    first request in each second can be sent, so a period's block is bounded even during a burst.
    `steps` counts the sequential scan steps.
    """
    requests_with_cooldown = requests.withColumn("cooldown_seconds", policy.seconds())
    cooldown = F.col("cooldown_seconds")
    period = F.floor(_to_epoch_seconds("ts") / F.greatest(cooldown, F.lit(1)))
    sorted_requests = F.sort_array(
        F.collect_list(F.struct(_to_epoch_seconds("ts").alias("second"), "line_id"))
    )
    blocks = (
        requests_with_cooldown.filter(cooldown > 0)
        .groupBy(*ALERT, "ts", "cooldown_seconds")
        .agg(F.min("line_id").alias("line_id"))
        .groupBy(*ALERT, cooldown.alias("wait"), period.alias("block"))
        .agg(
            sorted_requests.alias("requests"), F.lit(_NEVER_SENT_SECONDS).alias("stamp")
        )
    )
    sent_requests = _scan_request_blocks(blocks, steps).withColumn(
        "cooldown_seconds", policy.seconds()
    )

    # A request's last sent alert is in the same or the previous period, which allows an equi-join.
    sent_by_period = sent_requests.select(
        *(F.col(name).alias(f"sent_{name}") for name in (*ALERT, "ts", "line_id")),
        F.explode(F.array(period, period + 1)).alias("sent_period"),
    )
    join_conditions = [
        *(F.col(name) == F.col(f"sent_{name}") for name in ALERT),
        period == F.col("sent_period"),
        seconds_between(F.col("sent_ts"), F.col("ts")).between(0, cooldown - 1),
    ]
    return (
        requests_with_cooldown.distinct()
        .join(sent_by_period, join_conditions, "left")
        .select(
            *requests_with_cooldown.columns,
            to_indicator(
                (cooldown <= 0) | (F.col("sent_line_id") == F.col("line_id"))
            ).alias("sent"),
            F.coalesce("sent_ts", "ts").alias("last_sent_ts"),
        )
    )


def throttle_in_arrival_order(
    requests: DataFrame,
    last_sent_timestamps: DataFrame,
    lines_per_block: int = LINES_PER_BLOCK,
    steps: Accumulator | None = None,
) -> DataFrame:
    """Throttle distinct requests by line id; return `REQUEST_KEY_COLUMNS` and `ts` of those sent.

    Each alert resumes from its row in `last_sent_timestamps`, if any. A request older than the last
    sent timestamp is sent and moves that timestamp back, so clock skew cannot suppress an alert.
    """
    request_struct = F.struct("line_id", _to_epoch_seconds("ts").alias("second"))
    blocks = (
        requests.select(
            *REQUEST_KEY_COLUMNS, "ts", F.col("cooldown_seconds").alias("wait")
        )
        .repartitionByRange(*ALERT, "line_id")
        .sortWithinPartitions(*ALERT, "line_id")
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy(*ALERT, "wait", F.expr(f"place div {lines_per_block}").alias("block"))
        .agg(F.sort_array(F.collect_list(request_struct)).alias("requests"))
    )

    # With a positive cooldown, a request in the same second as the previous one is always
    # suppressed, whether or not the previous one was sent.
    def is_send_candidate(request: Column, index: Column) -> Column:
        is_same_second = request["second"].eqNullSafe(
            F.get("requests", index - 1)["second"]
        )
        return ~is_same_second | (F.col("wait") <= 0)

    deduplicated_blocks = blocks.withColumn(
        "requests", F.filter("requests", is_send_candidate)
    )
    last_sent = F.coalesce(_to_epoch_seconds("stamp"), F.lit(_NEVER_SENT_SECONDS))
    return _scan_request_blocks(
        lookup_join(deduplicated_blocks, last_sent_timestamps, ALERT).withColumn(
            "stamp", last_sent
        ),
        steps,
    )


def get_last_sent_timestamps(sent_requests: DataFrame) -> DataFrame:
    """Return the last sent timestamp per alert from the output of `throttle_in_arrival_order`."""
    return sent_requests.groupBy(*ALERT).agg(F.max_by("ts", "line_id").alias("stamp"))
