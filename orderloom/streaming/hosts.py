"""Streaming queries over database host logs: metrics, alerts and a redacted copy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.basics import safe_divide
from orderloom.functions.redaction import redact_text
from orderloom.operators import cooldown, logs
from orderloom.operators.cooldown import ALERT, REQUEST_KEY_COLUMNS, CooldownPolicy
from orderloom.plans.store import Store, run_concurrently
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import filter_by_key_range
from orderloom.streaming.runner import BatchWriter, Pace, start, start_foreach_batch

HOURLY_METRICS = "hourly_metrics"
SEEN_METRIC_LINES = "seen_metric_lines"
SENT_ALERTS = "sent_alerts"
MONITOR_ALERTS = "monitor_alerts"
MONITOR_WARNINGS = "monitor_warnings"
SCRUBBED_LOGS = "scrubbed_logs"

_ARRIVAL_ORDER = ["line_id"]
_LINE_KEY = ["line_id", "host"]


def start_scrubbing(
    sources: Sources, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream every log record to Parquet with credentials redacted and addresses masked."""
    records = sources.stream("host_log", pace.source_options)
    redacted = logs.redact_log_records(records, mask_addresses=True)
    writer = redacted.writeStream.option("path", f"{store.location}/{SCRUBBED_LOGS}")
    return start(writer.format("parquet"), store, "scrubbing", pace)


def read_scrubbed_logs(store: Store) -> DataFrame:
    """Read the records that `start_scrubbing` has committed so far."""
    schema = "line_id bigint, host string, log_name string, redacted string"
    return store.spark.read.schema(schema).parquet(f"{store.location}/{SCRUBBED_LOGS}")


def start_hourly_metrics(
    sources: Sources, store: Store, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the count, minimum, mean and maximum per host, metric and hour.

    Duplicates can arrive arbitrarily late, so all line ids are retained for deduplication. They are
    stored in a table, and each micro-batch reads only the id range that it covers.
    """
    hourly_table = store[HOURLY_METRICS]
    seen_table = store[SEEN_METRIC_LINES]
    lines = logs.extract_metric_lines(sources.stream("host_log", pace.source_options))

    def with_mean(totals: DataFrame) -> DataFrame:
        return totals.withColumn("mean_value", safe_divide("sum_value", "samples"))

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        seen_ids = (
            filter_by_key_range(seen_table.read(), batch, _LINE_KEY)
            if seen_table.has_files()
            else seen_table.read()
        )
        # Co-locating each host and hour lets partial aggregation reduce the samples before the shuffle.
        # Unlike hashing on host and hour, range partitioning still spreads a hot key over many tasks.
        unseen = batch.join(seen_ids, _LINE_KEY, "left_anti")
        new_lines = unseen.repartitionByRange("host", "ts", "line_id").distinct()
        new_ids = (
            batch.select(*_LINE_KEY).distinct().join(seen_ids, _LINE_KEY, "left_anti")
        )
        aggregates = {
            "samples": F.sum,
            "sum_value": F.sum,
            "min_value": F.min,
            "max_value": F.max,
        }
        writer.accumulate(
            hourly_table,
            logs.aggregate_hourly_metrics(new_lines),
            aggregates,
            with_mean,
        )
        # Write the ids last so that a replay identifies the same new lines as the first attempt.
        writer.append(seen_table, new_ids, _ARRIVAL_ORDER)

    seen_table.create(lines.select(*_LINE_KEY).schema)
    hourly_table.create(with_mean(logs.aggregate_hourly_metrics(lines)).schema)
    return start_foreach_batch(lines, process_batch, store, "hourly_metrics", pace)


def start_alert_cooldown(
    sources: Sources,
    store: Store,
    cooldowns: CooldownPolicy = CooldownPolicy(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Throttle alert requests as they arrive, and append the sent alerts to the alert log."""
    requests = logs.parse_alert_requests(
        sources.stream("host_log", pace.source_options)
    )
    requests = requests.withColumn("cooldown_seconds", cooldowns.seconds())
    store[SENT_ALERTS].create(requests.schema)

    def write_alerts(alerts: DataFrame, writer: BatchWriter) -> None:
        writer.append(store[SENT_ALERTS], alerts, _ARRIVAL_ORDER)

    return _start_with_cooldown(requests, write_alerts, store, "alert_cooldown", pace)


def start_monitor(
    sources: Sources,
    store: Store,
    alert_limits: Sequence[logs.MetricThreshold] = logs.ALERT_THRESHOLDS,
    warning_limits: Sequence[logs.MetricThreshold] = logs.WARNING_THRESHOLDS,
    cooldowns: CooldownPolicy = CooldownPolicy(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Check metric lines against their thresholds and log at most one alert per cooldown period.

    All breaches of `warning_limits` go to a separate table and raise no alert. Lines are
    redacted before any write. Alert delivery is left to downstream consumers of the log.
    """
    lines = logs.extract_metric_lines(sources.stream("host_log", pace.source_options))
    is_alert = F.col("alert_key").isin(
        [threshold.alert_key for threshold in alert_limits]
    )
    breaches = logs.find_threshold_breaches(
        lines, (*alert_limits, *warning_limits)
    ).select(
        "line_id",
        "alert_key",
        "host",
        "ts",
        "value",
        redact_text(F.col("text")).alias("body"),
        F.when(is_alert, cooldowns.seconds()).otherwise(0).alias("cooldown_seconds"),
    )
    for name in (MONITOR_ALERTS, MONITOR_WARNINGS):
        store[name].create(breaches.drop("cooldown_seconds").schema)

    def write_alerts_and_warnings(df: DataFrame, writer: BatchWriter) -> None:
        run_concurrently(
            store.spark,
            lambda: writer.append(
                store[MONITOR_ALERTS], df.filter(is_alert), _ARRIVAL_ORDER
            ),
            lambda: writer.append(
                store[MONITOR_WARNINGS], df.filter(~is_alert), _ARRIVAL_ORDER
            ),
        )

    return _start_with_cooldown(
        breaches, write_alerts_and_warnings, store, "monitor", pace
    )


def _start_with_cooldown(
    requests: DataFrame,
    write_alerts: Callable[[DataFrame, BatchWriter], None],
    store: Store,
    name: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that passes requests not suppressed by their cooldown to `write_alerts`.

    Last-sent timestamps are stored in a table because per-key streaming state would route all of a
    hot key's requests to one task. Deduplication uses the exact ids already seen, so a line whose
    file arrives out of order is still evaluated, against the current last-sent timestamp.
    """
    last_sent_table = store[f"{name}_stamps"]
    seen_table = store[f"{name}_seen"]
    last_sent_table.create(cooldown.LAST_SENT_SCHEMA)
    seen_table.create(requests.select(*REQUEST_KEY_COLUMNS).schema)
    has_cooldown = F.col("cooldown_seconds") > 0

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        with Scratch(store.spark, name) as scratch:
            unseen = scratch.save(batch.distinct()).rows
            if seen_table.has_files():
                seen_ids = filter_by_key_range(
                    seen_table.read(), unseen, REQUEST_KEY_COLUMNS
                )
                unseen = scratch.save(
                    unseen.join(seen_ids, REQUEST_KEY_COLUMNS, "left_anti")
                ).rows
            to_send = scratch.save(
                cooldown.throttle_in_arrival_order(
                    unseen.filter(has_cooldown), last_sent_table.read()
                )
            ).rows
            write_alerts(
                unseen.join(to_send, REQUEST_KEY_COLUMNS, "left_semi").unionByName(
                    unseen.filter(~has_cooldown)
                ),
                writer,
            )
            # Write order matters: on replay, the inputs of any pending writes must be unchanged.
            writer.upsert(
                last_sent_table, cooldown.get_last_sent_timestamps(to_send), ALERT
            )
            writer.append(seen_table, unseen, _ARRIVAL_ORDER)

    return start_foreach_batch(requests, process_batch, store, name, pace)
