"""Ingest the plain text metric logs that hosts ship, and raise alerts on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.basics import to_indicator, coalesce_zero
from orderloom.functions.redaction import redact_text
from orderloom.operators import cooldown, logs
from orderloom.operators.cooldown import ALERT, REQUEST_KEY_COLUMNS, CooldownPolicy
from orderloom.operators.shaping import union_by_name
from orderloom.plans.store import Store, run_concurrently
from orderloom.sources.readers import UNLIMITED_FILE_AGE_OPTIONS
from orderloom.sources.scratch import Scratch
from orderloom.streaming.runner import BatchWriter, Pace, start_foreach_batch

LOG_LINES = "log_file_lines"
LOG_ALERTS = "log_file_alerts"
LOG_WARNINGS = "log_file_warnings"
LINE_COUNTS = "log_file_line_counts"
COOLDOWN_TIMESTAMPS = "log_file_stamps"

# Maps each alert key to its flag column in `read_monitored_lines`.
ALERT_FLAG_COLUMNS = {
    "perf_high_cpu": "cpu_alert",
    "perf_high_memory": "memory_alert",
    "low_cache_hit": "cache_warning",
}

_LINE_KEY = ["host", "line_no"]
_SPLIT_KEY = ["path", "offset"]
_FINDING_SCHEMA = "host string, line_no bigint, alert_key string, ts timestamp_ntz, value double, body string"
_TABLE_SCHEMAS = {
    LOG_LINES: "host string, line_no bigint, text string, ts timestamp_ntz",
    LOG_ALERTS: _FINDING_SCHEMA,
    LOG_WARNINGS: _FINDING_SCHEMA,
    LINE_COUNTS: "host string, lines bigint",
    COOLDOWN_TIMESTAMPS: cooldown.LAST_SENT_SCHEMA,
}


@dataclass(frozen=True)
class FileNaming:
    """Path convention for a file's host and sequence; defaults to `<host>/metrics.<number>.log`."""

    glob: str = "*/metrics.*.log"
    # Captures the host and the sequence number. Unnumbered files sort last, by name.
    pattern: str = r"/([^/]+)/metrics\.([^/]*)\.log\z"
    decode_host: Callable[[Column], Column] = lambda name: name


def start_file_monitor(
    root: str,
    store: Store,
    naming: FileNaming = FileNaming(),
    alert_limits: Sequence[logs.MetricThreshold] = logs.ALERT_THRESHOLDS,
    warning_limits: Sequence[logs.MetricThreshold] = logs.WARNING_THRESHOLDS,
    cooldowns: CooldownPolicy = CooldownPolicy(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Number and store every line that arrives under `root`, and log its alerts and warnings.

    Duplicate, empty and malformed lines are all retained. Alerts are throttled in line order and
    include the redacted line. Hosts must ship complete files in sequence: a file that arrives after
    its successor was read is still ingested, but is numbered from the current end of the host's log.
    """
    for name, schema in _TABLE_SCHEMAS.items():
        store[name].create(schema)
    is_alert = F.col("alert_key").isin(
        [threshold.alert_key for threshold in alert_limits]
    )

    def process_batch(batch: DataFrame, writer: BatchWriter) -> None:
        def append(name: str, df: DataFrame) -> None:
            writer.append(
                store[name], df.withColumnRenamed("line_id", "line_no"), _LINE_KEY
            )

        with Scratch(store.spark, "log-files") as scratch:
            raw_lines = scratch.save(
                batch.withColumn("place", F.monotonically_increasing_id())
            ).rows
            splits = scratch.save(
                _compute_split_offsets(raw_lines, store[LINE_COUNTS].read(), naming)
            ).rows
            host_log = raw_lines.join(splits, _SPLIT_KEY).withColumns(
                {
                    "line_id": F.col("place") + F.col("shift"),
                    "log_name": F.lit("metrics"),
                }
            )
            thresholds = (*alert_limits, *warning_limits)
            breaches = logs.find_threshold_breaches(
                logs.extract_metric_lines(host_log), thresholds
            ).withColumns(
                {
                    "body": redact_text(F.col("text")),
                    "cooldown_seconds": cooldowns.seconds(),
                }
            )
            staged_breaches = scratch.save(breaches.drop("text")).rows
            to_send = cooldown.throttle_in_arrival_order(
                staged_breaches.filter(is_alert), store[COOLDOWN_TIMESTAMPS].read()
            )
            sent_alerts = scratch.save(to_send).rows
            run_concurrently(
                store.spark,
                lambda: append(
                    LOG_LINES, logs.parse_log_timestamps(host_log, "metrics")
                ),
                lambda: append(
                    LOG_ALERTS,
                    staged_breaches.join(sent_alerts, REQUEST_KEY_COLUMNS, "left_semi"),
                ),
                lambda: append(LOG_WARNINGS, staged_breaches.filter(~is_alert)),
            )
            # Write order matters: on replay, the inputs of any pending writes must be unchanged.
            writer.upsert(
                store[COOLDOWN_TIMESTAMPS],
                cooldown.get_last_sent_timestamps(sent_alerts),
                ALERT,
            )
            line_counts = splits.groupBy("host").agg(F.max("last_line").alias("lines"))
            writer.upsert(store[LINE_COUNTS], line_counts, ["host"])

    reader = store.spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS, **pace.source_options
    )
    lines = reader.text(f"{root}/{naming.glob}").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("text"),
    )
    return start_foreach_batch(lines, process_batch, store, "file_monitor", pace)


def _compute_split_offsets(
    raw_lines: DataFrame, line_counts: DataFrame, naming: FileNaming
) -> DataFrame:
    """Return each file split's host, `last_line`, and the `shift` from `place` to line number.

    A single task reads each split, so its lines have consecutive `place` values. Only the splits
    are sorted, which avoids moving all lines of a high-volume host into one task.
    """
    # Spark reports paths as URIs. Escape plus signs so they are not decoded as spaces.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    host, sequence = (F.regexp_extract(path, naming.pattern, group) for group in (1, 2))
    host_window = Window.partitionBy("host").orderBy(
        F.asc_nulls_last("sequence"), *_SPLIT_KEY
    )
    return (
        raw_lines.groupBy(*_SPLIT_KEY)
        .agg(F.count("*").alias("length"), F.max("place").alias("last_place"))
        .withColumns(
            {"host": naming.decode_host(host), "sequence": sequence.try_cast("long")}
        )
        .join(line_counts, "host", "left")
        .withColumn(
            "last_line", coalesce_zero("lines") + F.sum("length").over(host_window)
        )
        .selectExpr(*_SPLIT_KEY, "host", "last_line", "last_line - last_place AS shift")
    )


def read_monitored_lines(
    store: Store, flag_columns: Mapping[str, str] = ALERT_FLAG_COLUMNS
) -> DataFrame:
    """Read every ingested line with its timestamp (null if unparseable) and a flag per alert key."""
    alert_key_col = F.col("alert_key")
    line_flags = (
        union_by_name(store[name].read() for name in (LOG_ALERTS, LOG_WARNINGS))
        .groupBy(*_LINE_KEY)
        .agg(
            *(
                F.max(to_indicator(alert_key_col == alert_key)).alias(name)
                for alert_key, name in flag_columns.items()
            )
        )
    )
    return (
        store[LOG_LINES]
        .read()
        .join(line_flags, _LINE_KEY, "left")
        .fillna(0, list(flag_columns.values()))
    )
