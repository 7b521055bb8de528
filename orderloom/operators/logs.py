"""Parse database host logs for metrics, threshold breaches, health flags, statements and alerts.

The collector may deliver a line more than once. Parsers keep duplicates so that they also work on
streams; each report deduplicates once filtering or projection has reduced the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import safe_divide
from orderloom.functions.conversion import DATETIME_PATTERN
from orderloom.functions.dates import extract_date, truncate_to_hour, seconds_between
from orderloom.functions.redaction import redact_text, redact_credentials
from orderloom.operators.shaping import with_columns_no_pushdown

# Line formats: `[time] KEY=value KEY="quoted value"`, `[time] alert_key text`, and the server
# log record for a completed statement.
_TIMESTAMP_PATTERN = rf"\A\[{DATETIME_PATTERN}\] "
_METRIC_KEY_PATTERN = r"[A-Z][A-Z0-9_]*+"
_QUOTED_PATTERN = r'"[^"]*+"'
_RAW_VALUE_PATTERN = rf"(?:{_QUOTED_PATTERN}|[^ ]*+)"
_QUANTITY_PATTERN = r"\A(-?\d++(?:\.\d++)?) ?[A-Za-z%/]*+\z"
_ALERT_KEY_PATTERN = r"\A\[.{19}\] ([A-Za-z0-9_.-]+)"
_STATEMENT_DELIMITER = " ms  statement: "
_STATEMENT_CALL_PATTERN = (
    rf"(?s)duration: (\d{{1,12}}(?:\.\d{{1,6}})?{_STATEMENT_DELIMITER}.*)"
)
_SERVER_TIME_PATTERN = rf"\A{DATETIME_PATTERN}"
_MESSAGE_PATTERN = r"(?s) ([A-Z]++:  .*)"
# Tokens that vary between occurrences of a message: quoted strings and words containing a digit.
_VARIABLE_TOKEN_PATTERN = rf"{_QUOTED_PATTERN}|'[^']*+'|(?<!\w)[A-Za-z_]*+[0-9]\w*+"

SLOW_CALL_MS = 5000
SAMPLE_INTERVAL_MINUTES = 15
PROBLEM_SEVERITIES = ("WARNING", "ERROR", "FATAL", "PANIC")


@dataclass(frozen=True)
class MetricThreshold:
    """A threshold that is breached when a metric is strictly above it, or below if `is_floor`."""

    alert_key: str
    metric: str
    threshold: float
    is_floor: bool = False


ALERT_THRESHOLDS = (
    MetricThreshold("perf_high_cpu", "CPU_LOAD", 80),
    MetricThreshold("perf_high_memory", "MEM_USAGE", 85),
)
WARNING_THRESHOLDS = (
    MetricThreshold("low_cache_hit", "PG_CACHE_HIT", 95, is_floor=True),
)
DEFAULT_THRESHOLDS = (*ALERT_THRESHOLDS, *WARNING_THRESHOLDS)


@dataclass(frozen=True)
class HealthThresholds:
    """The (yellow, red) thresholds applied to each metric's worst daily value."""

    cpu_above: tuple[float, float] = (80, 85)
    memory_above: tuple[float, float] = (85, 95)
    cache_below: tuple[float, float] = (99, 95)


def parse_log_timestamps(host_log: DataFrame, log_name: str) -> DataFrame:
    """Return the lines of one log with a parsed timestamp `ts`, null for malformed lines."""
    text = F.col("text")
    is_parseable = F.col("host").isNotNull() & text.rlike(_TIMESTAMP_PATTERN)
    timestamp = F.when(is_parseable, F.substring(text, 2, 19).try_cast("timestamp_ntz"))
    lines = with_columns_no_pushdown(
        host_log.filter(F.col("log_name") == log_name), {"ts": timestamp}
    )
    return lines.select("line_id", "host", "ts", "text")


def extract_metric_lines(host_log: DataFrame) -> DataFrame:
    """Return the metrics log lines that have a host and a valid timestamp `ts`."""
    return parse_log_timestamps(host_log, "metrics").filter(F.isnotnull("ts"))


def _parse_metric_pairs(pairs: DataFrame) -> DataFrame:
    """Split each `pair` into its metric name, raw text, numeric value and unit."""
    value_token = F.col("written")
    raw = F.col("raw")
    number = F.col("number")
    is_quoted = (
        value_token.startswith('"') & value_token.endswith('"') & (value_token != '"')
    )
    split_pairs = (
        pairs.withColumn("metric", F.substring_index("pair", "=", 1))
        .withColumn("written", F.substr("pair", F.length("metric") + 2))
        .withColumn(
            "raw",
            F.when(is_quoted, F.btrim(value_token, F.lit('"'))).otherwise(value_token),
        )
    )
    unit = F.ltrim(F.substr(raw, F.length(number) + 1))
    return with_columns_no_pushdown(
        split_pairs, {"number": F.regexp_extract(raw, _QUANTITY_PATTERN, 1)}
    ).withColumns(
        {
            "value": F.when(number != "", number.cast("double")),
            "unit": F.when((number != "") & (unit != ""), unit),
        }
    )


def metric_samples(lines: DataFrame) -> DataFrame:
    """Explode metric lines into one row per `KEY=value` pair. Text such as N/A has a null value."""
    matches = F.regexp_extract_all(
        "text", F.lit(f" ({_METRIC_KEY_PATTERN}={_RAW_VALUE_PATTERN})"), 1
    )
    pairs = lines.select(
        "line_id", "host", "ts", F.posexplode(matches).alias("index", "pair")
    )
    pair_no = (F.col("index") + 1).alias("pair_no")
    return _parse_metric_pairs(pairs).select(
        "line_id", pair_no, "host", "ts", "metric", "value", "unit", "raw"
    )


def with_first_metric_values(lines: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Extract each requested metric's first value per line, if numeric, without a shuffle."""

    def extract_first_pair(metric: str) -> Column:
        key = re.escape(metric)
        # Skip quoted values entirely, since their contents may look like a key-value pair.
        prefix_pattern = (
            rf"(?:[^ ]++| (?!{key}=)(?:{_METRIC_KEY_PATTERN}={_QUOTED_PATTERN})?+)*+"
        )
        return F.regexp_extract(
            "text", rf"\A{prefix_pattern} ({key}={_RAW_VALUE_PATTERN})", 1
        )

    first_pairs = F.array(*map(extract_first_pair, dict.fromkeys(metrics)))
    samples = _parse_metric_pairs(lines.withColumn("pair", F.explode(first_pairs)))
    return samples.filter(F.col("number") != "").select(
        *lines.columns, "metric", "value"
    )


def find_threshold_breaches(
    lines: DataFrame, thresholds: Sequence[MetricThreshold] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per line and breached threshold, with the line's `text` as context."""
    value = F.col("value")
    breach_structs = [
        F.when(
            (F.col("metric") == rule.metric)
            & (value < rule.threshold if rule.is_floor else value > rule.threshold),
            F.struct(
                F.lit(rule.alert_key).alias("alert_key"),
                F.lit(float(rule.threshold)).alias("threshold"),
            ),
        )
        for rule in thresholds
    ]
    return (
        with_first_metric_values(lines, [rule.metric for rule in thresholds])
        .select("*", F.inline(F.array(*breach_structs)))
        .filter(F.isnotnull("alert_key"))
        .select(
            "line_id", "alert_key", "host", "ts", "metric", "value", "threshold", "text"
        )
    )


def aggregate_hourly_metrics(lines: DataFrame) -> DataFrame:
    """Compute the count, min, sum and max of numeric samples per host, metric and hour."""
    return (
        metric_samples(lines.withColumn("ts", truncate_to_hour("ts")))
        .filter(F.isnotnull("value"))
        .groupBy(F.col("ts").alias("hour_start"), "host", "metric")
        .agg(
            F.count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.sum("value").alias("sum_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_daily_health(
    samples: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Flag CPU, memory, cache and availability as green, yellow or red per host and day."""
    metric = F.col("metric")

    def get_metric_value(name: str) -> Column:
        return F.when(metric == name, F.col("value"))

    # Keep each line's first pair so that lines with no health metrics are still counted.
    is_health_metric = metric.isin("CPU_LOAD", "MEM_USAGE", "PG_CACHE_HIT", "PG_STATUS")
    health_samples = samples.filter(is_health_metric | (F.col("pair_no") == 1))
    # Aggregating per line first also deduplicates redelivered lines.
    per_line = health_samples.groupBy(
        "host", extract_date("ts").alias("datum"), "line_id"
    ).agg(
        F.max(get_metric_value("CPU_LOAD")).alias("cpu"),
        F.max(get_metric_value("MEM_USAGE")).alias("memory"),
        F.min(get_metric_value("PG_CACHE_HIT")).alias("cache"),
        F.bool_or((metric == "PG_STATUS") & (F.col("raw") == "DOWN")).alias("down"),
    )
    per_day = per_line.groupBy("host", "datum").agg(
        F.count("*").alias("samples"),
        F.max("cpu").alias("max_cpu"),
        F.max("memory").alias("max_memory"),
        F.min("cache").alias("min_cache_hit"),
        F.bool_or("down").alias("down"),
    )
    severities = {
        "cpu_flag": sum(
            (F.col("max_cpu") > threshold).cast("int")
            for threshold in thresholds.cpu_above
        ),
        "memory_flag": sum(
            (F.col("max_memory") > threshold).cast("int")
            for threshold in thresholds.memory_above
        ),
        "cache_flag": sum(
            (F.col("min_cache_hit") < threshold).cast("int")
            for threshold in thresholds.cache_below
        ),
        "database_flag": F.col("down").cast("int") * 2,
    }
    severities["overall"] = F.greatest(*severities.values())
    colors = F.lit(["green", "yellow", "red"])
    flags = {name: F.get(colors, severity) for name, severity in severities.items()}
    return per_day.withColumns(flags).drop("down")


def detect_host_outages(
    lines: DataFrame, sample_minutes: int = SAMPLE_INTERVAL_MINUTES
) -> DataFrame:
    """Sessionize each host's `PG_STATUS=DOWN` reports into database outages.

    Reports at most 1.5 sampling intervals apart belong to the same outage, which is assumed to end
    one interval after its last report. Reports are pre-aggregated per second before sessionization.
    """
    samples = metric_samples(lines.filter(F.col("text").contains("DOWN")))
    down_reports = (
        samples.filter((F.col("metric") == "PG_STATUS") & (F.col("raw") == "DOWN"))
        .groupBy("host", "ts")
        .agg(F.count_distinct("line_id").alias("lines"))
    )
    first_ts, last_ts = F.min("ts"), F.max("ts")
    return (
        down_reports.groupBy(
            "host", F.session_window("ts", f"{90 * sample_minutes} seconds")
        )
        .agg(
            first_ts.alias("first_report"),
            last_ts.alias("last_report"),
            F.sum("lines").alias("reports"),
            (seconds_between(first_ts, last_ts) / 60 + sample_minutes).alias(
                "minutes_down"
            ),
        )
        .drop("session_window")
    )


def summarize_server_errors(host_log: DataFrame) -> DataFrame:
    """Return record and host counts and first/last seen times per warning or error pattern.

    The pattern is the full message with credentials redacted and variable tokens replaced by `?`.
    """
    text = F.col("text")
    has_problem_severity = reduce(
        or_, (text.contains(f" {severity}:  ") for severity in PROBLEM_SEVERITIES)
    )
    records = host_log.filter(
        (F.col("log_name") == "server") & has_problem_severity
    ).distinct()
    severity = F.substring_index("message", ":", 1)
    message = redact_credentials(F.substr("message", F.length(severity) + 4))
    timestamp = F.regexp_extract(text, _SERVER_TIME_PATTERN, 0).try_cast(
        "timestamp_ntz"
    )
    return (
        with_columns_no_pushdown(
            records, {"message": F.regexp_extract(text, _MESSAGE_PATTERN, 1)}
        )
        .filter(severity.isin(*PROBLEM_SEVERITIES))
        .groupBy(
            severity.alias("severity"),
            F.regexp_replace(message, _VARIABLE_TOKEN_PATTERN, "?").alias("pattern"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("host").alias("hosts"),
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
        )
    )


def statement_calls(host_log: DataFrame) -> DataFrame:
    """Parse completed statements and their exact durations in milliseconds from the server log."""
    text = F.col("text")
    records = host_log.filter(
        (F.col("log_name") == "server") & text.contains(_STATEMENT_DELIMITER)
    )
    calls = with_columns_no_pushdown(
        records, {"call": F.regexp_extract(text, _STATEMENT_CALL_PATTERN, 1)}
    )
    duration = F.substring_index("call", " ", 1)
    return calls.filter(F.col("call") != "").select(
        "line_id",
        "host",
        duration.cast("decimal(18,6)").alias("duration_ms"),
        F.substr("call", F.length(duration) + len(_STATEMENT_DELIMITER) + 1).alias(
            "statement"
        ),
    )


def get_top_keys_by_mean(
    samples: DataFrame, key_col: str, measure_col: str, count: int = 10
) -> DataFrame:
    """Return the top `count` keys by the mean of a decimal(18,6) measure, breaking ties by key.

    Two means can differ by less than double precision can resolve, so they are compared by integer
    millionths and then by the fractional remainder.
    """
    totals = samples.groupBy(key_col).agg(
        F.count(measure_col).alias("calls"),
        F.sum(measure_col).alias("total"),
        F.max(measure_col).alias("peak"),
    )
    scaled_total_sql = "CAST(total * 1000000 AS DECIMAL(34, 0))"
    remainder_sql = f"CAST({scaled_total_sql} % calls AS DECIMAL(25, 12))"
    sort_order = [
        F.expr(f"{scaled_total_sql} div calls").desc(),
        F.expr(f"{remainder_sql} / CAST(calls AS DECIMAL(13, 0))").desc(),
        F.col(key_col),
    ]
    top_keys = totals.filter(F.col("calls") > 0).orderBy(*sort_order).limit(count)
    return top_keys.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
        key_col,
        "calls",
        F.col("total").cast("double"),
        safe_divide("total", "calls").alias("mean"),
        F.col("peak").cast("double"),
    )


def get_slowest_statements(calls: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` statements with the highest mean duration."""
    distinct_calls = calls.select("line_id", "statement", "duration_ms").distinct()
    return get_top_keys_by_mean(distinct_calls, "statement", "duration_ms", count).toDF(
        "slow_rank",
        "statement",
        "calls",
        "total_time_ms",
        "mean_time_ms",
        "max_time_ms",
    )


def compute_statement_latency(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute call counts, slow call counts and approximate duration quantiles per host.

    The relative rank error of the quantiles is at most `1 / accuracy`.
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    duration = F.col("duration_ms")
    estimates = F.percentile_approx(
        duration.cast("double"), list(quantiles.values()), accuracy
    )
    return (
        calls.select("line_id", "host", duration)
        .distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(duration >= SLOW_CALL_MS).alias("slow_calls"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def parse_alert_requests(host_log: DataFrame) -> DataFrame:
    """Parse alert requests from the alerts log, dropping malformed lines."""
    alert_key = F.regexp_extract("text", _ALERT_KEY_PATTERN, 1).alias("alert_key")
    requests = parse_log_timestamps(host_log, "alerts").select(
        "line_id", "host", alert_key, "ts"
    )
    return requests.filter(F.isnotnull("ts") & (F.col("alert_key") != ""))


def redact_log_records(host_log: DataFrame, mask_addresses: bool = False) -> DataFrame:
    """Return log records with a `redacted` column in place of the raw text."""
    redacted = redact_text(F.col("text"), mask_addresses)
    return host_log.select("line_id", "host", "log_name", redacted.alias("redacted"))
