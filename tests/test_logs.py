"""Tests for host log parsing. The truncated and corrupted lines are synthetic."""

from __future__ import annotations

from orderloom.operators import logs
from tests.builders import at, make_dataframe, make_log_lines, collect_sorted_rows

LOG_TIMESTAMP = "[2025-04-09 03:00:30]"


def _parse_metric_lines(spark, *texts: str):
    return logs.extract_metric_lines(
        make_dataframe(spark, "host_log", make_log_lines("metrics", *texts))
    )


def _make_server_log(spark, *texts: str):
    return make_dataframe(spark, "host_log", make_log_lines("server", *texts))


def test_parses_quoted_values_and_extracts_units(spark):
    line = f'{LOG_TIMESTAMP} UP="3 weeks, B=2" SIZE="29 GB" RATE=-1.5MB/s IO=N/A skipped=1 EMPTY= CUT="a b'
    samples_df = logs.metric_samples(_parse_metric_lines(spark, line))
    assert collect_sorted_rows(
        samples_df, "pair_no", "metric", "value", "unit", "raw"
    ) == [
        (1, "UP", None, None, "3 weeks, B=2"),
        (2, "SIZE", 29.0, "GB", "29 GB"),
        (3, "RATE", -1.5, "MB/s", "-1.5MB/s"),
        (4, "IO", None, None, "N/A"),
        (5, "EMPTY", None, None, ""),
        (6, "CUT", None, None, '"a'),
    ]


def test_thresholds_are_exclusive_and_apply_only_to_first_metric_occurrence(spark):
    pairs = (
        "DISK=90",
        "DISK=90.1",
        "DISK=N/A DISK=99",
        'NOTE=" DISK=99 " DISK=5',
        "FREE=9",
    )
    lines_df = _parse_metric_lines(
        spark, *(f"{LOG_TIMESTAMP} {pair}" for pair in pairs)
    )
    thresholds = [
        logs.MetricThreshold("full", "DISK", 90),
        logs.MetricThreshold("tight", "FREE", 10, is_floor=True),
    ]
    breaches_df = logs.find_threshold_breaches(lines_df, thresholds)
    assert collect_sorted_rows(breaches_df, "line_id", "alert_key") == [
        (2, "full"),
        (5, "tight"),
    ]


def test_detects_breach_at_end_of_very_long_line(spark):
    lines_df = _parse_metric_lines(
        spark, LOG_TIMESTAMP + ' A=1 B="x y"' * 50_000 + " CPU_LOAD=99%"
    )
    assert collect_sorted_rows(logs.find_threshold_breaches(lines_df), "value") == [
        (99.0,)
    ]
    assert logs.metric_samples(lines_df).count() == 100_001


def test_groups_reports_within_one_and_a_half_intervals_into_one_outage(spark):
    times = ("03:00:00", "03:22:30", "03:45:01")
    lines_df = _parse_metric_lines(
        spark, *(f"[2025-04-09 {time}] PG_STATUS=DOWN" for time in times)
    )
    outages_df = logs.detect_host_outages(lines_df.union(lines_df))
    assert collect_sorted_rows(
        outages_df, "first_report", "reports", "minutes_down"
    ) == [
        (at("2025-04-09 03:00:00"), 2, 37.5),
        (at("2025-04-09 03:45:01"), 1, 15.0),
    ]


def test_ranks_mean_durations_beyond_double_precision(spark):
    calls = [("a", 1), ("b", 1), ("b", 2), ("B", 1), ("c", 1), ("c", 1), ("c", 2)]
    texts = (
        f"duration: 999999999999.00000{last_digit} ms  statement: {name}"
        for name, last_digit in calls
    )
    slowest_df = logs.get_slowest_statements(
        logs.statement_calls(_make_server_log(spark, *texts)), count=3
    )
    assert collect_sorted_rows(slowest_df, "slow_rank", "statement") == [
        (1, "b"),
        (2, "c"),
        (3, "B"),
    ]


def test_groups_errors_after_masking_names_numbers_and_credentials(spark):
    log_df = _make_server_log(
        spark,
        '2025-04-09 03:00:00 UTC FATAL:  role "clerk" failed 3 times, password=madeup',
        '2025-02-30 03:00:00 UTC FATAL:  role "loader" failed 12 times, password=invented',
        "2025-04-09 04:00:00 UTC LOG:  statement: SELECT ' ERROR:  quoted'",
    )
    assert collect_sorted_rows(
        logs.summarize_server_errors(log_df), "pattern", "records", "last_seen"
    ) == [("role ? failed ? times, password=[REDACTED]", 2, at("2025-04-09 03:00"))]
