"""Test the distributed alert cooldown against a sequential reference implementation."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.operators.cooldown import (
    LAST_SENT_SCHEMA,
    CooldownPolicy,
    apply_alert_cooldown,
    throttle_in_arrival_order,
)
from tests.builders import at, collect_sorted_rows

SCHEMA = "line_id bigint, host string, alert_key string, ts timestamp_ntz"
START = at("2025-04-09")
COOLDOWN_SECONDS = {"cpu": 60, "backup_dump": 500, "always": 0}
COOLDOWNS = CooldownPolicy(default=60, by_prefix={"backup_": 500, "always": 0})


def _generate_request_burst(seed: int) -> list[tuple]:
    """Generate requests a few seconds apart, with many tied timestamps and some clock skew."""
    rng = Random(seed)

    def make_request(line_id: int) -> tuple:
        clock_skew = rng.choice([0] * 30 + [-1, -70, 600, -600])
        host_and_key = rng.choice(["db1", "db1", "db2"]), rng.choice(
            ["cpu", "cpu", *COOLDOWN_SECONDS]
        )
        return (
            line_id,
            *host_and_key,
            START + timedelta(seconds=line_id // 6 * 5 + clock_skew),
        )

    return [make_request(line_id) for line_id in range(4000)]


def _compute_reference_decisions(requests: list[tuple]) -> list[tuple]:
    last_sent_by_key, decisions = {}, []
    for line_id, host, key, ts in requests:
        last_sent_ts = last_sent_by_key.get((host, key))
        is_sent = (
            last_sent_ts is None
            or not 0 <= (ts - last_sent_ts).total_seconds() < COOLDOWN_SECONDS[key]
        )
        if is_sent:
            last_sent_by_key[host, key] = ts
        decisions.append((line_id, int(is_sent), last_sent_by_key[host, key]))
    return sorted(decisions)


@pytest.fixture
def session(spark):
    """Return a session in which each key's requests span many Arrow batches."""
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return small_batch_session


def test_suppressed_requests_do_not_extend_cooldown(spark):
    timestamps = [
        START + timedelta(seconds=seconds) for seconds in (0, 0, 3599, 3600, 7199, 7201)
    ]
    rows = [(line_id, "db1", "cpu", ts) for line_id, ts in enumerate(timestamps)]
    decisions_df = apply_alert_cooldown(spark.createDataFrame(rows, SCHEMA))
    assert [
        sent for _, sent in collect_sorted_rows(decisions_df, "line_id", "sent")
    ] == [1, 0, 0, 1, 0, 1]


def test_event_time_decisions_match_reference(session):
    requests = _generate_request_burst(seed=1)
    decisions_df = apply_alert_cooldown(
        session.createDataFrame(requests + requests[::7], SCHEMA), COOLDOWNS
    )
    sorted_requests = sorted(requests, key=lambda request: (request[3], request[0]))
    assert collect_sorted_rows(
        decisions_df, "line_id", "sent", "last_sent_ts"
    ) == _compute_reference_decisions(sorted_requests)


@pytest.mark.parametrize("block_lines", [1, 97, 1_000_000])
def test_arrival_order_decisions_are_independent_of_block_size(session, block_lines):
    requests = _generate_request_burst(seed=block_lines)
    requests_df = session.createDataFrame(requests, SCHEMA)
    with_cooldown_df = requests_df.withColumn("cooldown_seconds", COOLDOWNS.seconds())
    sent_df = throttle_in_arrival_order(
        with_cooldown_df, session.createDataFrame([], LAST_SENT_SCHEMA), block_lines
    )
    expected = [
        (line_id,)
        for line_id, is_sent, _ in _compute_reference_decisions(requests)
        if is_sent
    ]
    assert collect_sorted_rows(sent_df, "line_id") == expected


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_step_count_scales_with_sent_alerts_under_sustained_load(spark, order):
    requests_df = spark.range(100_000).select(
        F.col("id").alias("line_id"),
        F.lit("db1").alias("host"),
        F.lit("cpu").alias("alert_key"),
        F.timestamp_add("SECOND", F.col("id") * 10, timestamp_ntz_lit(START)).alias(
            "ts"
        ),
        F.lit(3600).alias("cooldown_seconds"),
    )
    steps = spark.sparkContext.accumulator(0)
    if order == "time":
        sent_df = apply_alert_cooldown(requests_df, steps=steps).filter("sent = 1")
    else:
        sent_df = throttle_in_arrival_order(
            requests_df, spark.createDataFrame([], LAST_SENT_SCHEMA), steps=steps
        )
    assert collect_sorted_rows(sent_df, "line_id") == [
        (line_id,) for line_id in range(0, 100_000, 360)
    ]
    assert 278 <= steps.value <= 3 * 278
