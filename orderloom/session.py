"""SparkSession builder and recommended configuration for orderloom jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# AQE splits skewed join partitions at runtime; see `operators.skew.lookup_join`.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the 256 MB default would miss skewed partitions.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_SETTINGS,
    # Prefer shuffled hash join to sort-merge join if every partition fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression doubles the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading ICU for `lower` and `upper` stalls every task on a new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The dashboard query alone exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_skew_defaults(spark: SparkSession) -> None:
    """Apply `SKEW_SETTINGS` to the session without overriding explicitly configured values."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
