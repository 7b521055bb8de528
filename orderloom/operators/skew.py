"""Skew-resistant joins and rankings for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import apply_skew_defaults
from orderloom.sources.scratch import Scratch

# Number of most frequent keys to salt. Any other key holds less than 1/256 of the rows.
MAX_SALTED_KEYS = 256


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition an input with few files across all cores before expensive text processing.

    Compressed text is small on disk, so its scan has too few tasks. A table with more input
    splits than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = df.rdd.getNumPartitions() <= parallelism
    return (
        df.repartition(parallelism)
        if has_few_partitions and len(df.inputFiles()) < parallelism
        else df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has one row per key.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed
    partitions of `df` across tasks. That skew-join optimization requires a dedicated shuffle on
    both sides, which a join next to an aggregation on the same key lacks. Adding a hash of the key
    to the join keys forces those shuffles without changing the result.

    Partitions are split at execution time, so the skew settings are applied to the session.
    Settings that are already configured are not overridden.
    """
    apply_skew_defaults(df.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Inner-join like `lookup_join`, salting a scanned `df` whose `count` per key is known.

    Rows with the most frequent keys are distributed across all partitions, and the matching
    lookup rows are replicated for every salt value.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most_frequent = key_counts.orderBy(F.desc("count"), key).limit(MAX_SALTED_KEYS)
    hot_keys = F.broadcast(most_frequent.select(key, F.lit(num_salts).alias("_ways")))
    salts_per_key = F.coalesce("_ways", F.lit(1))
    # Hash the input partition id too, so that even identical rows are distributed.
    salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), salts_per_key)
    left = df.join(hot_keys, key, "left").select(*df.columns, salt.alias("_salt"))
    all_salts = F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    right = lookup_df.join(hot_keys, key, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return left.join(right, [key, "_salt"]).drop("_salt")


def with_distributed_row_number(
    df: DataFrame, group_key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based `row_number` per group without processing each group in a single task.

    Rows are range-partitioned in sort order, so a large group spans many partitions. A row's
    number is its position in its partition plus the group's row count in earlier partitions.
    Range bounds are sampled, so the data is materialized to give both reads the same partitions.
    """
    partitioned = df.repartitionByRange(group_key, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = Scratch(df.sparkSession, "rank").save(partitioned).rows
    running_window = Window.partitionBy(group_key).orderBy("_slice")
    offsets = (
        partitioned.groupBy(group_key, "_slice")
        .count()
        .select(
            group_key,
            "_slice",
            (F.sum("count").over(running_window) - F.col("count")).alias("_before"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_key, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("_place", local_row_number)
        .join(offsets, [group_key, "_slice"])
        .select(
            *df.columns,
            (F.col("_before") + F.col("_place")).cast("int").alias(output_col),
        )
    )
