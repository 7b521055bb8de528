"""Tests for sharding: lossless round trips, shard balance and file-level data skipping."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.llm import ordering, queries, sharding
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


def assert_slots_are_contiguous(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = (
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert count_row_occurrences(
        (row.shard, row.slot) for row in rows
    ) == count_row_occurrences(expected)


def test_range_partitioned_running_totals_match_sequential_sum(spark):
    key = F.nullif(F.col("id") % 3, F.lit(2))
    df = spark.range(500).select(
        "id", key.alias("key"), (F.col("id") % 7).alias("weight")
    )
    totals = ordering.RunningTotals(
        df, ("key", "id"), {"before": F.col("weight")}, 20 * ordering.RANGE_BYTES
    )
    actual = totals.add_to(df).withColumn("task", F.spark_partition_id()).collect()
    assert [row.id for row in actual] == sorted(
        range(500), key=lambda n: ((n + 1) % 3, n)
    )
    assert [row.before + row.weight for row in actual] == list(
        accumulate(r.weight for r in actual)
    )
    assert max(Counter(row.task for row in actual).values()) < 50


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_documents_round_trip_through_balanced_shards(spark, sample, tmp_path, corpus):
    corpus_path = (
        sample
        if corpus == "sample"
        else write_corpus(tmp_path, documents=make_edge_case_documents())
    )
    actual = queries.document_shards(spark, corpus_path).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus_path)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert count_row_occurrences(row[:4] for row in actual) == count_row_occurrences(
        expected
    )
    assert_slots_are_contiguous(actual)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ]
    assert sum(shard_sizes) == sum(row.size for row in actual)
    assert all(
        abs(size - sum(shard_sizes) / 24) <= max(row.size for row in actual)
        for size in shard_sizes
    )


def test_balances_skewed_data_by_row_count_and_preserves_columns(spark):
    rows = [(n, "x", None, f"s{n % 9}", n) for n in range(103)]
    rows += [(1, "copy", "en", "hot", 4)] * 100
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    sharded_df = sharding.assign_shards(
        docs_df.withColumn("shard", F.lit("old")),
        ["lang", "source", "n_chars"],
        10,
        balance="rows",
    )
    actual = sharded_df.collect()
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert count_row_occurrences(row[:-2] for row in actual) == count_row_occurrences(
        docs_df
    )
    assert sorted(Counter(row.shard for row in actual).values()) == [20] * 7 + [21] * 3
    assert_slots_are_contiguous(actual)


def test_hot_key_exceeding_range_size_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGE_BYTES", 1200)
    rows = [(n, "text", None, f"s{n % 9}", n) for n in range(800)]
    rows += [(1, "copy", "en", "hot", 4), (None, "null", None, None, None)] * 800
    docs_df = with_conflicting_columns(make_dataframe(spark, rows))
    sharded_df = sharding.assign_shards(docs_df, ["lang", "source", "n_chars"], 6)
    actual = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert count_row_occurrences(row[:-3] for row in actual) == count_row_occurrences(
        docs_df
    )
    assert sorted(Counter(row.shard for row in actual).values()) == [400] * 6
    assert_slots_are_contiguous(actual)
    assert max(Counter(row.task for row in actual).values()) < 200


def test_filter_on_either_clustering_column_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "text", None, f"site{rng.randrange(100):02}", int(rng.lognormvariate(7, 2)))
        for n in range(4000)
    ]
    sharded_df = sharding.assign_shards(
        make_dataframe(spark, rows), ["source", "n_chars"], 64
    )
    assert sharding.write_shards(sharded_df, str(tmp_path / "shards")).count() == 4000
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    for column_index, value in ((3, "site30"), (4, 500)):
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert (
            0
            < sum(stats.min <= value <= stats.max for stats in column_stats)
            < len(row_groups) / 4
        )
