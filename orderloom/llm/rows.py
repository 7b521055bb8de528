"""Helpers for joining findings and labels to documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup_join

ROW_KEY = ("key_id", "key_hash")


def row_key() -> list[Column]:
    """Build the `ROW_KEY` columns, a non-null join key shared only by rows with equal id and text.

    Duplicate texts with different ids get different keys, which spreads them across partitions.
    """
    return [
        F.coalesce(F.col("doc_id").try_cast("long"), F.lit(0)).alias("key_id"),
        F.xxhash64(F.isnull("doc_id"), "doc_id", "text").alias("key_hash"),
    ]


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def join_findings(
    docs: DataFrame, findings: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select `columns` from `docs` and left join `findings`, which has one row per `ROW_KEY`."""
    return lookup_join(docs.select(*columns, *row_key()), findings, ROW_KEY)


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for labelled documents with the `limit` lowest id hashes.

    `labels` has the columns `doc_id` and `quality` (0 or 1). Null labels, conflicting labels and
    labels with no matching document are ignored.
    """
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels_df = (
        valid_labels_df.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id")


def limit_distinct_examples(examples: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` distinct rows in deterministic order, even if sampled ids repeat."""
    return examples.distinct().orderBy(F.xxhash64(*examples.columns)).limit(limit)
