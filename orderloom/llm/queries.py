"""Predefined corpus queries with the signature `query(spark, location) -> DataFrame`.

`location` is a directory containing the Parquet tables `documents`, `labels`, `benchmark` and
`pages`. Each query runs one operator over a whole table and returns digests instead of text and
file contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    credentials,
    decontamination,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    spans,
    substrings,
    web_archive,
)
from orderloom.llm.tables import (
    read_documents,
    read_table,
    repartition_if_small,
    tokenizer_path,
)
from orderloom.sources.scratch import new_scratch_location

HOLDOUT_MODULUS = 5
MIN_GOOD_SCORE = 0.3
END_OF_DOCUMENT_ID = 2
SHARD_COUNT = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SHARD_BALANCE = "bytes"


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, location))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS doc, doc_id,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts
), windows AS (
  SELECT doc, place, word, CASE WHEN place + 35 <= n THEN string_agg(word, ' ') OVER (
    PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
  FROM words
), repeated AS (
  SELECT passage FROM windows GROUP BY passage HAVING count(passage) > 1
), judged AS (
  SELECT doc, place, word, bool_or(repeated.passage IS NOT NULL) OVER (
    PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS is_removed
  FROM windows LEFT JOIN repeated ON windows.passage = repeated.passage
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
         AS kept_sha256
FROM texts LEFT JOIN judged USING (doc)
GROUP BY doc, doc_id
"""


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text digest."""
    cleaned_df = substrings.remove_repeated_spans(read_documents(spark, location))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's statistics, `kept` flag and the learned rule that rejects it, if any."""
    docs = read_documents(spark, location)
    rules = quality_rules.learn_quality_rules(
        docs, read_table(spark, location, "labels")
    )
    return quality_rules.evaluate_quality(docs, rules).drop(*quality_rules.RATIOS)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one fifth of the ids for testing.

    Rows with a null id are still scored, and their `held_out` is null.
    """
    docs = read_documents(spark, location)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    train_labels_df = read_table(spark, location, "labels").filter(~is_held_out)
    scores_df = quality_classifier.score_quality(
        docs, quality_classifier.fit_neighbours(docs, train_labels_df)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_documents(spark, location)
    return piece_checksums(
        packing.pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT_ID)
    )


def piece_checksums(pieces: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return packed pieces with a CRC-32 checksum in place of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *layout_cols, *extra_cols
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and top overlap scores."""
    items = decontamination.split_items(read_table(spark, location, "benchmark"))
    max_scores = (
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    return decontamination.find_leaks(read_documents(spark, location), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *max_scores,
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Report the spans of secrets and credential components in each document."""
    findings = credentials.find_secrets(read_documents(spark, location))
    return _span_report(findings, credentials.STRONG_KINDS)


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write size-balanced shards and read back each document's shard and slot from the files."""
    docs = read_table(spark, location, "documents")
    sharded = sharding.assign_shards(docs, SHARD_DIMENSIONS, SHARD_COUNT, SHARD_BALANCE)
    return sharding.write_shards(sharded, new_scratch_location(spark, "shards")).select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit(SHARD_BALANCE).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Report the spans of personal data, and of terms that disclose it, in each document."""
    findings = personal_data.find_personal_data(read_documents(spark, location))
    return _span_report(findings, personal_data.IDENTIFIER_KINDS)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest, coalesce(url, 'about:blank') AS url
  FROM pages
), ranked AS (
  SELECT *, payload_bytes >= 100 AND rank() OVER copies > 1 AS is_revisit,
         first_value(page_id) OVER copies AS original
  FROM payloads
  WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
"""


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and report each restored page."""
    archive_location = new_scratch_location(spark, "archives")
    web_archive.archive_pages(
        repartition_if_small(read_table(spark, location, "pages")), archive_location
    )
    restored_df = web_archive.restore_pages(
        spark,
        archive_location,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    )
    return restored_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the `base_kinds` spans, plus the positions of all spans.

    Base kinds are those that can be detected without supporting evidence.
    """
    all_spans = F.col("spans")
    counts = (
        F.size(spans.filter_by_kind(all_spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(
        spans.format_spans(spans.filter_by_kind(all_spans, base_kinds)), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, digest, spans.format_spans(all_spans).alias("spans")
    )
