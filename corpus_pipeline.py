"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the `documents`,
`labels` and `benchmark` tables, and processes the full output of the previous stage. All stages but
the last preserve the input columns, regardless of their names. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import credentials, decontamination, packing, quality_rules, simhash
from orderloom.llm.queries import END_OF_DOCUMENT_ID, piece_checksums
from orderloom.llm.tables import (
    read_documents,
    read_table,
    repartition_if_small,
    tokenizer_path,
)
from orderloom.sources.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null or empty text."""
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_low_quality(docs, rules)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    benchmark_items = decontamination.split_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every row and recompute `n_chars`; null text stays null."""
    return credentials.mask_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into training sequence pieces; null or empty text gives one id."""
    pieces = packing.pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT_ID)
    return piece_checksums(pieces, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage."""
    scratch = Scratch(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = scratch.save(stage(spark, docs, sf_dir))
        if previous_output:
            scratch.discard(previous_output)
        docs = repartition_if_small(stage_output.rows)
        previous_output = stage_output
    return previous_output.rows
