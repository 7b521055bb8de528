"""Input tables and tokenizer location for the built-in corpus queries."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import Folder

TOKENIZER_FILE = "word_bpe_49k.json"
SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the table is small and has fewer files than cores."""
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = (Folder(spark, unquote(uri)).size for uri in files)
    if 0 < len(files) < parallelism and sum(file_sizes) < SMALL_TABLE_BYTES:
        return df.repartition(parallelism)
    return df


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_if_small(read_table(spark, location, "documents"))


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path to the packing tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
