"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "items": {"item_id": "int64", "question": "string", "answer": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key_id key_hash _key_hash _range count group fingerprint label kept rule words".split(),
    *"n_words score spans leaks ids curve_key points size weight payload digest a.b".split(),
)


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns default to null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to `output_dir` and return its path; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(location: str, name: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as tuples."""
    arrow_table = pq.read_table(f"{location}/{name}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table[1].to_pylist()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_row_occurrences(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu ré sto vin ßur ty wo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )


def make_edge_case_documents() -> Rows:
    """Build documents with nulls, empty and very long texts, unusual characters, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, " ÉTÉ été 😀 İ \x00 \x1c\x85 中文 é ́ ΟΔΟΣ <|endoftext|> it's "),
        (6, generate_text(6, 30_000)),
        (7, "x" * 100_000),
        (8, generate_text(8, 80)),
        (8, generate_text(8, 80)),
        (9, generate_text(91, 70)),
        (9, generate_text(92, 70)),
        (None, generate_text(10, 60)),
        (None, generate_text(11, 60)),
        (None, None),
        (0, generate_text(11, 60)),
        (-5, generate_text(12, 90).replace(" ", "\r\n", 20)),
        (2**62, generate_text(13, 120)),
    ]
