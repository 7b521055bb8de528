"""Tests for WARC round trips, filter pushdown, and external and corrupt files. Pages are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm import queries, web_archive
from orderloom.llm.warc_records import WarcFormatError, encode_record, scan_records
from orderloom.llm.warc_source import HEADER_SCHEMA, WarcReader, read_warc, write_warc
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    count_row_occurrences,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)

NESTED_WARC_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 10
PAGES = [
    (1, "https://example.com/a", None),
    (2, None, ""),
    (3, "https://example.com/é b", "s" * 99),
    (4, "https://example.com/c", "s" * 99),
    (6, "https://example.org/d", "é" * 50),
    (5, "https://example.org/e", "é" * 50),
    (None, "https://example.org/f", "é" * 50),
    (7, "https://example.org/g", NESTED_WARC_TEXT),
    (7, "https://example.org/g", NESTED_WARC_TEXT),
    (7, "https://example.org/h", NESTED_WARC_TEXT),
    (-8, "", "😀\x00" * 300_000),
    *((n, f"https://example.net/{n}", "hot " * 30) for n in range(100, 200)),
]

EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\n\xff\xfe\r\n\r\n",
]


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.archived_pages(spark, sample), queries.ARCHIVED_PAGES_SQL, sample
    )


def test_edge_cases_match_reference_sql(spark, tmp_path):
    corpus_path = write_corpus(tmp_path, pages=PAGES)
    assert_matches_sql(
        queries.archived_pages(spark, corpus_path),
        queries.ARCHIVED_PAGES_SQL,
        corpus_path,
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> str:
    archive_path = str(tmp_path_factory.mktemp("web") / "with space")
    web_archive.archive_pages(
        with_conflicting_columns(make_dataframe(spark, PAGES, "pages")), archive_path
    )
    return archive_path


def test_pages_round_trip_through_archives(spark, archives):
    restored_df = web_archive.restore_pages(spark, archives).select(
        "page_id", "url", "html"
    )
    assert count_row_occurrences(restored_df) == count_row_occurrences(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response' AND content_length > 200 AND length(payload) < 1000",
        "page_id IN (3, 7, 150) AND target_uri LIKE 'https://example.%' AND profile IS NULL",
        "NOT page_id IN (5, 6) AND target_uri LIKE '%.org%'",
    ],
)
def test_filter_pushdown_matches_spark_filter(spark, archives, condition, capsys):
    schema = f"{HEADER_SCHEMA}, page_id long, payload binary"
    pushdown_df = read_warc(spark, archives, condition, schema)
    expected = count_row_occurrences(
        read_warc(spark, archives, schema=schema).filter(condition)
    )
    assert expected and count_row_occurrences(pushdown_df) == expected
    pushdown_df.explain()
    residual_filters = "".join(re.findall(r"\bFilter (.*)", capsys.readouterr().out))
    assert set(re.findall(r"(\w+)#", residual_filters)) <= {"payload"}


def test_pushed_filters_do_not_leak_between_queries(spark, archives):
    records_df = read_warc(spark, archives, schema=HEADER_SCHEMA)
    assert records_df.filter("record_type = 'revisit'").count() == 102
    assert records_df.count() == len(PAGES)


def test_reads_files_from_external_writers(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "unfinished.warc.open").write_bytes(EXTERNAL_RECORDS[1][:30])
    records_df = read_warc(spark, str(tmp_path), "record_type = 'response'")
    assert [row.payload for row in records_df.collect()] == [b"\xff\xfe"] * 3


def test_encode_record_writes_standard_gzip_and_prevents_header_injection():
    record = encode_record(
        {"WARC-Target-URI": "a\r\nX: y", "Missing": None}, b"block", True
    )
    assert gzip.decompress(record * 2) == 2 * (
        b"WARC/1.1\r\nWARC-Target-URI: a%0D%0AX: y\r\nContent-Length: 5\r\n\r\nblock\r\n\r\n"
    )


@pytest.mark.parametrize("compress", [True, False])
def test_scan_skips_payloads_of_filtered_out_records(compress):
    class CountingFile(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            data = super().read(size)
            self.bytes_read += len(data)
            return data

    blocks = {"resource": random.Random(0).randbytes(1_000_000), "response": b"small"}
    file = CountingFile(
        b"".join(encode_record({"T": t}, b, compress) for t, b in blocks.items())
    )
    records = scan_records(
        file, lambda headers: headers["t"] == "response", with_blocks=True
    )
    assert [block for _, block in records] == [b"small"]
    assert file.bytes_read < 5000


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("with_blocks", [True, False])
def test_truncated_archive_raises_format_error(compress, with_blocks):
    # Deliberately truncate the record.
    record = encode_record({}, random.Random(0).randbytes(5000), compress)[:-2000]
    with pytest.raises(WarcFormatError):
        list(scan_records(io.BytesIO(record), bool, with_blocks))


def test_small_archives_share_a_partition(tmp_path):
    for name, size in {"a": 150, "b": 60, "c": 40, "d": 30}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partition_bytes": "100"})
    file_groups = [
        [path[-6] for path in partition.value] for partition in reader.partitions()
    ]
    assert file_groups == [["a"], ["b", "c"], ["d"]]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    ids_df = spark.range(25_000, numPartitions=1).mapInArrow(
        fail_first_attempt, "id long"
    )
    write_warc(
        ids_df.select(F.col("id").alias("page_id")),
        str(tmp_path),
        False,
        file_bytes=300_000,
    )
    assert len(list(tmp_path.glob("*.warc"))) > 1
    page_ids = read_warc(spark, str(tmp_path), schema="page_id long").toArrow()[
        "page_id"
    ]
    assert sorted(page_ids.to_pylist()) == list(range(25_000))
