"""Python data source that implements the `warc` format for Spark's readers and writers.

Each row is one WARC record. `payload` holds the record's content block, excluding the leading
`http_headers` in HTTP messages. `COLUMN_TO_HEADER` maps columns to standard headers. Any other
column maps to the header of the same name, with underscores replaced by hyphens.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from orderloom.llm.warc_records import (
    Headers,
    WarcFormatError,
    encode_record,
    scan_records,
)
from orderloom.sources.files import Folder

COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HEADER_SCHEMA = ", ".join(
    [*(f"{name} string" for name in COLUMN_TO_HEADER), "content_length long"]
)
BLOCK_COLUMNS = ("http_headers", "payload")
RECORD_SCHEMA = f"{HEADER_SCHEMA}, http_headers string, payload binary"

PARTITION_BYTES = 32 << 20
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20

# Predicate for each pushed-down filter type, applied to non-null header values.
_FILTER_PREDICATES: dict[type, Callable[[object, object], bool]] = {
    source.EqualTo: lambda value, expected: value == expected,
    source.In: lambda value, allowed: value in allowed,
    source.GreaterThan: lambda value, bound: value > bound,
    source.GreaterThanOrEqual: lambda value, bound: value >= bound,
    source.LessThan: lambda value, bound: value < bound,
    source.LessThanOrEqual: lambda value, bound: value <= bound,
    source.StringStartsWith: lambda value, prefix: value.startswith(prefix),
    source.StringEndsWith: lambda value, suffix: value.endswith(suffix),
    source.StringContains: lambda value, substring: substring in value,
}


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str | None = None,
    schema: str = RECORD_SCHEMA,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read records matching `where` from an archive or a directory of `.warc`/`.warc.gz` files.

    Header filters are evaluated before the payload is read, and a `schema` without block columns
    skips payload decoding entirely. Missing headers are null. A corrupt archive fails the job
    with an error that names the file.

    Spark 4.1 keeps one reader per loaded source, so filters pushed down for one query would leak
    into the next query on the same DataFrame. To prevent this, only `where` is pushed down, and
    Spark applies any later filters after the scan.
    """
    _register_data_source(spark)
    records = spark.read.format("warc").schema(schema)
    records = records.options(
        pushdown=True,
        partition_bytes=partition_bytes,
        min_partitions=spark.sparkContext.defaultParallelism,
    ).load(Folder(spark, location).qualified)
    if where is not None:
        records = records.where(where)
    return records.select(F.inline(F.array(F.struct("*"))))


def write_warc(
    records: DataFrame,
    location: str,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append archives of about `file_bytes` each to a directory, preserving existing files.

    Files are renamed to their final paths only after all tasks succeed, so failed or duplicate
    task attempts leave no records visible to readers.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    writer = records.write.format("warc").options(
        compress=compress, file_bytes=file_bytes
    )
    writer.mode("append").save(Folder(spark, location).qualified)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


class WarcSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = schema
        self._options = dict(options)
        self._filters: list[source.Filter] = []
        self._header_of = {
            name: _header_name(name).lower()
            for name in schema.names
            if name not in BLOCK_COLUMNS
        }
        self._numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        def can_push_down(condition: source.Filter) -> bool:
            predicate = (
                condition.child if isinstance(condition, source.Not) else condition
            )
            if type(predicate) not in (
                *_FILTER_PREDICATES,
                source.IsNull,
                source.IsNotNull,
            ):
                return False
            has_null = isinstance(predicate, source.In) and None in predicate.value
            return predicate.attribute[0] in self._header_of and not has_null

        if self._options.get("pushdown") != "true":
            return filters
        self._filters = [condition for condition in filters if can_push_down(condition)]
        return [condition for condition in filters if not can_push_down(condition)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack whole archives into partitions, largest first, so small files share a task."""
        filesystem, path = _resolve_filesystem(self._options["path"])
        archives = [filesystem.get_file_info(path)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            archives = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = sum(f.size for f in archives) / int(
            self._options.get("min_partitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partition_bytes", PARTITION_BYTES)), target_bytes
        )
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for archive in sorted(archives, key=lambda f: (-f.size, f.path)):
            if group_bytes and group_bytes + archive.size > max_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for headers, block in self._records(partition.value):
            row = {name: self._value(headers, name) for name in self._header_of}
            rows.append(row if block is None else row | _split_block(headers, block))
            batch_bytes += len(block or b"") + sum(map(len, headers.values()))
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, paths: list[str]) -> Iterator[tuple[Headers, bytes | None]]:
        def matches_filters(headers: Headers) -> bool:
            return all(self._holds(condition, headers) for condition in self._filters)

        filesystem, _ = _resolve_filesystem(self._options["path"])
        include_blocks = any(name in self._schema.names for name in BLOCK_COLUMNS)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                try:
                    yield from scan_records(file, matches_filters, include_blocks)
                except (WarcFormatError, EOFError, zlib.error) as error:
                    raise WarcFormatError(f"{path}: {error}") from error

    def _value(self, headers: Headers, column: str) -> str | int | None:
        raw_value = headers.get(self._header_of[column])
        if raw_value is None or column not in self._numbers:
            return raw_value
        return int(raw_value) if raw_value.removeprefix("-").isdecimal() else None

    def _holds(self, condition: source.Filter, headers: Headers) -> bool | None:
        """Evaluate a filter against the headers. As in SQL, comparing with null returns None."""
        if isinstance(condition, source.Not):
            return self._holds(condition.child, headers) is False
        value = self._value(headers, condition.attribute[0])
        if isinstance(condition, (source.IsNull, source.IsNotNull)):
            return (value is None) == isinstance(condition, source.IsNull)
        return (
            None
            if value is None
            else _FILTER_PREDICATES[type(condition)](value, condition.value)
        )


def _header_name(column: str) -> str:
    return COLUMN_TO_HEADER.get(column) or column.replace("_", "-").title()


def _split_block(headers: Headers, block: bytes) -> dict[str, object]:
    if not headers.get("content-type", "").startswith("application/http"):
        return {"http_headers": None, "payload": block}
    blank_line = re.search(rb"\r?\n\r?\n", block)
    header_end = blank_line.end() if blank_line else len(block)
    return {
        "http_headers": block[:header_end].decode("latin-1"),
        "payload": block[header_end:],
    }


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    DRAFT_SUFFIX = ".open"

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._compress = options.get("compress", "true") == "true"
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        suffix = (".warc.gz" if self._compress else ".warc") + self.DRAFT_SUFFIX
        records = chain.from_iterable(map(self._encode, iterator))
        paths = []
        for first_record in records:
            paths.append(f"{output_dir}/{uuid4().hex}{suffix}")
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._location)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(self.DRAFT_SUFFIX))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._location)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        header_names = {
            n: _header_name(n) for n in batch.schema.names if n not in BLOCK_COLUMNS
        }
        for row in batch.to_pylist():
            block = (row.get("http_headers") or "").encode("latin-1") + (
                row.get("payload") or b""
            )
            headers = {header: row[column] for column, header in header_names.items()}
            yield encode_record(headers, block, self._compress)
