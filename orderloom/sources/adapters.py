"""Adapters that convert other data layouts to the declared source table schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import SchemaMismatchError
from orderloom.operators.shaping import union_by_name
from orderloom.sources.files import Folder
from orderloom.sources.readers import UNLIMITED_FILE_AGE_OPTIONS, Sources
from orderloom.sources.schemas import MONEY_TYPE, SCHEMAS
from orderloom.sources.scratch import Scratch

# The documentation root folder and the subfolders whose pages are audited.
DOCS_ROOT = "docs"
DOC_AREAS = ("entry-points", "explanation", "how-to", "reference", "tutorial")

# Holds each element's array index in link tables built by exploding arrays.
POSITION_COLUMN = "list_position"

_LINE_TIMESTAMP_PATTERN = r"\A\[?(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"
_LINE_HASH_BITS = 24


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast an external DataFrame, such as a JDBC read, to a table's declared schema.

    Column names match case-insensitively, booleans become 0/1 flags, and `$` and `,` are stripped
    from money strings. In Spark's default ANSI mode, an invalid cast fails the job instead of
    returning null.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [name for name in SCHEMAS[table] if name not in source_types]
    if missing:
        raise SchemaMismatchError(f"{table} lacks {', '.join(missing)}")

    def cast_column(name: str, dtype: str) -> Column:
        is_money_string = dtype == MONEY_TYPE and source_types[name] == "string"
        value = F.translate(name, "$,", "") if is_money_string else F.col(name)
        return value.cast(dtype).alias(name)

    return df.select(
        *(cast_column(name, dtype) for name, dtype in SCHEMAS[table].items())
    )


def build_nested_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the nested `provider` and `invoice` sources from normalized relational tables.

    Link tables with a `POSITION_COLUMN`, as written by the initial load, are collected back into
    arrays with order, nulls and duplicates preserved; only empty arrays become null. This is safe
    because each array originally fit in one row. Other link tables have no such size bound, so
    they are aggregated to what the KPIs need: the distinct group codes per provider and the sum
    of extra line items per invoice.
    """

    def aggregate_link_table(
        table: str, key: str, value_col: str, fallback_agg: Column, alias: str
    ) -> DataFrame:
        ordered_values = F.sort_array(
            F.collect_list(F.struct(POSITION_COLUMN, value_col))
        )[value_col]
        agg_expr = (
            ordered_values if POSITION_COLUMN in tables[table].columns else fallback_agg
        )
        return tables[table].groupBy(key).agg(agg_expr.alias(alias))

    group_ids = F.collect_set("provider_group_id")
    total = F.array(F.sum("amount").try_cast(MONEY_TYPE))
    groups_df = aggregate_link_table(
        "provider_group_assignment",
        "provider_id",
        "provider_group_id",
        group_ids,
        "provider_group_ids",
    )
    extra_items_df = aggregate_link_table(
        "zusatzposition", "invoice_insurer_id", "amount", total, "zusatzposition"
    )
    invoices_by_kind = {
        "insurer": tables["invoice_insurer"].join(
            extra_items_df, "invoice_insurer_id", "left"
        ),
        "provider": tables["invoice_provider"],
    }
    insurer_invoices_df, provider_invoices_df = (
        df.withColumnRenamed(f"invoice_{kind}_id", "invoice_id").withColumn(
            "kind", F.lit(kind)
        )
        for kind, df in invoices_by_kind.items()
    )
    providers_df = (
        tables["provider"]
        .drop("provider_group_ids")
        .join(groups_df, "provider_id", "left")
    )
    return {
        "provider": conform_to_schema(providers_df, "provider"),
        "invoice": conform_to_schema(
            insurer_invoices_df.unionByName(
                provider_invoices_df, allowMissingColumns=True
            ),
            "invoice",
        ),
    }


def read_document_tree(
    spark: SparkSession, root: str, areas: Sequence[str] = DOC_AREAS
) -> DataFrame:
    """Read a directory tree as the `doc_file` table. Only Markdown files are opened.

    Spark's file sources skip empty files and names starting with a dot or an underscore, all of
    which are valid link targets. Tasks therefore list the tree directly, breadth-first.
    """
    filesystem, root_path = Folder(spark, root).for_tasks()
    num_partitions = spark.sparkContext.defaultParallelism

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = filesystem.get_file_info(fs.FileSelector(folder))
            if entries:
                file_types = [entry.type.name for entry in entries]
                yield pa.record_batch(
                    {"path": [entry.path for entry in entries], "kind": file_types}
                )

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_stream(path, compression=None) as stream:
                yield pa.record_batch({"path": [path], "content": [stream.read()]})

    scratch, level_dfs = Scratch(spark, "tree"), []
    is_folder = F.col("kind") == "Directory"
    folders_df = spark.range(1).select(F.lit(root_path).alias("path"))
    while True:
        entries_df = folders_df.repartition(num_partitions).mapInArrow(
            list_folders, "path string, kind string"
        )
        level = scratch.save(entries_df, folders=F.count_if(is_folder))
        level_dfs.append(level.rows)
        if not level.measures["folders"]:
            break
        folders_df = level.rows.filter(is_folder)

    files_df = union_by_name(level_dfs).filter(F.col("kind") == "File")
    is_markdown = F.col("path").endswith(".md")
    pages_df = files_df.filter(is_markdown).repartition(num_partitions)
    pages_df = pages_df.mapInArrow(read_pages, "path string, content binary")
    relative_path = F.substr("path", F.lit(len(root_path.rstrip("/")) + 2))
    area = F.regexp_extract(relative_path, rf"\A{DOCS_ROOT}/([^/]+)/", 1)
    return union_by_name([pages_df, files_df.filter(~is_markdown)]).select(
        relative_path.alias("path"),
        F.when(area.isin(*areas), area).alias("area"),
        F.col("content").cast("string").alias("text"),
    )


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read `<root>/<host>/<log_name>.log` text files as the `host_log` table for batch reports.

    Arrival order is unknown without a log collector, so `line_id` is unique but implies no order.
    """
    lines_df = _parse_log_lines(spark.read.text(f"{root}/*/*.log"))
    return lines_df.select(F.monotonically_increasing_id().alias("line_id"), "*")


class LogFileSource(Sources):
    """Streaming `host_log` source for `<location>/<host>/<log_name>[.anything].log` text files.

    Spark reads each file once, so hosts must ship complete files, such as rotated logs. `line_id`
    combines the line's timestamp (high bits) with a hash of its text (low bits). Lines within a
    micro-batch are therefore processed in time order, and redelivered lines can be deduplicated.
    """

    def stream(
        self, name: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        if name != "host_log":
            raise SchemaMismatchError(f"Plain log files hold no table {name}")
        reader = self.spark.readStream.options(
            **{**UNLIMITED_FILE_AGE_OPTIONS, **(options or {})}
        )
        timestamp_str = F.concat(
            F.regexp_extract("text", _LINE_TIMESTAMP_PATTERN, 1), F.lit("Z")
        )
        epoch_seconds = F.coalesce(
            F.unix_seconds(timestamp_str.try_cast("timestamp")), F.lit(0)
        )
        line_hash = F.pmod(F.xxhash64("log_name", "text"), F.lit(1 << _LINE_HASH_BITS))
        line_id = (F.shiftleft(epoch_seconds, _LINE_HASH_BITS) + line_hash).alias(
            "line_id"
        )
        return _parse_log_lines(reader.text(f"{self.location}/*/*.log")).select(
            line_id, "*"
        )


def _parse_log_lines(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("host"),
        F.substring_index("_metadata.file_name", ".", 1).alias("log_name"),
        F.col("value").alias("text"),
    )
