"""Source readers: file formats, schema validation, adapters, and the shared scratch directory."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom import Sources
from orderloom.errors import SchemaMismatchError
from orderloom.operators import links
from orderloom.sources.adapters import (
    conform_to_schema,
    read_document_tree,
    read_log_files,
)
from orderloom.sources.scratch import Scratch, get_checkpoint_dir
from orderloom.streaming import hosts
from tests.builders import make_dataframe, make_order, collect_sorted_rows

# By default, Spark's text writers drop leading and trailing whitespace, null fields and microseconds.
LOSSLESS_TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_rows_round_trip_through_each_file_format(spark, odd, tmp_path, file_format):
    converted_sources = Sources(spark, tmp_path, file_format)
    for name in ("provider", "order_doc"):
        original_df = output_df = Sources(spark, odd)[name]
        if file_format == "csv" and name == "provider":
            output_df = original_df.withColumn(
                "provider_group_ids", F.to_json("provider_group_ids")
            )
        output_df.write.save(
            converted_sources.path(name), file_format, **LOSSLESS_TEXT_OPTIONS
        )
        converted_sources.verify(name)
        assert collect_sorted_rows(converted_sources[name]) == collect_sorted_rows(
            original_df
        )


def test_catalog_tables_support_batch_and_streaming_reads(spark, odd, store):
    spark.sql("CREATE DATABASE landing")
    logs_df = Sources(spark, odd)["host_log"]
    logs_df.withColumn("undeclared", F.lit(1)).write.saveAsTable("landing.host_log")
    sources = Sources(spark, "landing", "catalog")
    sources.verify("host_log")
    assert collect_sorted_rows(sources["host_log"]) == collect_sorted_rows(logs_df)
    hosts.start_scrubbing(sources, store).awaitTermination()
    assert collect_sorted_rows(
        hosts.read_scrubbed_logs(store), "line_id"
    ) == collect_sorted_rows(logs_df, "line_id")


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    sources = Sources(spark, tmp_path)
    spark.sql("SELECT 'one' AS order_line_id").write.parquet(sources.path("order_line"))
    with pytest.raises(
        SchemaMismatchError, match="is string, not bigint; order_id is missing"
    ):
        sources.verify("order_line")


def test_conforms_external_rows_to_declared_schema(spark):
    expected_df = make_dataframe(
        spark, "order_doc", [make_order(1, deleted=1, net_amount=Decimal("-1234.50"))]
    )
    external_df = expected_df.withColumns(
        {"DELETED": F.lit(True), "net_amount": F.lit("-$1,234.4950")}
    )
    conformed_df = conform_to_schema(external_df, "order_doc")
    assert (conformed_df.dtypes, conformed_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
    with pytest.raises(SchemaMismatchError, match="lacks altid"):
        conform_to_schema(external_df.drop("altid"), "order_doc")


def test_reads_document_tree_as_dataframe(spark, tmp_path):
    files = {
        "docs/how-to/a b.md": "# Größe\n",
        "docs/how-to/empty.md": "",
        "docs/drafts/c.md": "text",
        "tools/run.sh": "true",
    }
    assert collect_sorted_rows(
        read_document_tree(spark, write_files(tmp_path / "my tree", files))
    ) == [
        ("docs/drafts/c.md", None, "text"),
        ("docs/how-to/a b.md", "how-to", "# Größe\n"),
        ("docs/how-to/empty.md", "how-to", ""),
        ("tools/run.sh", None, None),
    ]


def test_link_validation_includes_dot_and_underscore_prefixed_paths(spark, tmp_path):
    files = {
        "docs/how-to/a.md": "[index](_index.md) [ci](../../.github/ci.yml)",
        "docs/how-to/_index.md": "[gone](gone.md)",
        ".github/ci.yml": "on: push",
    }
    documents_df = read_document_tree(spark, write_files(tmp_path, files))
    validated_df = links.validate_links(
        links.extract_links(links.filter_markdown_pages(documents_df)), documents_df
    )
    assert collect_sorted_rows(validated_df, "target", "status") == [
        ("../../.github/ci.yml", "valid"),
        ("_index.md", "valid"),
        ("gone.md", "broken"),
    ]


def test_reads_plain_log_files_as_dataframe(spark, tmp_path):
    root = write_files(
        tmp_path, {"db1/metrics.log": "same\nsame\n", "db2/server.log": "other\n"}
    )
    logs_df = read_log_files(spark, root)
    assert len(set(collect_sorted_rows(logs_df, "line_id"))) == 3
    assert collect_sorted_rows(logs_df, "host", "log_name", "text") == [
        ("db1", "metrics", "same"),
        ("db1", "metrics", "same"),
        ("db2", "server", "other"),
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Scratch(spark, "probe") as scratch:
        saved_table = scratch.save(spark.range(5), highest=F.max("id"))
        assert (saved_table.row_count, saved_table.measures["highest"]) == (5, 4)
        assert list(checkpoint_dir.glob("*/probe-*/*/*.parquet"))
    assert not list(checkpoint_dir.glob("*/probe-*/*"))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
