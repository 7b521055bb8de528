"""Tests for atomic writes to versioned tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext

from orderloom.errors import DataQualityError
from orderloom.operators.quality import require_unique_orders
from orderloom.sources import tables
from orderloom.sources.tables import VersionedTable
from tests.builders import collect_sorted_rows

KEY = ["order_id"]
SCATTERED_KEYS = range(0, 800, 100)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "with space"))


@pytest.fixture
def values(spark):
    return lambda rows_sql: spark.sql(
        f"SELECT * FROM VALUES {rows_sql} AS given(order_id, note)"
    )


@pytest.fixture
def notes(values):
    return lambda keys, note: values(", ".join(f"({key}, '{note}')" for key in keys))


@pytest.fixture
def scattered(spark, table, notes) -> tuple[set[str], dict[int, str]]:
    """Write eight base files and upsert one row per file; return the files and expected rows."""
    table.replace(
        spark.range(800, numPartitions=8).selectExpr("int(id) order_id", "'old' note")
    )
    base_files = set(table.read().inputFiles())
    table.upsert(notes(SCATTERED_KEYS, "first"), KEY)
    return base_files, dict.fromkeys(range(800), "old") | dict.fromkeys(
        SCATTERED_KEYS, "first"
    )


def test_read_fails_until_table_is_created(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create("order_id int, note string")
    table.compact(KEY)
    assert collect_sorted_rows(table.read()) == []


def test_reads_have_snapshot_isolation(table, values):
    table.replace(values("(1, 'old')"), {"as_of": "monday"})
    snapshot_df = table.read()
    table.replace(values("(1, 'new')"))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]
    assert (collect_sorted_rows(table.read()), table.properties) == (
        [(1, "new")],
        {"as_of": "monday"},
    )


def test_failed_writes_and_checks_commit_nothing(table, values):
    table.replace(values("(1, 'old')"))
    with pytest.raises(DataQualityError):
        table.replace(values("(2, 'a'), (2, 'b')"), check=require_unique_orders)
    failing_df = table.read().selectExpr(
        "order_id", "string(raise_error('lost')) AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert table.replace(df) == 1000
    assert collect_sorted_rows(table.read()) == [(key,) for key in range(1000)]


def test_upsert_rewrites_only_files_with_matching_keys(table, values):
    table.replace(values("(1, 'untouched')"))
    untouched_files = set(table.read().inputFiles())
    table.append(values("(2, 'old'), (3, 'neighbour'), (NULL, 'old')").coalesce(1))
    table.upsert(values("(2, 'new'), (4, 'new'), (NULL, 'new')"), KEY)
    expected = [
        (None, "new"),
        (1, "untouched"),
        (2, "new"),
        (3, "neighbour"),
        (4, "new"),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert untouched_files <= set(table.read().inputFiles())
    table.compact(KEY)
    assert (len(table.read().inputFiles()), collect_sorted_rows(table.read())) == (
        1,
        expected,
    )


def test_compaction_skips_large_files(spark, table, values):
    table.replace(
        spark.range(9000, numPartitions=1).selectExpr(
            "hash(id) order_id", "'bulk' note"
        )
    )
    (large_file,) = table.read().inputFiles()
    for key in range(3):
        table.append(values(f"({key}, 'single')"))
    rows_before = collect_sorted_rows(table.read())
    table.compact(KEY, below_bytes=10_000)
    assert large_file in table.read().inputFiles()
    assert (len(table.read().inputFiles()), collect_sorted_rows(table.read())) == (
        2,
        rows_before,
    )


def test_repeated_upserts_into_multi_file_table(spark, table, values):
    table.replace(
        spark.range(9, numPartitions=3).selectExpr("int(id) order_id", "'old' note")
    )
    updated_keys = (0, 4, 1, 0)
    for key in updated_keys:
        table.upsert(values(f"({key}, 'new')"), KEY)
    assert collect_sorted_rows(table.read()) == [
        (key, "new" if key in updated_keys else "old") for key in range(9)
    ]


def test_sparse_upserts_defer_file_rewrites_until_threshold(table, notes, scattered):
    base_files, expected = scattered
    for keys, note, expected_base_file_count in (
        ([0, 1, 900], "second", 8),
        ([900, 750], "third", 8),
        (range(0, 800, 10), "many", 0),
    ):
        table.upsert(notes(keys, note), KEY, check=require_unique_orders)
        table.vacuum(keep_versions=1)
        expected |= dict.fromkeys(keys, note)
        reloaded_df = VersionedTable(table.spark, table.location).read()
        assert collect_sorted_rows(reloaded_df) == sorted(expected.items())
        assert (
            len(base_files.intersection(reloaded_df.inputFiles()))
            == expected_base_file_count
        )


def test_pending_rows_are_read_without_shuffle_and_reported_as_changes(
    table, scattered, capsys
):
    table.read().filter("order_id > 700").explain("formatted")
    plan = capsys.readouterr().out
    assert " Exchange" not in plan and "GreaterThan(order_id,700)" in plan
    assert table.version_of(table.read()) == 2
    assert collect_sorted_rows(table.touched_since(1)) == [
        (key, "first") for key in SCATTERED_KEYS
    ]


def test_upsert_rewrites_files_when_pending_rows_exceed_broadcast_limit(
    table, notes, scattered, monkeypatch
):
    base_files, expected = scattered
    monkeypatch.setattr(tables, "MAX_WAITING_ROWS", len(SCATTERED_KEYS))
    table.upsert(notes([1], "one more"), KEY)
    assert base_files.isdisjoint(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == sorted(
        (expected | {1: "one more"}).items()
    )


@pytest.mark.parametrize(
    "step", ["annotate", "compact", "append", "delete", "other key", "expose"]
)
def test_table_operations_preserve_pending_rows(spark, table, notes, scattered, step):
    expected = set(scattered[1].items())
    if step == "annotate":
        table.annotate({"as_of": "monday"})
    elif step == "compact":
        table.compact(KEY)
    elif step == "append":
        table.append(notes([0], "added"))
        expected.add((0, "added"))
    elif step == "delete":
        table.upsert(
            notes([0], "none").limit(0), KEY, deleted=notes([100, 101], "gone")
        )
        expected -= {(100, "first"), (101, "old")}
    elif step == "other key":
        table.upsert(notes([0], "added"), [*KEY, "note"])
        expected.add((0, "added"))
    else:
        table.expose("scattered_notes")
        table.upsert(notes(SCATTERED_KEYS, "first"), KEY)
        assert collect_sorted_rows(spark.table("scattered_notes")) == sorted(expected)
    assert collect_sorted_rows(table.read()) == sorted(expected)


def test_deleting_matched_row_does_not_restore_previous_version(
    table, notes, scattered
):
    deleted_df = notes([100], "gone")
    matched_df = tables.filter_by_keys(table.read_with_paths(), deleted_df, KEY)
    table.upsert(deleted_df.limit(0), KEY, deleted=deleted_df, found=matched_df)
    assert collect_sorted_rows(table.read()) == sorted(
        set(scattered[1].items()) - {(100, "first")}
    )


def test_upsert_into_empty_table_with_precomputed_matches(table, notes):
    table.create("order_id int, note string")
    table.upsert(notes([1], "new"), KEY, found=table.read_with_paths())
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_second_concurrent_commit_fails(spark, table, values):
    concurrent_writer = VersionedTable(spark, table.location)
    with pytest.raises(FileExistsError):
        table.replace(
            values("(1, 'slow')"),
            check=lambda _: concurrent_writer.replace(values("(1, 'fast')")),
        )
    assert collect_sorted_rows(table.read()) == [(1, "fast")]


def test_vacuum_removes_only_files_from_current_run(spark, table, values):
    table.replace(values("(1, 'earlier run')"))
    reopened_table = VersionedTable(spark, table.location)
    for note in ("replaced", "current"):
        reopened_table.replace(values(f"(1, '{note}')"))
    reopened_table.vacuum(keep_versions=1)
    (unused_folder,) = reopened_table.unused_folders(keep_versions=1)
    assert collect_sorted_rows(spark.read.parquet(unused_folder)) == [
        (1, "earlier run")
    ]
    assert len(list(Path(table.location, "data").iterdir())) == 2
    assert collect_sorted_rows(table.read()) == [(1, "current")]
