"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions: overwriting a folder exposes partial data to readers and loses
the table if the job fails. Data is therefore always written to a new folder, and becomes visible
only once a numbered JSON manifest references it:

    <table>/data/<id>/part-*.parquet
    <table>/versions/0000000007.json

Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.catalog import create_or_replace_view, view_references_folder
from orderloom.sources.files import Folder
from orderloom.sources.scratch import TableLayout, write_with_metrics

# Pre-commit check: receives the table as it would be after the change and raises to abort it.
TableValidator = Callable[[DataFrame], object]

SMALL_FILE_BYTES = 16 * 1024 * 1024

# Upserts are kept as delta files (merge-on-read) if merging them would exceed both the file count
# threshold and this ratio of rewritten rows to delta rows. Readers broadcast the delta keys, so
# the number of delta rows is capped.
SMALL_FILE_COUNT_THRESHOLD = 2
MAX_REWRITE_RATIO = 20
MAX_WAITING_ROWS = 2_000_000


def null_safe_filter_join(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` with a null-safe semi or anti join against `keys_df`."""
    aliased_df = keys_df.select(*(F.col(name).alias(f"_other_{name}") for name in key))
    return rows.join(
        aliased_df,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key],
        how,
    )


def filter_by_key_range(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the min/max range of the leading key column in `keys_df`.

    For tables written with `cluster_by_key` on that key, Parquet can skip files outside the range.
    """
    leading_col = F.col(key[0])
    min_max = (F.min(leading_col).cast("string"), F.max(leading_col).cast("string"))
    *bounds, has_null = keys_df.agg(
        *min_max, F.count_if(leading_col.isNull()) > 0
    ).first()
    in_range = leading_col.between(
        *(F.lit(bound).cast(keys_df.schema[key[0]].dataType) for bound in bounds)
    )
    return rows.filter(in_range | leading_col.isNull() if has_null else in_range)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df`, which is evaluated twice and should be cheap."""
    return null_safe_filter_join(filter_by_key_range(rows, keys_df, key), keys_df, key)


def cluster_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort `rows` by `key`, so changes to nearby keys affect few files."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def _collect_file_paths(rows: DataFrame) -> set[str]:
    """Collect the distinct `_path` values as relative `<folder>/<file>` paths."""
    paths_df = rows.select(F.substring_index("_path", "/", -2)).distinct()
    return {path for (path,) in paths_df.collect()}


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one committed version. `paths` lists base folders or files under `data`.

    `waiting` lists unmerged delta paths, whose rows override base rows with the same `key`.
    """

    number: int
    schema: dict[str, Any]
    paths: list[str]
    properties: dict[str, Any]
    waiting: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)

    @property
    def all_paths(self) -> list[str]:
        return self.paths + self.waiting

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class VersionedTable:
    """A Parquet table with atomic commits, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._data = Folder(spark, f"{self.location}/data")
        self._versions = Folder(spark, f"{self.location}/versions")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current() is not None

    def has_files(self) -> bool:
        """Return whether the current version has data files. A newly created table has none."""
        return bool(self._folders_in_use(keep_versions=1))

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed together with the data, such as the reporting date."""
        current = self._current()
        return current.properties if current else {}

    def version_of(self, rows: DataFrame) -> int | None:
        """Return the current version number if `rows` is an unmodified read of it, else None."""
        current = self._current()
        is_current = current and rows.sameSemantics(self._rows(current))
        return current.number if is_current else None

    def touched_since(self, number: int) -> DataFrame | None:
        """Return the rows of all files added or removed since version `number`.

        The result covers every key inserted, updated or deleted since then. Return None if that
        version is no longer in storage.
        """
        manifest_name = f"{number:010d}.json"
        if not self._versions.names(manifest_name):
            return None
        earlier = self._load(manifest_name)
        current = self._published()
        if not {path.split("/")[0] for path in earlier.all_paths} <= set(
            self._data.names("*")
        ):
            return None
        old_files, new_files = (
            self._listed(current.columns, v.all_paths) for v in (earlier, current)
        )
        return self._scan(current.columns, sorted(old_files ^ new_files))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.snapshot()[0]

    def read_with_paths(self) -> DataFrame:
        """Read the current snapshot with each row's source file in a `_path` column."""
        return self._rows(self._published(), with_paths=True)

    def snapshot(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the current rows and properties, both from the same version."""
        current = self._published()
        return self._rows(current), current.properties

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit(None, struct_type, [], None)

    def replace(
        self,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        check: TableValidator | None = None,
        layout: TableLayout = TableLayout(),
    ) -> int:
        """Overwrite the table with `rows` and return the number of rows written."""
        current = self._current()
        folder, count = self._write(rows, layout)
        self._commit(current, rows.schema, [folder], properties, check)
        return count

    def append(
        self, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> int:
        """Append `rows` to the table and return the number of rows written."""
        current = self._current()
        if current is None:
            return self.replace(rows, properties)
        schema = current.columns
        folder, count = self._write(rows.to(schema))
        paths = self._settled(current) + ([folder] if count else [])
        self._commit(current, schema, paths, properties)
        return count

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, Any] | None = None,
        check: TableValidator | None = None,
        deleted: DataFrame | None = None,
        found: DataFrame | None = None,
    ) -> int:
        """Upsert `rows` by `key` and return the number of rows written.

        Existing rows whose key is in `deleted` are removed in the same commit. Callers that have
        already selected all replaced and deleted rows from `read_with_paths` can pass them as
        `found` to skip the file lookup.

        All files are written with `cluster_by_key`, and only those containing a replaced row are
        rewritten. For other files in the incoming key range, only the key columns are read.
        Small updates spread over many files are kept as delta files and merged on read until
        enough accumulate, so they are visible immediately without a rewrite. Deletes and writes
        to tables with a catalog view are always merged on write.
        """
        current = self._current()
        rows = cluster_by_key(rows, key)
        if current is None:
            return self.replace(rows, properties, check)
        schema = current.columns
        folder, count = self._write(rows.to(schema))
        paths = current.paths
        delta_paths = current.waiting
        if current.key != list(key):
            paths, delta_paths = self._settled(current), []

        def read_changes(upsert_paths: list[str]) -> DataFrame:
            upserts_df = self._scan(schema, upsert_paths)
            if deleted is None:
                return upserts_df
            return upserts_df.unionByName(
                deleted.select(*key), allowMissingColumns=True
            )

        if count or deleted is not None:
            delta_paths = self._without(read_changes([folder]), key, delta_paths) + (
                [folder] if count else []
            )
            changes_df = read_changes(delta_paths)
            # Base rows overridden by deltas are invisible to readers, so `found` would miss them.
            needs_lookup = found is None or current.waiting
            affected_files = (
                self._touched(changes_df, key, paths)
                if needs_lookup
                else _collect_file_paths(found)
            )
            can_defer_merge = deleted is None and not current.properties.get("views")
            if not (
                can_defer_merge
                and self._is_worth_waiting(schema, delta_paths, affected_files)
            ):
                paths = (
                    self._without(changes_df, key, paths, affected_files) + delta_paths
                )
                delta_paths = []
        self._commit(current, schema, paths, properties, check, delta_paths, key)
        return count

    def annotate(self, properties: Mapping[str, Any]) -> None:
        """Add or update table properties in a metadata-only commit."""
        current = self._published()
        self._commit(
            current, current.columns, current.paths, properties, waiting=current.waiting
        )

    def expose(self, view: str) -> None:
        """Register the table as a catalog view, refreshed by writers that share the catalog."""
        current = self._published()
        paths = self._settled(current)
        views = {view, *current.properties.get("views", [])}
        self._commit(current, current.columns, paths, {"views": sorted(views)})
        create_or_replace_view(
            self.spark, view, self._data.qualified, paths, current.columns
        )

    def compact(
        self, cluster_by: Sequence[str], below_bytes: int = SMALL_FILE_BYTES
    ) -> None:
        """Compact the small files left by appends and upserts, without reading large files.

        Output is range-partitioned by `cluster_by`, so changes to nearby values affect few files.
        """
        current = self._published()

        def compact_paths(paths: list[str]) -> list[str]:
            files_df = self.spark.read.load(self._locations(paths), "binaryFile")
            small_files = _collect_file_paths(
                files_df.filter(F.col("length") < below_bytes).selectExpr("path _path")
            )
            if len(small_files) < 2:
                return paths
            clustered_df = cluster_by_key(
                self._scan(current.columns, sorted(small_files)), cluster_by
            )
            return self._swap(paths, small_files, clustered_df)

        paths = compact_paths(current.paths)
        delta_paths = compact_paths(current.waiting)
        if paths + delta_paths != current.all_paths:
            self._commit(current, current.columns, paths, None, waiting=delta_paths)

    def vacuum(self, keep_versions: int = 2) -> None:
        """Delete files written by this instance that the retained versions no longer use."""
        retained_manifests = set(
            self._versions.names("*.json", last=max(keep_versions, 1))
        )
        for name in self._versions.reserved - retained_manifests:
            self._versions.release(name)
        for name in self._data.reserved - self._folders_in_use(keep_versions):
            self._data.release(name)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List unreferenced data folders from earlier runs, for an external retention job."""
        unused = set(self._data.names("*")) - self._folders_in_use(keep_versions)
        return [f"{self._data.location}/{name}" for name in sorted(unused)]

    def _rows(self, version: TableVersion, with_paths: bool = False) -> DataFrame:
        scan = self._scan_with_paths if with_paths else self._scan
        base_df = scan(version.columns, version.paths)
        if not version.waiting:
            return base_df
        delta_df = scan(version.columns, version.waiting)
        return null_safe_filter_join(
            base_df, F.broadcast(delta_df), version.key, "left_anti"
        ).union(delta_df)

    def _is_worth_waiting(
        self, schema: StructType, waiting: list[str], affected_files: set[str]
    ) -> bool:
        if len(affected_files) <= SMALL_FILE_COUNT_THRESHOLD:
            return False
        delta_count, rewrite_count = (
            self._scan(schema, sorted(paths)).count()
            for paths in (waiting, affected_files)
        )
        return (
            delta_count <= MAX_WAITING_ROWS
            and rewrite_count > MAX_REWRITE_RATIO * delta_count
        )

    def _settled(self, version: TableVersion) -> list[str]:
        """Merge a version's deltas into its base data and return the resulting paths."""
        if not version.waiting:
            return version.paths
        delta_df = self._scan(version.columns, version.waiting)
        return self._without(delta_df, version.key, version.paths) + version.waiting

    def _touched(
        self, changes_df: DataFrame, key: Sequence[str], paths: list[str]
    ) -> set[str]:
        """Find the files in `paths` that contain a key from `changes_df`."""
        if not paths:
            return set()
        existing_df = self._scan_with_paths(changes_df.schema, paths).select(
            *key, "_path"
        )
        return _collect_file_paths(filter_by_keys(existing_df, changes_df, key))

    def _without(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        paths: list[str],
        affected_files: set[str] | None = None,
    ) -> list[str]:
        """Rewrite affected files without the keys in `changes_df` and return the updated paths."""
        if affected_files is None:
            affected_files = self._touched(changes_df, key, paths)
        if not affected_files:
            return paths
        unchanged_df = null_safe_filter_join(
            self._scan(changes_df.schema, sorted(affected_files)),
            changes_df,
            key,
            "left_anti",
        )
        return self._swap(paths, affected_files, cluster_by_key(unchanged_df, key))

    def _swap(self, paths: list[str], files: set[str], rows: DataFrame) -> list[str]:
        """Write `rows` to a new folder and return `paths` with that folder replacing `files`."""
        folder, count = self._write(rows)
        # Only folders containing a replaced file need expanding into individual file paths.
        expanded_folders = {name.split("/")[0] for name in files}.intersection(paths)
        retained_paths = (
            {*paths, *self._listed(rows.schema, sorted(expanded_folders))}
            - expanded_folders
            - files
        )
        return sorted(retained_paths) + ([folder] if count else [])

    def _listed(self, schema: StructType, paths: Sequence[str]) -> set[str]:
        return {
            "/".join(uri.split("/")[-2:])
            for uri in self._scan(schema, paths).inputFiles()
        }

    def _write(
        self, rows: DataFrame, layout: TableLayout = TableLayout()
    ) -> tuple[str, int]:
        name = self._data.reserve()
        metrics = write_with_metrics(rows, f"{self._data.location}/{name}", layout)
        return name, metrics["row_count"]

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(*self._locations(paths))

    def _scan_with_paths(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        path_col = F.col("_metadata.file_path") if paths else F.lit(None).cast("string")
        return self._scan(schema, paths).withColumn("_path", path_col)

    def _locations(self, paths: Sequence[str]) -> list[str]:
        return [f"{self._data.location}/{path}" for path in paths]

    def _commit(
        self,
        previous: TableVersion | None,
        schema: StructType,
        paths: list[str],
        properties: Mapping[str, Any] | None,
        check: TableValidator | None = None,
        waiting: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        version = TableVersion(
            number=previous.number + 1 if previous else 1,
            schema=schema.toNullable().jsonValue(),
            paths=paths,
            properties={
                **(previous.properties if previous else {}),
                **(properties or {}),
            },
            waiting=list(waiting),
            key=list(key or (previous.key if previous else ())),
        )
        if check:
            check(self._rows(version))
        self._versions.create_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        for view in version.properties.get("views", []):
            if view_references_folder(self.spark, view, self._data.qualified):
                create_or_replace_view(
                    self.spark, view, self._data.qualified, paths, schema
                )

    def _newest(self, count: int) -> list[TableVersion]:
        return [self._load(name) for name in self._versions.names("*.json", last=count)]

    def _load(self, name: str) -> TableVersion:
        return TableVersion(**json.loads(self._versions.read_text(name)))

    def _current(self) -> TableVersion | None:
        return next(iter(self._newest(1)), None)

    def _published(self) -> TableVersion:
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        return current

    def _folders_in_use(self, keep_versions: int) -> set[str]:
        versions = self._newest(max(keep_versions, 1))
        return {
            path.split("/")[0] for version in versions for path in version.all_paths
        }
