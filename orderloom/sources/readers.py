"""Batch and streaming readers that load source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.errors import SchemaMismatchError
from orderloom.sources.schemas import SCHEMAS, to_ddl

CATALOG_FORMAT = "catalog"

# Text formats are untyped, so fail the read on any value that does not match its declared type.
_TEXT_OPTIONS = {
    "csv": {"mode": "FAILFAST", "header": "true", "escape": '"', "multiLine": "true"},
    "json": {"mode": "FAILFAST"},
}
FORMATS = ("parquet", "orc", *_TEXT_OPTIONS, CATALOG_FORMAT)

# By default, a stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Sources:
    """Reader for tables at `<location>/<name>.<format>`, each a single file or a folder of files.

    With the 'catalog' format, `location` is a database in the session's catalog instead.
    Use `replacing` to override individual tables with any DataFrame, such as a JDBC read passed
    through `adapters.conform_to_schema` or the merged orders from a sync.

    `options` are passed to Spark's reader. CSV values may contain line breaks, so each file is
    read by a single task; if yours do not, `{"multiLine": "false"}` lets Spark split large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source_format: str = "parquet",
        tables: Mapping[str, DataFrame] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        if source_format not in FORMATS:
            raise ValueError(f"Unsupported source format: {source_format}")
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.format = source_format
        self.given = dict(tables or {})
        self._options = {**_TEXT_OPTIONS.get(source_format, {}), **(options or {})}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if name not in self._opened:
            self._opened[name] = self._load(self.spark.read, name, self.path(name))
        return self._opened[name]

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        overrides = {**self.given, **tables}
        return type(self)(
            self.spark, self.location, self.format, overrides, self._options
        )

    def path(self, name: str) -> str:
        """Return the table's file path or qualified catalog name."""
        if self.format == CATALOG_FORMAT:
            return f"{self.location}.{name}"
        return f"{self.location}/{name}.{self.format}"

    def stream(
        self, name: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Read a table as a stream. Use `options` such as `maxBytesPerTrigger` to rate-limit it."""
        reader = self.spark.readStream.options(
            **{**UNLIMITED_FILE_AGE_OPTIONS, **(options or {})}
        )
        # File streams require a folder or a glob. The braces make it a glob so single files work.
        pattern = f"{self.location}/{{{name}.{self.format}}}"
        return self._load(
            reader, name, self.path(name) if self.format == CATALOG_FORMAT else pattern
        )

    def verify(self, name: str) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing or has the wrong type."""
        check_types = name in self.given or self.format not in _TEXT_OPTIONS
        actual_types = dict(self._as_found(name).dtypes)
        errors = []
        for column, declared_type in SCHEMAS[name].items():
            if column not in actual_types:
                errors.append(f"{column} is missing")
            elif check_types and actual_types[column] != declared_type:
                errors.append(
                    f"{column} is {actual_types[column]}, not {declared_type}"
                )
        if errors:
            raise SchemaMismatchError(f"{self.path(name)}: {'; '.join(errors)}")

    def _as_found(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.format == CATALOG_FORMAT:
            return self.spark.table(self.path(name))
        return self.spark.read.load(self.path(name), self.format, **self._options)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, name: str, path: str
    ) -> DataFrame:
        schema = SCHEMAS[name]
        if self.format == CATALOG_FORMAT:
            return reader.table(path).select(*schema)
        reader = reader.format(self.format).options(**self._options)
        if self.format != "csv":
            return reader.schema(to_ddl(schema)).load(path)
        # CSV has no array type, so arrays are encoded as JSON strings such as [1,2].
        array_cols = {
            column: F.from_json(column, dtype, {"mode": "FAILFAST"})
            for column, dtype in schema.items()
            if dtype.startswith("array")
        }
        csv_schema = to_ddl({**schema, **dict.fromkeys(array_cols, "string")})
        return (
            reader.schema(csv_schema)
            .option("enforceSchema", False)
            .load(path)
            .withColumns(array_cols)
        )
