"""Builders for small source tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.schemas import MONEY_TYPE, SCHEMAS, TIMESTAMP_TYPE, to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
    "array<int>": pa.list_(pa.int32()),
    f"array<{MONEY_TYPE}>": pa.list_(pa.decimal128(18, 2)),
}

at = datetime.fromisoformat
day = date.fromisoformat


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    assert all(row.keys() <= SCHEMAS[name].keys() for row in rows)
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def deliver(location: str | Path, name: str, rows: Sequence[dict]) -> Path:
    """Append a Parquet file to a table and return the file's path."""
    table_dir = Path(location) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write and then rename, so that a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    return temp_path.rename(part_path)


def write_tables(location: Path, **tables: Sequence[dict]) -> str:
    """Write a full set of source tables; omitted tables are empty."""
    for name in SCHEMAS:
        deliver(location, name, tables.get(name, []))
    return str(location)


def make_order(order_id: int, **overrides: object) -> dict:
    """Build a valid, unexported paper order for provider 1."""
    flags = dict.fromkeys(("import_type", "exported", "in_progress", "deleted"), 0)
    return {
        "order_id": order_id,
        "provider_id": 1,
        "order_id_deleted": 0,
        **flags,
        **overrides,
    }


def make_order_change(
    change_id: int, order_id: int | None, version: str | None, **overrides: object
) -> dict:
    """Build an exported change record based on the `make_order` defaults."""
    flags = dict.fromkeys(("exported", "in_progress", "deleted"), "0")
    header = {
        "change_id": change_id,
        "export_date": day("2025-04-15"),
        "geaendert_am": version,
    }
    return {**make_order(order_id), **flags, **header, **overrides}


def make_service_tables(last_service_by_order: dict[int, str]) -> dict[str, list[dict]]:
    """Build one order line with one service event for each order."""
    return {
        "order_line": [
            {"order_line_id": order_id, "order_id": order_id}
            for order_id in last_service_by_order
        ],
        "appointment": [
            {"event_id": order_id, "order_line_id": order_id, "datum": at(service_date)}
            for order_id, service_date in last_service_by_order.items()
        ],
    }


def make_log_lines(log_name: str, *texts: str | None, host: str = "db1") -> list[dict]:
    return [
        {"line_id": line_id, "host": host, "log_name": log_name, "text": text}
        for line_id, text in enumerate(texts, 1)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
