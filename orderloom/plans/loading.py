"""Initial load: validate source files and write them as flat warehouse tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.errors import DataQualityError
from orderloom.functions.dates import extract_date
from orderloom.operators.quality import validate_primary_keys, count_table_rows
from orderloom.operators.shaping import union_by_name
from orderloom.plans.store import COPIED_FROM, Store, run_concurrently
from orderloom.sources.adapters import POSITION_COLUMN, build_nested_tables
from orderloom.sources.readers import Sources
from orderloom.sources.schemas import PRIMARY_KEYS
from orderloom.sources.scratch import TableLayout

COPIED_TABLES = (
    "order_doc",
    "order_intake",
    "order_line",
    "appointment",
    "provider",
    "counterparty",
    "importfehler",
)
DERIVED_TABLES = (
    "invoice_insurer",
    "invoice_provider",
    "provider_group_assignment",
    "zusatzposition",
)
INSURER_COLUMNS = (
    "rnr",
    "datum",
    "status",
    "net_amount",
    "istdeleted",
    "correction_id",
)

APPOINTMENTS_BY_YEAR = "appointment_by_year"
PARTITION_YEARS = (2020, 2026)
DEFAULT_PARTITION = "other"


def flatten_sources(sources: Sources) -> dict[str, DataFrame]:
    """Build the eleven warehouse tables, splitting invoices by kind and exploding arrays."""
    invoices = sources["invoice"]
    insurer_invoices = invoices.filter(F.col("kind") == "insurer")
    invoice_insurer_id = F.col("invoice_id").alias("invoice_insurer_id")
    return {
        **{name: sources[name] for name in COPIED_TABLES},
        "invoice_insurer": insurer_invoices.select(
            invoice_insurer_id, *INSURER_COLUMNS
        ),
        "invoice_provider": invoices.filter(F.col("kind") == "provider").select(
            F.col("invoice_id").alias("invoice_provider_id"),
            "provider_id",
            "gross_amount",
        ),
        "provider_group_assignment": sources["provider"].select(
            "provider_id",
            F.posexplode("provider_group_ids").alias(
                POSITION_COLUMN, "provider_group_id"
            ),
        ),
        "zusatzposition": insurer_invoices.select(
            invoice_insurer_id,
            F.posexplode("zusatzposition").alias(POSITION_COLUMN, "amount"),
        ),
    }


def load_sources(sources: Sources, store: Store) -> DataFrame:
    """Validate and write all warehouse tables, and return source and loaded row counts.

    Nothing is written unless every source passes schema and primary key validation.
    Each table is fully overwritten, so rerunning the load never appends.
    """
    spark = sources.spark
    run_concurrently(
        spark, *(partial(sources.verify, name) for name in (*COPIED_TABLES, "invoice"))
    )
    validate_primary_keys(
        {
            f"{name}.{key}": sources[name].select(key)
            for name, key in PRIMARY_KEYS.items()
        }
    )
    tables = flatten_sources(sources)
    properties = {COPIED_FROM: sources.location}
    run_concurrently(
        spark,
        *(partial(store[name].replace, df, properties) for name, df in tables.items()),
    )
    return reconcile_tables(tables, {name: store[name].read() for name in tables})


def read_loaded_sources(store: Store) -> Sources:
    """Read the tables written by `load_sources` as sources for downstream jobs.

    Events are read from the table partitioned by year and clustered by order line if it was built
    from the current load. Filters on service date or order line can then skip most files.
    """
    flat_tables = {
        name: store[name].read() for name in (*COPIED_TABLES, *DERIVED_TABLES)
    }
    events = flat_tables["appointment"]
    partitioned_table = store[APPOINTMENTS_BY_YEAR]
    if partitioned_table.properties.get("loaded_version") == store[
        "appointment"
    ].version_of(events):
        flat_tables["appointment"] = partitioned_table.read().select(*events.columns)
    return Sources(
        store.spark,
        store.location,
        tables={**flat_tables, **build_nested_tables(flat_tables)},
    )


def reconcile_tables(
    source_tables: dict[str, DataFrame], loaded_tables: dict[str, DataFrame]
) -> DataFrame:
    """Compare source and loaded row counts for each table."""
    sides = {"source_rows": source_tables, "loaded_rows": loaded_tables}
    counts = union_by_name(
        count_table_rows(tables, "table_name", side) for side, tables in sides.items()
    )
    counts_match = F.col("source_rows") == F.col("loaded_rows")
    return (
        counts.groupBy("table_name")
        .agg(*(F.max(side).alias(side) for side in sides))
        .withColumn("status", F.when(counts_match, "OK").otherwise("FEHLER"))
    )


def partition_appointments(appointments: DataFrame, store: Store) -> int:
    """Write service events partitioned by year and clustered by order line."""
    year = F.when(F.year("datum").between(*PARTITION_YEARS), F.year("datum"))
    # Use the input partition ID as a tiebreaker to spread skewed order lines across files.
    partitioned_df = (
        appointments.withColumns({"_year": year, "_split": F.spark_partition_id()})
        .repartitionByRange("_year", "order_line_id", "_split")
        .withColumn(
            "partition_name",
            F.coalesce(F.col("_year").cast("string"), F.lit(DEFAULT_PARTITION)),
        )
        .drop("_year", "_split")
    )

    def validate_row_count(written_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            store.spark, appointments.count, written_df.count
        )
        if expected != actual:
            raise DataQualityError(f"{actual} of {expected} appointments were written")

    layout = TableLayout(partition_by=("partition_name",), sort_by=("order_line_id",))
    properties = {"loaded_version": store["appointment"].version_of(appointments)}
    return store[APPOINTMENTS_BY_YEAR].replace(
        partitioned_df, properties, validate_row_count, layout
    )


def read_appointments_for_year(store: Store, year: int) -> DataFrame:
    """Read one year's service events, scanning only the partition that contains that year."""
    return read_appointments_between(store, date(year, 1, 1), date(year, 12, 31))


def read_appointments_between(
    store: Store, start_date: date, end_date: date
) -> DataFrame:
    """Read service events in an inclusive date range, using partition pruning."""
    (min_year, max_year), years = PARTITION_YEARS, range(
        start_date.year, end_date.year + 1
    )
    partitions = sorted(
        {
            str(year) if min_year <= year <= max_year else DEFAULT_PARTITION
            for year in years
        }
    )
    events = (
        store[APPOINTMENTS_BY_YEAR]
        .read()
        .filter(F.col("partition_name").isin(partitions))
    )
    return events.filter(extract_date("datum").between(start_date, end_date))


def ensure_appointments_partitioned(sources: Sources, store: Store) -> None:
    """Build the partitioned event table if it is missing or stale."""
    base_table = store["appointment"]
    partitioned_table = store[APPOINTMENTS_BY_YEAR]
    is_stored = sources.location in (
        store.location,
        base_table.properties.get(COPIED_FROM),
    )
    events = base_table.read() if is_stored else sources["appointment"]
    is_current = partitioned_table.properties.get(
        "loaded_version"
    ) == base_table.version_of(events)
    if not (partitioned_table.exists() and is_current):
        partition_appointments(events, store)


def summarize_partitions(store: Store) -> DataFrame:
    """Return the row count, distinct order line count and date range per appointment partition."""
    return (
        store[APPOINTMENTS_BY_YEAR]
        .read()
        .groupBy("partition_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_line_id").alias("line_count"),
            F.min("datum").alias("first_datum"),
            F.max("datum").alias("last_datum"),
        )
    )
