"""Deploy the star schema to a storage location and reopen it from any session."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.calendar import register_calendar_functions
from orderloom.operators.changes import merge_changes, initial_order_snapshot
from orderloom.operators.dashboard import dashboard_status
from orderloom.operators.history import history_trends
from orderloom.operators.quality import require_unique_orders, count_table_rows
from orderloom.plans.bi_views import dashboard_live, build_live_view_queries
from orderloom.plans.expiry import refresh_expiry
from orderloom.plans.history import create_history
from orderloom.plans.loading import read_loaded_sources
from orderloom.plans.store import (
    APPLIED_BATCH,
    COPIED_FROM,
    FACT_EXPIRY,
    KPI_HISTORY,
    SYNCED_ORDERS,
    Store,
)
from orderloom.plans.warehouse import (
    REPORTING_OBJECTS,
    PUBLISHED_OBJECTS,
    Warehouse,
    get_sql_names,
)
from orderloom.rules import Rules
from orderloom.sources.catalog import quote_identifier
from orderloom.sources.readers import Sources
from orderloom.sources.tables import cluster_by_key


def get_current_sources(sources: Sources, store: Store) -> Sources:
    """Return the sources, using the store's orders, lines and events where changes were synced."""
    synced_tables = (
        {"order_doc": store[SYNCED_ORDERS].read()}
        if store[SYNCED_ORDERS].exists()
        else {}
    )
    for name in ("order_line", "appointment"):
        properties = store[name].properties
        if (
            APPLIED_BATCH in properties
            and properties.get(COPIED_FROM) == sources.location
        ):
            synced_tables[name] = store[name].read()
    return sources.replacing(**synced_tables) if synced_tables else sources


def deploy(
    sources: Sources, store: Store, rules: Rules, database: str | None = None
) -> Warehouse:
    """Store the expiry fact, ensure the history table exists, and publish every layer to SQL.

    The layers are registered as temp views. If `database` is given, they are also published to
    the catalog for other applications. Redeploying replaces the objects and preserves the
    history. Orders are then rebuilt from the new `sources`, with previously synced changes
    reapplied where they are newer. The deployment stops at the first error.
    """
    run = store.start_run("deploy", rules.as_of)
    synced_table = store[SYNCED_ORDERS]
    if synced_table.exists():
        with run.stage("rebuild_orders") as counts:
            applied_changes = synced_table.read().filter(F.isnotnull("change_id"))
            merged = merge_changes(
                initial_order_snapshot(sources["order_doc"]), applied_changes
            )
            orders = cluster_by_key(merged, ["order_id"])
            counts["rows"] = synced_table.replace(orders, check=require_unique_orders)
    with run.stage("store_expiry") as counts:
        counts["rows"] = refresh_expiry(
            get_current_sources(sources, store), store, rules
        ).rows
    with run.stage("create_history"):
        create_history(store)
    with run.stage("publish_in_session"):
        warehouse = open_warehouse(store, rules, sources)
        register_temp_views(warehouse, store)
    if database:
        with run.stage("publish_in_catalog"):
            publish_to_catalog(warehouse, store, database)
    return warehouse


def open_warehouse(
    store: Store, rules: Rules | None = None, sources: Sources | None = None
) -> Warehouse:
    """Open the deployed warehouse, defaulting to the last expiry refresh's sources and date."""
    stored_expiry, properties = store[FACT_EXPIRY].snapshot()
    rules = rules or Rules(
        as_of=date.fromisoformat(properties["as_of"]),
        retention_days=properties["retention_days"],
    )
    return Warehouse(
        get_current_sources(sources or resolve_store_sources(store), store),
        rules,
        stored_expiry,
    )


def resolve_store_sources(store: Store) -> Sources:
    """Return the sources of the last expiry refresh, falling back to the store's loaded tables."""
    properties = store[FACT_EXPIRY].properties
    if properties.get("source_location", store.location) == store.location:
        return read_loaded_sources(store)
    return Sources(
        store.spark, properties["source_location"], properties["source_format"]
    )


def _build_history_views(store: Store) -> dict[str, DataFrame]:
    if not store[KPI_HISTORY].exists():
        return {}
    history = store[KPI_HISTORY].read()
    return {
        KPI_HISTORY: history,
        "dashboard_status": dashboard_status(history),
        "history_trends": history_trends(history),
    }


def register_temp_views(warehouse: Warehouse, store: Store) -> None:
    """Register the warehouse objects and history views as temp views for `spark.sql`."""
    warehouse.register()
    views = {
        "dashboard_live": dashboard_live(warehouse.kpi_dashboard),
        **_build_history_views(store),
    }
    for name, df in views.items():
        for view_name in get_sql_names(name):
            df.createOrReplaceTempView(view_name)


def publish_to_catalog(warehouse: Warehouse, store: Store, database: str) -> None:
    """Materialize every object and point the views in a catalog database at the stored data.

    Views are switched only after all data is written, so a failed write leaves clients on the
    previous release. Clients read precomputed results, and the dashboard is a single-row scan.
    The history, the expiry fact and the views from `build_live_view_queries` reflect store
    updates without a new release.
    """
    spark = store.spark
    quoted_db = quote_identifier(database)
    release_path = f"{store.location}/releases/{uuid4().hex}"
    warehouse.write_layers(release_path)
    create_history(store)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    register_calendar_functions(spark, warehouse.rules.calendar, quoted_db)
    stored_names = (FACT_EXPIRY, KPI_HISTORY)
    for name in stored_names:
        store[name].expose(f"{quoted_db}.{name}")
    release_names = (
        name
        for name in (*PUBLISHED_OBJECTS, *REPORTING_OBJECTS)
        if name not in stored_names
    )
    release_tables = {
        name: "parquet." + quote_identifier(f"{release_path}/{name}")
        for name in release_names
    }
    view_queries = {name: f"TABLE {table}" for name, table in release_tables.items()}
    view_queries.update(build_live_view_queries(warehouse, database, release_tables))
    view_queries.update(
        {
            get_sql_names(name)[1]: f"TABLE {quoted_db}.{name}"
            for name in (*stored_names, *view_queries)
        }
    )
    for view_name, query in view_queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted_db}.{view_name} AS {query}")


def list_published_objects(store: Store) -> DataFrame:
    """List each published object with its layer and the row count visible to SQL clients."""
    objects = {name: store.spark.table(name) for name in PUBLISHED_OBJECTS}
    return count_table_rows(objects, "object_name", "row_count").select(
        "object_name",
        F.substring_index("object_name", "_", 1).alias("layer"),
        "row_count",
    )
