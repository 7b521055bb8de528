"""Command-line interface with one command per job, for use from a shell or scheduler.

A command exits with code 1 if it aborts on invalid data or one of its checks fails.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime
from functools import cached_property
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderloom import queries
from orderloom.errors import BrokenLinksError, DataQualityError, SchemaMismatchError
from orderloom.operators.history import LEGACY_ORIGIN, filter_snapshots_by_origin
from orderloom.plans import (
    deployment,
    expiry,
    history,
    learning,
    link_audit,
    loading,
    reporting,
    service_sync,
    sync,
    validation,
)
from orderloom.plans.store import Store
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import Rules
from orderloom.session import build_session
from orderloom.sources.adapters import LogFileSource, read_document_tree, read_log_files
from orderloom.sources.readers import FORMATS, Sources
from orderloom.streaming import hosts, log_files, orders
from orderloom.streaming.runner import Pace

logger = logging.getLogger(__name__)

STREAMS = {
    "order-sync": orders.start_order_sync,
    "expiry": orders.start_expiry,
    "order-sorting": orders.start_order_sorting,
    "capture-status": orders.start_capture_status,
    "hourly-metrics": hosts.start_hourly_metrics,
    "alert-cooldown": hosts.start_alert_cooldown,
    "monitor": hosts.start_monitor,
    "scrub-logs": hosts.start_scrubbing,
}
MODELS = {
    "late-capture": learning.score_late_risk,
    "processing-time": learning.score_processing_time,
}

OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "help": "folder of the source tables <name>.<format>, or their catalog database"
    },
    "format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the sources",
    },
    "warehouse": {"help": "folder of the stored tables, checkpoints and run log"},
    "export": {
        "help": "folder that holds order_export, if it is not among the sources"
    },
    "as-of": {"type": date.fromisoformat, "help": "the reporting day, YYYY-MM-DD"},
    "now": {
        "type": datetime.fromisoformat,
        "dest": "run_at",
        "help": "time for audit columns",
    },
    "retention-days": {
        "type": int,
        "help": "days from an order's last service to its expiry",
    },
    "months": {
        "type": int,
        "dest": "history_months",
        "help": "months of KPI history to keep",
    },
    "database": {
        "help": "also publish to this catalog database, for other applications"
    },
    "incremental": {
        "action": "store_true",
        "help": "recompute expiry for affected orders only",
    },
    "queue": {
        "help": "Parquet table of order_id to recompute too, as after a deleted event"
    },
    "changes": {
        "help": "folder of the change logs order_line.parquet and appointment.parquet"
    },
    "rename": {
        "nargs": 2,
        "action": "append",
        "metavar": ("OLD", "NEW"),
        "help": "in targets",
    },
    "origin": {
        "default": LEGACY_ORIGIN,
        "help": "the system whose snapshots are imported",
    },
    "trailing-days": {
        "type": int,
        "help": "only orders created in this many last days",
    },
    "plain-files": {
        "action": "store_true",
        "help": "--source is a tree of files, not of tables",
    },
    "area": {"help": "audit only this documentation area"},
    "model": {"choices": MODELS, "help": "what to predict"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "learn from orders created before this day",
    },
    "job": {"choices": STREAMS, "help": "the stream to run"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "max-bytes": {"type": int, "help": "input size of one micro-batch"},
    "name": {
        "choices": queries.get_available_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a Spark SQL query on the published objects"},
    "output": {"help": "folder to write the result to"},
}


@dataclass
class Call:
    """Parsed options for one CLI invocation and the objects built from them."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.warehouse)

    @cached_property
    def rules(self) -> Rules:
        if self.options.as_of is None:
            raise SystemExit("This job depends on the reporting day: give --as-of")
        overrides = {
            field.name: getattr(self.options, field.name, None)
            for field in fields(Rules)
        }
        return Rules(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    @cached_property
    def sources(self) -> Sources:
        """The tables under `--source`, defaulting to those the warehouse was built from."""
        options = self.options
        if options.source:
            sources = Sources(self.spark, options.source, options.format)
        else:
            sources = deployment.resolve_store_sources(self.store)
        if getattr(options, "export", None):
            export = Sources(self.spark, options.export, options.format)
            sources = sources.replacing(order_export=export["order_export"])
        return sources

    @property
    def synced_sources(self) -> Sources:
        return deployment.get_current_sources(self.sources, self.store)

    @property
    def also_queue(self) -> DataFrame | None:
        return (
            self.spark.read.parquet(self.options.queue) if self.options.queue else None
        )

    @property
    def refresh_mode(self) -> tuple[bool, DataFrame | None]:
        """Whether the expiry refresh is incremental, and any additional orders to recompute."""
        return self.options.incremental, self.also_queue

    @property
    def doc_file(self) -> DataFrame:
        if self.options.plain_files:
            return read_document_tree(self.spark, self.options.source)
        return self.sources["doc_file"]

    def rules_for(self, function: Callable[..., object]) -> dict[str, Rules]:
        """Return `rules` as a keyword argument if `function` accepts it, else an empty dict."""
        return (
            {"rules": self.rules} if "rules" in signature(function).parameters else {}
        )

    def deliver(self, df: DataFrame) -> None:
        """Write `df` to `--output` as Parquet, or show its first rows if no output is set."""
        if getattr(self.options, "output", None):
            df.write.parquet(self.options.output)
        else:
            df.show(truncate=False)


Handler = Callable[[Call], None]
_COMMANDS: list[tuple[Handler, list[str], list[str]]] = []


def command(required: str, optional: str = "") -> Callable[[Handler], Handler]:
    """Register a function as a command with the named `OPTIONS`; its docstring is the help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, required.split(), optional.split()))
        return handler

    return register


@command("source warehouse", "format")
def load(call: Call) -> None:
    """Validate the source files and load them into warehouse tables."""
    report = loading.load_sources(call.sources, call.store)
    call.deliver(report)
    if not report.filter("status <> 'OK'").isEmpty():
        raise DataQualityError("The stored tables do not hold all source rows")


@command("warehouse", "source format")
def partition_events(call: Call) -> None:
    """Partition the service events by year and order line."""
    sources = call.sources
    appointment_table = call.store["appointment"]
    events = (
        appointment_table.read()
        if sources.location == call.store.location
        else sources["appointment"]
    )
    loading.partition_appointments(events, call.store)
    call.deliver(loading.summarize_partitions(call.store))


@command("warehouse as-of", "source format now retention-days database")
def deploy(call: Call) -> None:
    """Write the expiry fact table, create the KPI history and publish the star schema."""
    deployment.deploy(call.sources, call.store, call.rules, call.options.database)


@command("warehouse as-of", "source format retention-days incremental queue")
def refresh_expiry(call: Call) -> None:
    """Refresh the expiry fact table as of the reporting date."""
    expiry.update_expiry(
        call.synced_sources, call.store, call.rules, *call.refresh_mode
    )


@command("warehouse as-of", "source format export retention-days incremental queue")
def sync_orders(call: Call) -> None:
    """Merge the nightly export into the stored orders and refresh the expiry fact table."""
    sync.daily_sync(call.sources, call.store, call.rules, *call.refresh_mode)


@command("changes warehouse as-of", "source format retention-days queue output")
def sync_services(call: Call) -> None:
    """Apply the order line and service event change logs, and update the expiry fact table."""
    sync_args = (
        call.options.changes,
        call.sources,
        call.store,
        call.rules,
        call.also_queue,
    )
    call.deliver(
        service_sync.sync_service_changes(*sync_args).filter("action <> 'KEEP'")
    )


@command(
    "warehouse as-of",
    "source format export now retention-days months incremental queue database",
)
def nightly(call: Call) -> None:
    """Sync the orders, store the daily KPI snapshot, purge expired history and validate."""
    report = sync.daily_cycle(call.sources, call.store, call.rules, *call.refresh_mode)
    call.deliver(report)
    validation.raise_on_failed_checks(report)
    if call.options.database:
        warehouse = deployment.open_warehouse(call.store, call.rules, call.sources)
        deployment.publish_to_catalog(warehouse, call.store, call.options.database)


@command("source as-of", "format warehouse now retention-days")
def dashboard(call: Call) -> None:
    """Print the KPI dashboard as JSON; with --warehouse, use its orders and expiry fact table."""
    if call.options.warehouse:
        warehouse = deployment.open_warehouse(call.store, call.rules, call.sources)
    else:
        warehouse = Warehouse(call.sources, call.rules)
    print(json.dumps(warehouse.kpi_dashboard.first().asDict(), default=str))


@command("warehouse as-of", "now")
def snapshot(call: Call) -> None:
    """Upsert the daily snapshot into the KPI history."""
    warehouse = deployment.open_warehouse(call.store, call.rules)
    print(history.snapshot_kpis(warehouse.kpi_dashboard, call.store, call.rules))


@command("warehouse as-of", "months")
def cleanup_history(call: Call) -> None:
    """Delete KPI snapshots that are older than the retention period."""
    print(history.cleanup_history(call.store, call.rules))


@command("source warehouse as-of", "format origin now")
def backfill_history(call: Call) -> None:
    """Backfill KPI snapshots from another system, rejecting dates that already exist."""
    snapshots = filter_snapshots_by_origin(
        call.sources["kpi_historie"], call.options.origin
    )
    result = history.backfill_history(snapshots, call.store, call.rules)
    print(f"Imported {result.imported_rows} snapshots")
    if result.conflicts:
        raise DataQualityError(
            f"{len(result.conflicts)} dates were already in the history"
        )


@command("warehouse as-of", "source format trailing-days")
def rollup(call: Call) -> None:
    """Refresh the order rollup by creation date and provider tier."""
    trailing_days = call.options.trailing_days
    reporting.refresh_order_rollup(
        call.synced_sources, call.store, call.rules, trailing_days
    )


@command("warehouse as-of", "source format retention-days output")
def expiry_schedule(call: Call) -> None:
    """List billed and unbilled order value by upcoming expiry date."""
    call.deliver(
        reporting.build_expiry_value_schedule(
            call.synced_sources, call.store, call.rules
        )
    )


@command("warehouse as-of")
def validate(call: Call) -> None:
    """Run the acceptance checks on a deployed warehouse."""
    report = validation.validate_warehouse(call.store, call.rules)
    call.deliver(report)
    validation.raise_on_failed_checks(report)


@command("warehouse as-of", "source format")
def validate_sources(call: Call) -> None:
    """Count null, orphaned and out-of-range values in the source key and date columns."""
    call.deliver(validation.validate_migration(call.sources, call.store, call.rules))


@command("source warehouse", "format plain-files")
def load_metrics(call: Call) -> None:
    """Parse host metric logs and store them as typed samples."""
    plain_files = call.options.plain_files
    source_dir = call.options.source
    host_log = (
        read_log_files(call.spark, source_dir)
        if plain_files
        else call.sources["host_log"]
    )
    print(reporting.load_metric_logs(host_log, call.store))


@command("source output", "format plain-files area")
def audit_links(call: Call) -> None:
    """Check every link in a documentation tree and fail if any is broken."""
    audit = link_audit.audit_links(
        call.doc_file, call.options.output, call.options.area
    )
    print(audit.location)
    audit.raise_if_broken()


@command("source", "format plain-files rename output")
def repair_links(call: Call) -> None:
    """Generate repaired text for pages with broken links, without modifying them in place."""
    call.deliver(
        link_audit.repair_links(call.doc_file, dict(call.options.rename or []))
    )


@command("model warehouse as-of cutoff", "source format")
def predict(call: Call) -> None:
    """Train and save an order model, and store its predictions for the newer orders."""
    score_fn = MODELS[call.options.model]
    evaluation = score_fn(
        call.synced_sources, call.store, call.rules, call.options.cutoff
    )
    print(json.dumps({"model": evaluation.model_location, **evaluation.quality}))


@command("job source warehouse", "as-of format plain-files interval max-bytes")
def stream(call: Call) -> None:
    """Run a streaming job on the available files or, with --interval, until it is stopped."""
    start_stream = STREAMS[call.options.job]
    stream_options = Pace(call.options.interval, max_bytes=call.options.max_bytes)
    plain_files = call.options.plain_files
    source_dir = call.options.source
    sources = LogFileSource(call.spark, source_dir) if plain_files else call.sources
    start_stream(
        sources, call.store, pace=stream_options, **call.rules_for(start_stream)
    ).awaitTermination()


@command("source warehouse", "interval max-bytes")
def monitor_logs(call: Call) -> None:
    """Ingest the text logs <host>/metrics.<number>.log under --source and raise alerts."""
    stream_options = Pace(call.options.interval, max_bytes=call.options.max_bytes)
    log_files.start_file_monitor(
        call.options.source, call.store, pace=stream_options
    ).awaitTermination()


@command("name source", "as-of now output")
def query(call: Call) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    query_fn = queries.get_available_queries()[call.options.name]
    call.deliver(query_fn(call.spark, call.options.source, **call.rules_for(query_fn)))


@command("warehouse statement", "output")
def sql(call: Call) -> None:
    """Run SQL on a deployed warehouse, as of the date of its last expiry refresh."""
    deployment.register_temp_views(deployment.open_warehouse(call.store), call.store)
    call.deliver(call.spark.sql(call.options.statement))


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser("orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        options.handler(Call(build_session(), options))
    except (
        BrokenLinksError,
        DataQualityError,
        SchemaMismatchError,
        FileNotFoundError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0
