"""Full and incremental refreshes of the stored expiry fact."""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_lit
from orderloom.operators import expiry
from orderloom.operators.quality import require_unique_orders
from orderloom.operators.shaping import union_by_name
from orderloom.plans.store import FACT_EXPIRY, SYNCED_ORDERS, Store, run_concurrently
from orderloom.plans.warehouse import Warehouse
from orderloom.rules import Rules
from orderloom.sources.readers import Sources
from orderloom.sources.scratch import Scratch
from orderloom.sources.tables import TableValidator

logger = logging.getLogger(__name__)

EXPIRY_QUEUE = "expiry_queue"
# The import errors and retail payers that the stored fact was computed with.
EXPIRY_EXCLUSIONS = "expiry_exclusions"

# Maximum number of line ids to broadcast when filtering events (40 MB of ids).
MAX_BROADCAST_LINES = 5_000_000

_SERVICE_COLUMNS = ("last_service_date", "event_count")
_AGEING_COLUMNS = ("expired_at", "days_until_expiry", "expiry_status")
_ORDER_COLUMNS = tuple(
    name
    for name in expiry.EXPIRY_COLUMNS
    if name not in (*_SERVICE_COLUMNS, *_AGEING_COLUMNS)
)


@dataclass(frozen=True)
class RefreshResult:
    """Row count and duration of a full refresh."""

    rows: int
    seconds: float


@dataclass(frozen=True)
class IncrementalRefreshResult:
    """Counts of recomputed orders by outcome. Ageing alone does not count as an update."""

    queued: int
    inserted: int
    updated: int
    removed: int


def _build_refresh_metadata(
    sources: Sources, store: Store, rules: Rules
) -> dict[str, object]:
    return {
        "refresh_id": uuid4().hex,
        "as_of": rules.as_of.isoformat(),
        "latest_date": rules.latest_date.isoformat(),
        "retention_days": rules.retention_days,
        "source_location": sources.location,
        "source_format": sources.format,
        "synced_version": store[SYNCED_ORDERS].version_of(sources["order_doc"]),
        "service_versions": _get_service_versions(sources, store),
    }


def _get_service_versions(sources: Sources, store: Store) -> list[int | None]:
    return [
        store[name].version_of(sources[name]) for name in ("order_line", "appointment")
    ]


def service_versions_match(sources: Sources, store: Store) -> bool:
    """Check whether the source lines and events are the stored versions the last refresh read."""
    versions = _get_service_versions(sources, store)
    properties = store[FACT_EXPIRY].properties
    return None not in versions and versions == properties.get("service_versions")


def _build_exclusions(sources: Sources, rules: Rules) -> DataFrame:
    retail_payers = sources["counterparty"].filter(
        F.col("account_class") == rules.retail_account_class
    )
    return union_by_name(
        [sources["importfehler"], retail_payers.select("counterparty_id")]
    )


def _publish_fact(
    fact: DataFrame,
    sources: Sources,
    store: Store,
    rules: Rules,
    validator: TableValidator,
) -> int:
    metadata = _build_refresh_metadata(sources, store, rules)
    row_count, _ = run_concurrently(
        store.spark,
        lambda: store[FACT_EXPIRY].replace(fact, metadata, validator),
        lambda: store[EXPIRY_EXCLUSIONS].replace(
            _build_exclusions(sources, rules), metadata
        ),
    )
    return row_count


def refresh_expiry(sources: Sources, store: Store, rules: Rules) -> RefreshResult:
    """Recompute the whole fact and publish it after validating that its order ids are unique."""
    start_time = time.monotonic()
    fact = Warehouse(sources, rules).fact_expiry
    row_count = _publish_fact(fact, sources, store, rules, require_unique_orders)
    result = RefreshResult(row_count, time.monotonic() - start_time)
    logger.info("Expiry fact as of %s: %s", rules.as_of, result)
    return result


def update_expiry(
    sources: Sources,
    store: Store,
    rules: Rules,
    incremental: bool,
    forced_orders: DataFrame | None = None,
) -> dict[str, int]:
    """Refresh the fact, incrementally if requested and already stored; return the row counts."""
    if incremental and store[FACT_EXPIRY].exists():
        return asdict(
            refresh_expiry_incrementally(sources, store, rules, forced_orders)
        )
    return {"rows": refresh_expiry(sources, store, rules).rows}


def get_expiry_fact(
    sources: Sources, rules: Rules, store: Store | None = None
) -> DataFrame:
    """Return the expiry fact with `fact_as_of`, read from `store` if given, otherwise computed.

    A stored fact keeps the day counts and status from its last refresh, however stale they are.
    """
    if store is None:
        fact = Warehouse(sources, rules).fact_expiry
        as_of = rules.as_of
    else:
        fact, properties = store[FACT_EXPIRY].snapshot()
        as_of = date.fromisoformat(properties["as_of"])
    return fact.withColumn("fact_as_of", F.lit(as_of))


def refresh_expiry_incrementally(
    sources: Sources,
    store: Store,
    rules: Rules,
    forced_orders: DataFrame | None = None,
    changed_orders: DataFrame | None = None,
    queue_is_complete: bool = False,
) -> IncrementalRefreshResult:
    """Refresh the stored fact to `rules.as_of`, recomputing services for affected orders only.

    An order is queued if its own columns or eligibility differ from the stored row, or if one of
    its events was created or became due since the stored as-of date, or has no creation time.
    Changes this cannot detect, such as a moved line or a deleted event, require the `order_id` in
    `forced_orders`. Set `queue_is_complete` if `forced_orders` covers every line and event change
    since the last refresh; the event scan then only looks for events that became due.

    `changed_orders` holds the `order_id` of every order row that may have changed. For the store's
    synced orders, it is derived automatically. If it is unknown, all orders are compared.
    """
    stored_fact, properties = store[FACT_EXPIRY].snapshot()
    since = date.fromisoformat(properties["as_of"])
    with Scratch(store.spark, "expiry") as scratch:
        forced_dfs = [] if forced_orders is None else [forced_orders]
        candidates_by_certainty = {
            True: [
                _find_lines_with_new_events(
                    sources, since, rules, only_due=queue_is_complete
                ),
                *forced_dfs,
            ],
            False: _find_change_candidates(sources, store, rules, changed_orders),
        }
        candidates = scratch.save(
            union_by_name(
                df.select("order_id", F.lit(is_certain).alias("is_certain"))
                for is_certain, dfs in candidates_by_certainty.items()
                for df in dfs
            )
            .groupBy("order_id")
            .agg(F.bool_or("is_certain").alias("is_certain"))
        ).rows

        def semi_join(df: DataFrame, order_ids: DataFrame) -> DataFrame:
            return df.join(order_ids, "order_id", "left_semi")

        candidate_sources = sources.replacing(
            order_doc=semi_join(sources["order_doc"], candidates)
        )
        open_orders = scratch.save(
            Warehouse(candidate_sources, rules).open_orders.select(*_ORDER_COLUMNS)
        ).rows
        affected_dfs = [
            _diff_orders(
                semi_join(stored_fact, candidates), open_orders, _ORDER_COLUMNS
            ),
            semi_join(candidates.filter("is_certain"), open_orders),
        ]
        queued_count = store[EXPIRY_QUEUE].replace(
            union_by_name(df.select("order_id") for df in affected_dfs).distinct(),
            {"since": since.isoformat(), "as_of": rules.as_of.isoformat()},
        )
        queue = store[EXPIRY_QUEUE].read()
        services = _compute_queued_services(sources, queue, rules, scratch)
        recomputed = scratch.save(expiry.fact_expiry(open_orders, services, rules)).rows

        compared_columns = (*_ORDER_COLUMNS, *_SERVICE_COLUMNS)
        change_summary = _diff_orders(
            semi_join(stored_fact, queue), recomputed, compared_columns
        ).agg(
            F.count_if(F.isnull("old")),
            F.count_if(F.isnotnull("old") & F.isnotnull("new")),
            F.count_if(F.isnull("new")),
        )
        # Ageing affects every row, so all are rewritten. Retained rows are already unique.
        retained = expiry.with_expiry(
            stored_fact.join(queue, "order_id", "left_anti"), rules
        )
        merged = retained.unionByName(recomputed)
        validator = lambda _: require_unique_orders(recomputed)
        counts, _ = run_concurrently(
            store.spark,
            change_summary.first,
            lambda: _publish_fact(merged, sources, store, rules, validator),
        )
    result = IncrementalRefreshResult(queued_count, *counts)
    logger.info("Expiry fact from %s to %s: %s", since, rules.as_of, result)
    return result


def _find_change_candidates(
    sources: Sources, store: Store, rules: Rules, changed_orders: DataFrame | None
) -> list[DataFrame]:
    """Return DataFrames covering all orders whose columns or eligibility differ from the fact."""
    orders = sources["order_doc"]
    synced_table = store[SYNCED_ORDERS]
    stored_fact, properties = store[FACT_EXPIRY].snapshot()
    if (
        changed_orders is None
        and properties.get("synced_version")
        and synced_table.version_of(orders)
    ):
        changed_orders = synced_table.touched_since(properties["synced_version"])
    # An interrupted refresh may have published only one of the two tables.
    is_consistent = store[EXPIRY_EXCLUSIONS].properties.get(
        "refresh_id", ""
    ) == properties.get("refresh_id")
    if changed_orders is None or not is_consistent:
        return [orders, stored_fact]
    exclusion_versions = {
        False: store[EXPIRY_EXCLUSIONS].read(),
        True: _build_exclusions(sources, rules),
    }
    changed_exclusions = (
        union_by_name(
            df.withColumn("is_new", F.lit(is_new))
            for is_new, df in exclusion_versions.items()
        )
        .groupBy("order_id", "counterparty_id")
        .agg((F.min("is_new") == F.max("is_new")).alias("differs"))
        .filter("differs")
    )
    cutoffs = date.fromisoformat(properties["latest_date"]), rules.latest_date
    date_validity_changed = _crossed_cutoff("capture_date", *cutoffs) | _crossed_cutoff(
        "payout_date", *cutoffs
    )
    changed_payers = changed_exclusions.filter(F.isnull("order_id"))
    changed_payer_orders = orders.join(changed_payers, "counterparty_id", "left_semi")
    return [
        changed_orders,
        changed_exclusions,
        changed_payer_orders,
        orders.filter(date_validity_changed),
    ]


def _crossed_cutoff(column: str, old_cutoff: date, new_cutoff: date) -> Column:
    """Return a predicate for timestamps that fall between the old and new cutoffs."""
    if old_cutoff == new_cutoff:
        return F.lit(False)
    earlier, later = sorted((old_cutoff, new_cutoff))
    return (F.col(column) > timestamp_ntz_lit(earlier)) & (
        F.col(column) <= timestamp_ntz_lit(later)
    )


def _diff_orders(old: DataFrame, new: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return orders missing from one side or differing in `columns`, as `old` and `new` structs."""
    left, right = (
        df.select("order_id", F.struct(*columns).alias(name))
        for df, name in ((old, "old"), (new, "new"))
    )
    return left.join(right, "order_id", "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _find_lines_with_new_events(
    sources: Sources, since: date, rules: Rules, only_due: bool
) -> DataFrame:
    """Return lines with an event that may have been created, or became due, since a given date."""
    may_be_new = F.isnull("erstellt_am") | (
        F.col("erstellt_am") >= timestamp_ntz_lit(since)
    )
    became_due = _crossed_cutoff("datum", since, rules.as_of)
    events = sources["appointment"].filter(
        became_due if only_due else may_be_new | became_due
    )
    line_ids = events.select("order_line_id").distinct()
    return sources["order_line"].join(line_ids, "order_line_id", "left_semi")


def _compute_queued_services(
    sources: Sources, queue: DataFrame, rules: Rules, scratch: Scratch
) -> DataFrame:
    """Compute `last_service` for queued orders, filtering out other events before the shuffle.

    The line id range enables file skipping when files are sorted by line. Within that range,
    events are filtered by line id, bucketed into contiguous ranges as needed to bound the
    broadcast size.
    """
    line_id = F.col("order_line_id")
    queued_lines = sources["order_line"].join(queue, "order_id", "left_semi")
    saved_lines = scratch.save(
        queued_lines, lowest=F.min(line_id), highest=F.max(line_id)
    )
    min_id = saved_lines.measures["lowest"] or 0
    max_id = saved_lines.measures["highest"] or 0
    range_ratio = (max_id - min_id) // max(MAX_BROADCAST_LINES, 1)
    shift_bits = (
        min(range_ratio.bit_length(), 63)
        if saved_lines.row_count > MAX_BROADCAST_LINES
        else 0
    )
    buckets = saved_lines.rows.select(F.shiftright(line_id, shift_bits).alias("run"))
    events = (
        sources["appointment"]
        .filter(line_id.between(min_id, max_id))
        .withColumn("run", F.shiftright(line_id, shift_bits))
        .join(
            F.broadcast(buckets.distinct() if shift_bits else buckets),
            "run",
            "left_semi",
        )
    )
    return expiry.last_service(saved_lines.rows, events, rules)
