"""Recommend channel switches or due date extensions for providers.

Each provider's recent orders are rescored with the late-risk model under every candidate action.
The results are estimates based on comparable orders, not proven causal effects.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.basics import map_codes_to_labels, coalesce_zero
from orderloom.models.orders import OrderModel
from orderloom.operators.facts import IMPORT_TYPE_LABELS
from orderloom.rules import Rules


@dataclass(frozen=True)
class RecommendationOptions:
    """Candidate actions and the reduction in the late-order rate required to recommend each."""

    recent_days: int = 90
    # Import types that a provider can be moved to; the others are manual or historical.
    channels: tuple[int, ...] = (1, 4, 6, 7)
    extra_working_days: tuple[int, ...] = (1, 2, 3, 5)
    gain_per_switch: float = 0.15
    gain_per_extra_day: float = 0.04


def _action_struct(
    action: str, cost: float, channel: int | None = None, extra_days: int = 0
) -> Column:
    return F.struct(
        F.lit(action).alias("action"),
        F.lit(channel).cast("int").alias("import_type"),
        F.lit(extra_days).alias("extra_working_days"),
        F.lit(float(cost)).alias("cost"),
    )


def workflow_recommendations(
    model: OrderModel,
    orders: DataFrame,
    batches: DataFrame,
    providers: DataFrame,
    rules: Rules,
    options: RecommendationOptions = RecommendationOptions(),
) -> DataFrame:
    """Return the action with the highest net benefit, or 'keep', per provider with recent orders.

    `manual_orders_avoided` is the recently announced order volume that would no longer need
    manual capture if a manually handled provider switched channels.
    """
    start_date = rules.as_of - timedelta(options.recent_days)
    candidate_actions = [
        _action_struct("keep", 0),
        *(
            _action_struct("switch_channel", options.gain_per_switch, code)
            for code in options.channels
        ),
        *(
            _action_struct(
                "extend_due_date", options.gain_per_extra_day * days, extra_days=days
            )
            for days in options.extra_working_days
        ),
    ]
    scenarios = (
        orders.filter(
            F.col("created").between(start_date, rules.as_of) & F.isnotnull("due")
        )
        .withColumn("change", F.explode(F.array(*candidate_actions)))
        .withColumns(
            {
                "channel": F.coalesce("change.import_type", "channel"),
                "slack": F.col("slack") + F.col("change.extra_working_days"),
            }
        )
    )
    scenario_stats = (
        model.predict(scenarios)
        .groupBy("provider_id", "change")
        .agg(
            F.count("*").alias("orders"),
            F.avg("late").alias("observed"),
            F.avg("prediction").alias("risk"),
        )
    )
    risk = F.col("risk")
    provider_stats = scenario_stats.groupBy("provider_id").agg(
        F.max("orders").alias("recent_orders"),
        F.max("observed").alias("observed_late_share"),
        F.max(F.when(F.col("change.action") == "keep", risk)).alias(
            "expected_late_share"
        ),
        F.min(F.struct(risk + F.col("change.cost"), "change", risk)).alias("best"),
    )
    announced_volume = (
        batches.filter(F.col("intake_date").between(start_date, rules.as_of))
        .groupBy("provider_id")
        .agg(F.sum("count_orders").alias("announced"))
    )
    action = F.col("best.change.action")
    new_channel = map_codes_to_labels(
        "best.change.import_type", IMPORT_TYPE_LABELS, F.lit(None)
    )
    switches_from_manual = (action == "switch_channel") & (
        F.col("must_be_manually_sorted") == 1
    )
    return (
        provider_stats.join(providers, "provider_id")
        .join(announced_volume, "provider_id", "left")
        .select(
            "provider_id",
            "company_name",
            "sorting_category",
            "recent_orders",
            "observed_late_share",
            "expected_late_share",
            action.alias("action"),
            new_channel.alias("new_channel"),
            "best.change.extra_working_days",
            F.col("best.risk").alias("late_share_after"),
            (
                (F.col("expected_late_share") - F.col("best.risk"))
                * F.col("recent_orders")
            ).alias("late_orders_avoided"),
            coalesce_zero(F.when(switches_from_manual, F.col("announced"))).alias(
                "manual_orders_avoided"
            ),
        )
    )
