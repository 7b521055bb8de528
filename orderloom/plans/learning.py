"""Train models, store their predictions, and evaluate them on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.models import forecasting, orders
from orderloom.models.orders import OrderModel
from orderloom.plans.store import Store
from orderloom.rules import Rules
from orderloom.sources.readers import Sources

logger = logging.getLogger(__name__)

LATE_RISK = "late_capture_risk"
PROCESSING_TIME = "processing_time"


@dataclass(frozen=True)
class EvaluationResult:
    """Stored predictions and evaluation metrics. Load `model_location` with `OrderModel.load`."""

    predictions: DataFrame
    quality: dict[str, object]
    model_location: str | None = None


def store_backtest(
    backtest: DataFrame, store: Store, table_name: str
) -> EvaluationResult:
    """Publish a backtest and report the forecast and baseline errors for each series."""
    store[table_name].replace(backtest)
    predictions = store[table_name].read()
    metrics = {
        row["name"]: row.asDict()
        for row in forecasting.forecast_errors(predictions).collect()
    }
    logger.info("%s: %s", table_name, metrics)
    return EvaluationResult(predictions, metrics)


def train_model(
    train_fn: Callable[[DataFrame, str], None], train_df: DataFrame, store: Store
) -> tuple[OrderModel, str]:
    """Train and save a model in a new store folder; return the reloaded model and its location."""
    location = f"{store.location}/models/{uuid4().hex}"
    train_fn(train_df, location)
    return OrderModel.load(store.spark, location), location


def _split_train_test(
    sources: Sources, rules: Rules, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    examples = orders.build_order_examples(
        sources["order_doc"], sources["provider"], rules
    )
    return examples.filter(orders.created_before(cutoff)), examples.filter(
        ~orders.created_before(cutoff)
    )


def score_late_risk(
    sources: Sources, store: Store, rules: Rules, cutoff: date
) -> EvaluationResult:
    """Train on orders created before `cutoff` and publish late-capture risk for the rest."""
    train_df, test_df = _split_train_test(sources, rules, cutoff)
    model, location = train_model(orders.train_late_risk, train_df, store)
    scored = orders.predict_late_risk(model, test_df.filter(F.isnotnull("due")))
    store[LATE_RISK].replace(scored, {"model": location})
    predictions = store[LATE_RISK].read()
    metrics = {"area_under_curve": orders.area_under_curve(predictions)}
    logger.info("Late capture risk from %s: %s", cutoff, metrics)
    return EvaluationResult(predictions, metrics, location)


def score_processing_time(
    sources: Sources, store: Store, rules: Rules, cutoff: date
) -> EvaluationResult:
    """Train on orders created before `cutoff`; publish predicted processing days for the rest."""
    train_df, test_df = _split_train_test(sources, rules, cutoff)
    model, location = train_model(orders.train_processing_time, train_df, store)
    store[PROCESSING_TIME].replace(
        orders.processing_time(model, test_df), {"model": location}
    )
    predictions = store[PROCESSING_TIME].read()
    metrics = orders.mean_absolute_errors(predictions, train_df)
    logger.info("Processing time from %s: %s", cutoff, metrics)
    return EvaluationResult(predictions, metrics, location)
