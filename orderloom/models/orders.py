"""Predict an order's processing time and its risk of missing the due date.

Both models are generalized linear models using only features available at order creation.
Provider cardinality is too high for one coefficient each, so providers are target-encoded as a
"pace" feature that is joined from a lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.basics import (
    to_indicator,
    safe_divide,
    sum_or_zero,
    coalesce_zero,
)
from orderloom.functions.dates import clean_date, extract_date, timestamp_ntz_lit
from orderloom.operators.facts import IMPORT_TYPE_LABELS, has_provider
from orderloom.operators.skew import lookup_join
from orderloom.rules import Rules
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.scratch import Scratch

# Columns target-encoded as a pace: the mean log-duration residual against the channel average.
PACE_KEYS = ("service_type_id", "provider_id")
# Smoothing prior: shrinks each pace towards zero as if this many average orders were also observed.
PACE_PRIOR_ORDERS = 8

MAX_PREDICTED_DAYS = 3650
_OTHER_CHANNEL = -1


def build_order_examples(
    order_doc: DataFrame, provider: DataFrame, rules: Rules
) -> DataFrame:
    """Return orders with model inputs and the labels `late`, `days_to_capture`, `actual_days`."""
    created_date = extract_date("erstellt_am")
    recorded_days = F.col("bearbeitungszeit_tage")
    due_date = clean_date("payout_date", rules)
    capture_date = clean_date("capture_date", rules)
    import_type = F.col("import_type")
    channel = F.when(import_type.isin(*IMPORT_TYPE_LABELS), import_type).otherwise(
        _OTHER_CHANNEL
    )
    orders = order_doc.filter(has_provider() & F.isnotnull("erstellt_am")).select(
        "order_id",
        "provider_id",
        "erstellt_am",
        "net_amount",
        created_date.alias("created"),
        due_date.alias("due"),
        channel.alias("channel"),
        (capture_date > due_date).cast("int").alias("late"),
        F.datediff(capture_date, created_date).alias("days_to_capture"),
        F.when(recorded_days >= 0, recorded_days).alias("actual_days"),
    )
    is_overdue = F.col("due") < F.col("created")
    slack = F.when(is_overdue, -1).otherwise(rules.calendar.between("created", "due"))
    with_slack = orders.withColumn("slack", F.when(F.isnotnull("due"), slack))
    return lookup_join(
        with_slack, provider.select("provider_id", "service_type_id"), "provider_id"
    )


def created_before(cutoff: date) -> Column:
    """Return a predicate matching orders created before the start of `cutoff`."""
    return F.col("erstellt_am") < timestamp_ntz_lit(cutoff)


def _model_inputs() -> dict[str, Column]:
    """Return the regression's input columns; `size` is null unless the amount is positive."""
    amount = F.col("net_amount").cast("double")
    return {
        "channel": F.col("channel"),
        "weekday": F.weekday("created"),
        "days_allowed": F.col("slack"),
        "size": F.when(amount > 0, F.log1p(amount)),
        **{f"{key}_pace": F.col(f"{key}_pace") for key in PACE_KEYS},
    }


def _features() -> list[Column]:
    """Encode the `_model_inputs` columns as numeric features for a linear model."""
    days_allowed = F.col("days_allowed")
    features = [
        *(to_indicator(F.col("channel") == channel) for channel in IMPORT_TYPE_LABELS),
        *(to_indicator(F.col("weekday") == weekday) for weekday in range(1, 5)),
        coalesce_zero("size"),
        to_indicator(F.isnull("size")),
        *(F.col(f"{key}_pace") for key in PACE_KEYS),
        F.log1p(F.greatest(days_allowed, F.lit(0))),
        to_indicator(days_allowed < 0),
        to_indicator(days_allowed.isNull()),
    ]
    return [feature.cast("double") for feature in features]


def _join_pace_features(
    orders: DataFrame, pace_tables: dict[str, DataFrame], residual: Column | None = None
) -> DataFrame:
    """Add the target-encoded pace features to `orders`.

    In training, each order's own `residual` is excluded (leave-one-out) to prevent target leakage.
    """
    for key, table in pace_tables.items():
        count = coalesce_zero("seen")
        residual_sum = coalesce_zero("excess")
        if residual is not None:
            count = F.greatest(count - 1, F.lit(0))
            residual_sum = coalesce_zero(F.col("excess") - residual)
        # Round off floating-point error in the sums; standardization would amplify it into signal.
        pace = F.rint(residual_sum * 1e9) / 1e9 / (count + PACE_PRIOR_ORDERS)
        orders = (
            lookup_join(orders, table, key)
            .withColumn(f"{key}_pace", pace)
            .drop("seen", "excess")
        )
    return orders


@dataclass(frozen=True)
class OrderModel:
    """A fitted regression model and its pace lookup tables."""

    regression: GeneralizedLinearRegressionModel
    paces: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> OrderModel:
        """Load a model saved at `location` by one of the `train_*` functions."""
        regression = GeneralizedLinearRegressionModel.load(f"{location}/regression")
        return cls(regression, _load_pace_tables(spark, location))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a `prediction` column to the output of `build_order_examples`.

        The linear predictor is a column expression, which avoids building a vector for every row.
        """
        terms = zip(self.regression.coefficients.toArray().tolist(), _features())
        linear_predictor = (
            sum(weight * feature for weight, feature in terms)
            + self.regression.intercept
        )
        is_binomial = self.regression.getFamily() == "binomial"
        prediction = (
            1 / (1 + F.exp(-linear_predictor)) if is_binomial else linear_predictor
        )
        with_inputs = _join_pace_features(orders, self.paces).withColumns(
            _model_inputs()
        )
        return with_inputs.select(*orders.columns, prediction.alias("prediction"))


def _load_pace_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    def read_table(key: str) -> DataFrame:
        schema = f"{key} {SCHEMAS['provider'][key]}, seen bigint, excess double"
        return spark.read.schema(schema).parquet(f"{location}/{key}")

    return {key: read_table(key) for key in PACE_KEYS}


def _train(
    examples: DataFrame, label_col: str, days_col: str, family: str, location: str
) -> None:
    """Fit a model for `label_col`, with paces from `days_col`, and save it to a new location.

    Every order is a training example, with the same features as at prediction time. The training
    set is materialized once, so each iteration of the fit is a scan without joins.
    """
    spark = examples.sparkSession
    with_log_days = examples.withColumn(
        "log_days", F.log1p(F.greatest(days_col, F.lit(0)))
    )
    totals = with_log_days.groupBy("channel", *PACE_KEYS).agg(
        F.count("*").alias("orders"), F.sum("log_days").alias("log_days")
    )
    with Scratch(spark, "training") as scratch:
        totals = scratch.save(totals).rows
        # Small enough to broadcast: one row per known channel and one for all others.
        channel_means = F.broadcast(
            totals.groupBy("channel").agg(
                safe_divide(F.sum("log_days"), F.sum("orders")).alias("usual")
            )
        )
        residual_sum = F.sum(
            F.col("log_days") - F.col("orders") * F.col("usual")
        ).alias("excess")
        for key in PACE_KEYS:
            grouped = totals.join(channel_means, "channel").groupBy(key)
            grouped.agg(F.sum("orders").alias("seen"), residual_sum).write.parquet(
                f"{location}/{key}"
            )
        residual = F.col("log_days") - F.col("usual")
        with_paces = _join_pace_features(
            with_log_days.join(channel_means, "channel"),
            _load_pace_tables(spark, location),
            residual,
        )
        training_set = scratch.save(
            _training_rows(with_paces.withColumns(_model_inputs()), label_col)
        ).rows
        regression = GeneralizedLinearRegression(
            family=family, regParam=1e-3, tol=1e-3, maxIter=12
        )
        regression.fit(training_set).save(f"{location}/regression")


def _training_rows(examples: DataFrame, label_col: str) -> DataFrame:
    features = _features()
    # Two dummy rows keep the fit well-defined when the input is empty or all labels are the same.
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), F.array_repeat(F.lit(0.0), len(features))
    )
    df = examples.select(F.col(label_col).cast("double"), F.array(*features)).union(
        dummy_rows
    )
    return df.toDF("label", "features").withColumn(
        "features", array_to_vector("features")
    )


def train_late_risk(orders: DataFrame, location: str) -> None:
    """Train a model on captured `orders` for the probability of capture after the due date."""
    _train(
        orders.filter(F.isnotnull("late")),
        "late",
        "days_to_capture",
        "binomial",
        location,
    )


def train_processing_time(orders: DataFrame, location: str) -> None:
    """Train a model of processing days on a log scale, where the mean approximates the median."""
    labeled_orders = orders.filter(F.isnotnull("actual_days"))
    _train(labeled_orders, "log_days", "actual_days", "gaussian", location)


def predict_late_risk(model: OrderModel, orders: DataFrame) -> DataFrame:
    """Return each order's `risk` of late capture, along with its actual outcome if known."""
    return model.predict(orders).select(
        "order_id", "late", F.col("prediction").alias("risk")
    )


def processing_time(model: OrderModel, orders: DataFrame) -> DataFrame:
    """Return each order's `predicted_days`, along with its `actual_days` if recorded."""
    days = F.least(
        F.greatest(F.expm1("prediction"), F.lit(0.0)), F.lit(float(MAX_PREDICTED_DAYS))
    )
    return model.predict(orders).select(
        "order_id", "actual_days", days.alias("predicted_days")
    )


def area_under_curve(predictions: DataFrame, bins: int = 10_000) -> float | None:
    """Compute ROC AUC, the probability that a late order has a higher risk than an on-time one.

    Return None unless both classes are present.
    """
    late, on_time = F.col("late"), F.col("punctual")
    histogram = predictions.groupBy(F.floor(F.col("risk") * bins).alias("bin")).agg(
        F.count_if(late == 1).cast("double").alias("late"),
        F.count_if(late == 0).cast("double").alias("punctual"),
    )
    negatives_below = F.sum(on_time).over(Window.orderBy("bin")) - on_time / 2
    auc = histogram.withColumn("outranked", negatives_below).agg(
        safe_divide(
            sum_or_zero(late * F.col("outranked")),
            sum_or_zero(late) * sum_or_zero(on_time),
        )
    )
    return auc.collect()[0][0]


def mean_absolute_errors(
    predictions: DataFrame, training_set: DataFrame
) -> dict[str, float | None]:
    """Compute the mean absolute error of the predictions and of a training-median baseline."""
    median = training_set.agg(F.percentile_approx("actual_days", 0.5)).scalar()
    errors = predictions.withColumn("median", median).agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("median") - F.col("actual_days"))).alias("baseline_error"),
    )
    return errors.collect()[0].asDict()
