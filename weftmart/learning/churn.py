"""Predict customer churn, defined as no purchases in the next 60 days."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    log1p,
    var_pop,
    when,
)

from weftmart.learning.holdout import BacktestResult, expand_by_cutoff, with_age
from weftmart.schemas import create_small_dataframe
from weftmart.sources.scratch import checkpoint

log = logging.getLogger(__name__)

HORIZON_DAYS = 60

# Each offset is at least one horizon, so training labels do not leak holdout data.
TRAINING_CUTOFF_OFFSETS = (HORIZON_DAYS, 2 * HORIZON_DAYS)
_RECENT_DAYS = (60, 180)


def predict_churn(
    sales: DataFrame, model_path: str, origins: Sequence[int] = TRAINING_CUTOFF_OFFSETS
) -> BacktestResult:
    """Train a logistic regression up to the cutoff, save it, and backtest on the last 60 days.

    Training uses a snapshot of every customer at each of the ``origins`` (days before the cutoff).
    """
    if min(origins) < HORIZON_DAYS:
        raise ValueError(
            "an origin under one horizon back would learn from the held-out days"
        )
    examples_df = checkpoint(
        _build_examples(with_age(sales, HORIZON_DAYS), (0, *origins))
    )

    train_df = examples_df.filter("origin > 0").select("signals", "churned")
    # Add one all-zero example per class so the model can be fitted on any history, even if empty.
    zero_features = [0.0] * len(_feature_columns())
    prior_df = create_small_dataframe(
        sales.sparkSession,
        [(zero_features, False), (zero_features, True)],
        dict(train_df.dtypes),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _with_features_and_label(train_df.union(prior_df))
    )
    model.save(model_path)

    predictions_df = _score(model, examples_df.filter("origin = 0"))
    metrics = _evaluate(predictions_df)
    log.info("churn model on the held-out days: %s", metrics)
    return BacktestResult(predictions_df, metrics)


def coming_churn(sales: DataFrame, model_path: str) -> DataFrame:
    """Predict each customer's churn probability for the next 60 days using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    return _score(model, _build_examples(with_age(sales, held_out_days=0), [0])).drop(
        "churned"
    )


def _score(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    churn_probability = vector_to_array("probability")[1].alias("churn_probability")
    predictions_df = model.transform(_with_features_and_label(examples_df))
    return predictions_df.select(
        "customer_name", "recency_days", "churned", churn_probability
    )


def _build_examples(sales_with_age: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Build features and a churn label for each origin and each customer seen by that origin."""
    age = col("age")
    past_visit_age = when(age >= 0, age)
    return (
        expand_by_cutoff(
            sales_with_age.select("customer_name", "age").distinct(), origins
        )
        .groupBy("origin", "customer_name")
        .agg(
            F.min(past_visit_age).alias("recency_days"),
            F.max(past_visit_age).alias("tenure_days"),
            count(past_visit_age).alias("visits"),
            *(
                count_if(past_visit_age < days).alias(f"visits_{days}d")
                for days in _RECENT_DAYS
            ),
            (~bool_or(age.between(-HORIZON_DAYS, -1))).alias("churned"),
        )
        .filter("visits > 0")
        .withColumn("signals", array(*_feature_columns()))
    )


def _feature_columns() -> list[Column]:
    # Estimate missed visits from the customer's historical purchase frequency.
    missed_visits = expr(
        f"recency_days * visits / (tenure_days - recency_days + {HORIZON_DAYS})"
    )
    recent_visits = (f"visits_{days}d" for days in _RECENT_DAYS)
    return [
        log1p(value)
        for value in (
            "recency_days",
            "tenure_days",
            "visits",
            *recent_visits,
            missed_visits,
        )
    ]


def _with_features_and_label(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumns(
        {"features": array_to_vector("signals"), "label": col("churned").cast("double")}
    )


def _evaluate(predictions_df: DataFrame) -> dict[str, float | None]:
    labeled_df = predictions_df.withColumn("label", col("churned").cast("double"))
    errors = labeled_df.agg(
        avg((col("churn_probability") - col("label")) ** 2).alias("mean_squared_error"),
        var_pop("label").alias("best_constant_error"),
    ).first()
    has_both_classes = bool(errors.best_constant_error)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    return {
        **errors.asDict(),
        "roc_area": evaluator.evaluate(labeled_df) if has_both_classes else None,
    }
