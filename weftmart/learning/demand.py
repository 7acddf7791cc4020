"""Forecast weekly unit sales per style over a four-week horizon.

A single regression is shared by all styles. It predicts how far the next four weeks deviate from
the trailing four-week mean, using short- and long-term history and sales frequency. The mean
itself has no coefficient, since that would extrapolate last season's trend into the next.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from weftmart.functions.amounts import total
from weftmart.learning.holdout import BacktestResult, expand_by_cutoff, with_age
from weftmart.schemas import create_small_dataframe
from weftmart.sources.scratch import checkpoint

log = logging.getLogger(__name__)

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS

# Each offset is at least one horizon, so training labels do not leak holdout data.
TRAINING_CUTOFF_OFFSETS = (HORIZON_DAYS, 2 * HORIZON_DAYS, 3 * HORIZON_DAYS)
_LOOKBACK_WEEKS = (2, 8, 16)


def forecast_demand(
    sales: DataFrame, model_path: str, origins: Sequence[int] = TRAINING_CUTOFF_OFFSETS
) -> BacktestResult:
    """Train the regression up to the cutoff, save it, and backtest on the last four weeks.

    Training uses a snapshot of every style at each of the ``origins`` (days before the cutoff).
    """
    if min(origins) < HORIZON_DAYS:
        raise ValueError(
            "an origin under one horizon back would learn from the held-out days"
        )
    examples_df = checkpoint(
        _build_examples(with_age(sales, HORIZON_DAYS), (0, *origins))
    )

    train_df = examples_df.filter("origin > 0").select("signals", "departure")
    # Add one example with zero features and label so the model can be fitted on any history.
    zero_features = [0.0] * len(_feature_columns())
    prior_df = create_small_dataframe(
        sales.sparkSession, [(zero_features, 0.0)], dict(train_df.dtypes)
    )
    regression = LinearRegression(labelCol="departure", solver="normal", regParam=0.01)
    model = regression.fit(
        train_df.union(prior_df).withColumn("features", array_to_vector("signals"))
    )
    model.save(model_path)

    forecast_df = _forecast(model, examples_df.filter("origin = 0"))
    metrics = forecast_df.agg(
        _rmse("forecast_units").alias("rmse"),
        _rmse("recent_mean").alias("recent_mean_rmse"),
    ).first()
    log.info("demand forecast on the held-out weeks: %s", metrics.asDict())
    return BacktestResult(forecast_df.drop("recent_mean"), metrics.asDict())


def coming_demand(sales: DataFrame, model_path: str) -> DataFrame:
    """Forecast each style's unit sales for the next four weeks using a saved model."""
    model = LinearRegressionModel.load(model_path)
    forecast_df = _forecast(
        model, _build_examples(with_age(sales, held_out_days=0), [0])
    )
    return forecast_df.select("style", "week_no", "forecast_units")


def _forecast(model: LinearRegressionModel, examples_df: DataFrame) -> DataFrame:
    return model.transform(
        examples_df.withColumn("features", array_to_vector("signals"))
    ).select(
        "style",
        inline("weeks"),
        greatest(col("recent_mean") + col("prediction"), lit(0.0)).alias(
            "forecast_units"
        ),
        "recent_mean",
    )


def _build_examples(sales_with_age: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Build features, a label and the next four weeks' actuals per origin and style sold by then."""
    weekly_actuals = (
        struct(
            lit(week).alias("week_no"),
            _units_in_window(-7 * week, 7).alias("actual_units"),
        )
        for week in range(1, HORIZON_WEEKS + 1)
    )
    horizon_mean = (
        _units_in_window(-HORIZON_DAYS, HORIZON_DAYS).cast("double") / HORIZON_WEEKS
    )
    valid_df = sales_with_age.dropna(subset="style")
    return (
        expand_by_cutoff(
            valid_df.groupBy("style", "age").agg(F.sum("quantity").alias("units")),
            origins,
        )
        .groupBy("origin", "style")
        .agg(
            F.max("age").alias("first_sale_age"),
            _weekly_mean(HORIZON_WEEKS).alias("recent_mean"),
            array(*_feature_columns()).alias("signals"),
            (horizon_mean - _weekly_mean(HORIZON_WEEKS)).alias("departure"),
            array(*weekly_actuals).alias("weeks"),
        )
        .filter("first_sale_age >= 0")
    )


def _feature_columns() -> list[Column]:
    recent_mean = _weekly_mean(HORIZON_WEEKS)
    selling_days_per_week = (
        count_if(col("age").between(0, HORIZON_DAYS - 1)) / HORIZON_WEEKS
    )
    mean_deltas = (_weekly_mean(weeks) - recent_mean for weeks in _LOOKBACK_WEEKS)
    return [*mean_deltas, sqrt(recent_mean), selling_days_per_week]


def _weekly_mean(weeks: int) -> Column:
    return _units_in_window(0, 7 * weeks).cast("double") / weeks


def _units_in_window(min_age: int, days: int) -> Column:
    return total(when(col("age").between(min_age, min_age + days - 1), col("units")))


def _rmse(forecast_column: str) -> Column:
    return sqrt(avg((col(forecast_column) - col("actual_units")) ** 2))
