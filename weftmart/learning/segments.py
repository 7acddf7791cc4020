"""K-means customer segmentation on recency, frequency and revenue."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, log1p

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("days_since_last_purchase", "total_active_days", "revenue")

_SEED = 7


def fit_segments(
    customers: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit a scaler and k-means on ``FEATURE_COLUMNS``, save the pipeline and add ``cluster_id``.

    If all customers have identical features, no model is fitted or saved and all get cluster 0.
    """
    if not customers.agg(F.min(_log_features()) < F.max(_log_features())).first()[0]:
        return customers.withColumn("cluster_id", lit(0))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    k_means = KMeans(
        k=num_segments, predictionCol="cluster_id", seed=_SEED, maxIter=100, tol=0.005
    )
    model = Pipeline(stages=[scaler, k_means]).fit(_with_log_features(customers))
    model.save(model_path)
    return _assign(model, customers)


def assign_segments(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``cluster_id`` to new customers using a model saved by ``fit_segments``."""
    return _assign(PipelineModel.load(model_path), customers)


def _assign(model: PipelineModel, customers: DataFrame) -> DataFrame:
    return model.transform(_with_log_features(customers)).select(
        *customers.columns, "cluster_id"
    )


def _with_log_features(customers: DataFrame) -> DataFrame:
    return customers.withColumn("logs", array_to_vector(_log_features()))


def _log_features() -> Column:
    """Log-transform the features so that a few large outliers don't dominate the clustering."""
    return array(*(log1p(greatest(column, lit(0))) for column in FEATURE_COLUMNS))
