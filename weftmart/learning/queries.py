"""Named queries that fit a model to the sales history. Models are saved to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from weftmart.analytics.customers import rfm_measures
from weftmart.learning import pricing
from weftmart.learning.churn import predict_churn
from weftmart.learning.demand import forecast_demand
from weftmart.learning.recommendations import recommend_styles
from weftmart.learning.segments import fit_segments
from weftmart.sources.scratch import new_scratch_folder
from weftmart.warehouse.models import create_scratch_warehouse
from weftmart.warehouse.staging import read_staged_sales


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and revenue."""
    customers = rfm_measures(read_staged_sales(spark, data_dir))
    return fit_segments(customers, new_scratch_folder(spark, "segment-model").path)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn probability and label (no purchases in the last 60 days)."""
    model_path = new_scratch_folder(spark, "churn-model").path
    return predict_churn(read_staged_sales(spark, data_dir), model_path).rows


def style_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per style for each of the last four weeks."""
    model_path = new_scratch_folder(spark, "demand-model").path
    return forecast_demand(read_staged_sales(spark, data_dir), model_path).rows


def style_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased styles per customer and save them as a warehouse table."""
    recommendations = recommend_styles(read_staged_sales(spark, data_dir)).rows
    return create_scratch_warehouse(spark).save(
        "style_recommendations", recommendations
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of sales line quantity for each style."""
    return pricing.price_elasticity(read_staged_sales(spark, data_dir))


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that separates price changes from shifts in the SKU mix."""
    return pricing.like_for_like_index(read_staged_sales(spark, data_dir))
