"""Named queries for the warehouse models, each built in scratch storage from a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from weftmart.schemas import create_small_dataframe
from weftmart.session import map_concurrently
from weftmart.warehouse import facts, models
from weftmart.warehouse.build import (
    CONTROL_COLUMNS,
    build_models,
    compute_control_totals,
)
from weftmart.warehouse.dimensions import build_dimension_keys
from weftmart.warehouse.models import create_scratch_warehouse
from weftmart.warehouse.staging import read_staged_sales
from weftmart.warehouse.store import Model, Table, View


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales lines with standardised names and codes, a month key and a hash key."""
    return _build_and_read(spark, data_dir, models.STG_SALES)


def stg_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid stock records with standardised names and codes."""
    return _build_and_read(spark, data_dir, models.STG_STOCK)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with sequential surrogate keys, lifetime metrics, recency and revenue tier."""
    return _build_and_read(spark, data_dir, models.DIM_CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with sequential surrogate keys, sales and stock metrics, and stock status."""
    return _build_and_read(spark, data_dir, models.DIM_PRODUCT)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with a sequential ID, dimension keys, and expected and discount amounts."""
    warehouse = create_scratch_warehouse(spark)
    sales = read_staged_sales(spark, data_dir, bookkeeping=True)
    warehouse.replace(
        models.FACT_SALES, facts.fact_sales(sales, *build_dimension_keys(sales))
    )
    return warehouse.read(models.FACT_SALES)


def fact_sales_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table that also joins products on style, to avoid double-counting revenue."""
    sales = read_staged_sales(spark, data_dir)
    line_facts = facts.build_line_level_facts(sales, *build_dimension_keys(sales))
    fact_count, line_count = map_concurrently(
        spark, DataFrame.count, [line_facts, sales]
    )
    if fact_count != line_count:
        raise RuntimeError(f"{line_count} staged lines gave {fact_count} fact rows")
    return create_scratch_warehouse(spark).save("fact_sales_one_per_line", line_facts)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly line and customer counts, units, revenue and month-over-month growth."""
    return _build_report_from_unkeyed_facts(spark, data_dir, models.MONTHLY_REVENUE)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every day in the trend window, with a 7-day moving average of revenue."""
    return _build_report_from_unkeyed_facts(spark, data_dir, models.DAILY_SALES_TREND)


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by garment size, with each size's share of revenue and units."""
    return _build_report_from_unkeyed_facts(spark, data_dir, models.SIZE_DISTRIBUTION)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by revenue and by units, with their stock status."""
    return _build_and_read(spark, data_dir, models.TOP_PRODUCTS, models.DIM_PRODUCT)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by revenue, with tier, recency, frequency and monetary value."""
    return _build_and_read(
        spark, data_dir, models.CUSTOMER_SEGMENTS, models.DIM_CUSTOMER
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eleven models and report each one's row count and revenue, read via the catalog."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)

    def summarise_model(model: Model) -> tuple:
        model_type = "table" if isinstance(model, Table) else "view"
        return (
            model.name,
            model.namespace,
            model_type,
            *compute_control_totals(warehouse.read_published(model)),
        )

    columns = {
        "model": "string",
        "namespace": "string",
        "materialized": "string",
    } | CONTROL_COLUMNS
    return create_small_dataframe(
        spark, map_concurrently(spark, summarise_model, models.MODELS), columns
    )


def _build_and_read(
    spark: SparkSession, data_dir: str, model: Model, *inputs: Model
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, [*inputs, model])
    return warehouse.read_published(model)


def _build_report_from_unkeyed_facts(
    spark: SparkSession, data_dir: str, report: View
) -> DataFrame:
    unkeyed_report = replace(report, inputs={"facts": models.UNKEYED_FACTS})
    return _build_and_read(spark, data_dir, unkeyed_report, models.SHARED_SKUS)
