"""Named analytics queries for revenue, customers, products, prices and stock."""

from pyspark.sql import DataFrame, SparkSession

from weftmart.analytics import (
    customers,
    estimates,
    prices,
    products,
    returns,
    revenue,
    stock,
)
from weftmart.sources.datasets import read_table
from weftmart.warehouse.facts import unkeyed_facts
from weftmart.warehouse.models import create_scratch_warehouse
from weftmart.warehouse.staging import read_staged_sales, read_staged_stock


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary KPIs from the fact table rows."""
    return revenue.summary_kpis(unkeyed_facts(read_staged_sales(spark, data_dir)))


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with each day's line count, units and revenue."""
    return revenue.sales_calendar(read_staged_sales(spark, data_dir))


def period_spine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled weekly, monthly and quarterly sales series over the full history."""
    return revenue.period_totals(read_staged_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, customer tier and size, with all subtotals."""
    return revenue.sales_cube(read_staged_sales(spark, data_dir))


def discount_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rebates and surcharges by month and customer tier."""
    return revenue.discounts_by_tier(read_staged_sales(spark, data_dir))


def tier_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and total revenue per tier."""
    return customers.tier_histogram(read_staged_sales(spark, data_dir))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's SCD Type 2 tier history and save it as a warehouse table."""
    history = customers.tier_history(read_staged_sales(spark, data_dir))
    return create_scratch_warehouse(spark).save("customer_tier_history", history)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5."""
    return customers.rfm_scores(read_staged_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first-purchase month."""
    return customers.cohort_retention(read_staged_sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue changes by new, returning, continuing and lapsed customers."""
    return customers.revenue_bridge(read_staged_sales(spark, data_dir))


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelt customer names and assign each cluster a canonical name."""
    return customers.name_clusters(read_staged_sales(spark, data_dir))


def top_eight_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight products by revenue, with their stock status."""
    return products.top_products(*_load_sales_and_stock(spark, data_dir), places=8)


def top_styles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return styles in each month's top ten revenue ranks, with their previous month's rank."""
    return products.best_styles_by_month(read_staged_sales(spark, data_dir), ranks=10)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs as A, B or C by cumulative share of revenue."""
    return products.abc_classes(read_staged_sales(spark, data_dir))


def style_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-filled daily trend and seven-day moving average for each style."""
    return products.style_trends(read_staged_sales(spark, data_dir))


def style_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find style pairs with same-day purchases by at least three customers."""
    return products.style_pairs(read_staged_sales(spark, data_dir), min_customers=3)


def style_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group style codes that are connected by shared SKUs."""
    return products.style_families(*_load_sales_and_stock(spark, data_dir))


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price history as validity periods."""
    return prices.price_history(read_staged_sales(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's daily units in the weeks before and after each price change."""
    return prices.price_change_effects(read_staged_sales(spark, data_dir))


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returned units to their original sales and compute the revenue to reverse."""
    return returns.match_returns(read_table(spark, data_dir, "sales_transactions"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines priced far from their SKU's median, such as decimal point errors."""
    return prices.price_outliers(read_staged_sales(spark, data_dir))


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end stock on hand per SKU and save it as a warehouse table."""
    levels = stock.month_end_stock(read_staged_stock(spark, data_dir))
    return create_scratch_warehouse(spark).save("month_end_stock", levels)


def stock_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with its SKU's stock level as of the sale date."""
    return stock.stock_at_sale(*_load_sales_and_stock(spark, data_dir))


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per SKU at its recent sales rate."""
    return stock.stock_cover(*_load_sales_and_stock(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stockout periods and the units sold during each."""
    return stock.stockout_spells(*_load_sales_and_stock(spark, data_dir))


def broken_size_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find styles with some sizes out of stock, and those sizes' share of units sold."""
    return stock.broken_size_runs(*_load_sales_and_stock(spark, data_dir))


def sales_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quantities between the sales and stock tables, summarised by month."""
    return stock.reconcile_with_sales(*_load_sales_and_stock(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer and SKU counts by month, year and overall from stored monthly sketches."""
    sketches = estimates.monthly_sketches(read_staged_sales(spark, data_dir))
    return estimates.estimate_active_counts(
        create_scratch_warehouse(spark).save("monthly_sketches", sketches)
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of line value per size."""
    return estimates.line_value_quantiles(read_staged_sales(spark, data_dir))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently sold SKUs, with bounded-error count estimates."""
    return estimates.frequent_skus(read_staged_sales(spark, data_dir))


def _load_sales_and_stock(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_staged_sales(spark, data_dir), read_staged_stock(spark, data_dir)
