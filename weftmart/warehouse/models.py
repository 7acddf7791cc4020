"""Warehouse model definitions and their dependencies."""

from pyspark.sql import SparkSession

from weftmart.schemas import (
    RAW,
    SALES_TRANSACTIONS,
    STAGING,
    STOCK_INVENTORY,
    WAREHOUSE,
)
from weftmart.sources.datasets import resolve_table_path
from weftmart.sources.monthly_tables import RAW_PARTITION_SPEC, DatePartitionSpec
from weftmart.sources.scratch import new_scratch_folder
from weftmart.warehouse import dimensions, facts, reports, staging
from weftmart.warehouse.store import Table, View, Warehouse

RAW_SALES = Table(
    RAW, "sales_transactions", SALES_TRANSACTIONS, dating=RAW_PARTITION_SPEC
)
RAW_STOCK = Table(RAW, "stock_inventory", STOCK_INVENTORY, dating=RAW_PARTITION_SPEC)

STG_SALES = View(
    STAGING,
    "stg_sales",
    staging.SALES_VIEW,
    staging.FULL_SALES_VIEW,
    inputs={"raw": RAW_SALES},
)
STG_STOCK = View(STAGING, "stg_stock", staging.STOCK_VIEW, inputs={"raw": RAW_STOCK})

DIM_DATE = Table(
    WAREHOUSE,
    "dim_date",
    dimensions.DATE_COLUMNS,
    compute=lambda: dimensions.dim_date(SparkSession.active()),
)
DIM_CUSTOMER = Table(
    WAREHOUSE,
    "dim_customer",
    dimensions.CUSTOMER_COLUMNS,
    compute=dimensions.dim_customer,
    bookkeeping=dimensions.CUSTOMER_INTERNAL_COLUMNS,
    inputs={"sales": STG_SALES},
)
DIM_PRODUCT = Table(
    WAREHOUSE,
    "dim_product",
    dimensions.PRODUCT_COLUMNS,
    compute=dimensions.dim_product,
    bookkeeping=dimensions.PRODUCT_INTERNAL_COLUMNS,
    inputs={"sales": STG_SALES, "stock": STG_STOCK},
)
FACT_SALES = Table(
    WAREHOUSE,
    "fact_sales",
    facts.FACT_COLUMNS,
    compute=facts.fact_sales,
    bookkeeping=facts.FACT_INTERNAL_COLUMNS,
    dating=DatePartitionSpec("sale_date", "sale_id", in_order=True),
    inputs={"sales": STG_SALES, "customers": DIM_CUSTOMER, "products": DIM_PRODUCT},
)

MONTHLY_REVENUE = View(
    WAREHOUSE,
    "monthly_revenue",
    reports.MONTHLY_REVENUE_VIEW,
    inputs={"facts": FACT_SALES},
)
DAILY_SALES_TREND = View(
    WAREHOUSE,
    "daily_sales_trend",
    reports.daily_sales_trend_view(),
    inputs={"facts": FACT_SALES},
)
TOP_PRODUCTS = View(
    WAREHOUSE,
    "top_products",
    reports.TOP_PRODUCTS_VIEW,
    inputs={"products": DIM_PRODUCT},
)
CUSTOMER_SEGMENTS = View(
    WAREHOUSE,
    "customer_segments",
    reports.CUSTOMER_SEGMENTS_VIEW,
    inputs={"customers": DIM_CUSTOMER},
)
SIZE_DISTRIBUTION = View(
    WAREHOUSE,
    "size_distribution",
    reports.SIZE_DISTRIBUTION_VIEW,
    inputs={"facts": FACT_SALES},
)

# Used in place of FACT_SALES to run a single report without building the star schema.
SHARED_SKUS = Table(
    STAGING,
    "shared_skus",
    facts.SHARED_SKU_COLUMNS,
    compute=facts.shared_skus,
    inputs={"sales": STG_SALES},
)
UNKEYED_FACTS = View(
    STAGING,
    "unkeyed_facts",
    facts.UNKEYED_FACTS_VIEW,
    inputs={"sales": STG_SALES, "shared": SHARED_SKUS},
)

RAW_TABLES = (RAW_SALES, RAW_STOCK)
LAYERS = {
    "staging": (STG_SALES, STG_STOCK),
    "marts": (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES),
    "analytics": (
        MONTHLY_REVENUE,
        DAILY_SALES_TREND,
        TOP_PRODUCTS,
        CUSTOMER_SEGMENTS,
        SIZE_DISTRIBUTION,
    ),
}
MODELS = tuple(model for layer in LAYERS.values() for model in layer)
DATASETS = {model.name: model for model in (*RAW_TABLES, *MODELS)}


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None
) -> Warehouse:
    """Create a warehouse in scratch storage, seeding its raw tables from ``data_dir`` if given."""
    seeds = {
        table: resolve_table_path(spark, data_dir, table.name)
        for table in RAW_TABLES
        if data_dir
    }
    return Warehouse(
        spark, new_scratch_folder(spark, "warehouse").path, seeds, scratch=True
    )
