"""Extend the stored star schema after an incremental load, preserving surrogate keys.

Each table processes the staged lines after its own date watermark and is updated atomically, so an
update can be rerun or resumed after an interruption without double-counting. Corrections to dates
that a table already covers are handled by ``star_corrections``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from weftmart.operators.ordering import nulls_last, add_row_numbers
from weftmart.plans.loading import is_after_watermark
from weftmart.schemas import STAGING
from weftmart.session import map_concurrently
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.warehouse import dimensions, facts
from weftmart.warehouse.models import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    RAW_SALES,
    RAW_STOCK,
)
from weftmart.warehouse.staging import stage_sales, stage_stock
from weftmart.warehouse.store import Table, Warehouse

AggregationRules = Mapping[str, Callable[[str], Column]]

# Rules for merging existing and new totals. Active days are additive because all new dates are
# after the watermark.
_CUSTOMER_AGGREGATIONS: AggregationRules = {
    "first_purchase_date": F.min,
    "last_purchase_date": F.max,
    "total_active_days": F.sum,
    "total_line_items": F.sum,
    "total_units_purchased": F.sum,
    "total_revenue": F.sum,
    "billed_lines": F.sum,
    "previous_tier": F.max,
}
_PRODUCT_AGGREGATIONS: AggregationRules = {
    "times_sold": F.sum,
    "total_units_sold": F.sum,
    "total_revenue": F.sum,
    "price_sum": F.sum,
    "priced_lines": F.sum,
    "min_unit_price": F.min,
    "max_unit_price": F.max,
    "first_sale_date": F.min,
    "last_sale_date": F.max,
}
_STOCK_AGGREGATIONS: AggregationRules = {
    "total_stock": F.sum,
    "stock_records": F.sum,
    "max_stock_level": F.max,
    "last_stock_date": F.max,
}

STOCK_TOTALS = Table(
    STAGING,
    "stock_totals",
    {
        "sku": "string",
        "total_stock": "bigint",
        "stock_records": "bigint",
        "max_stock_level": "int",
        "last_stock_date": "date",
        "raw_version": "int",
    },
)


@temporary_storage()
def extend_star(warehouse: Warehouse) -> DataFrame:
    """Apply new raw rows to both dimensions, then the fact table, and return the new fact rows."""
    new_lines = read_unprocessed_lines(warehouse)
    watermarks = warehouse.stored(FACT_SALES).marks()
    merge_fns = [merge_customers, merge_products]
    map_concurrently(
        warehouse.spark, lambda merge: merge(warehouse, new_lines), merge_fns
    )

    products = warehouse.read(DIM_PRODUCT, bookkeeping=True)
    new_facts = facts.fact_sales(
        new_lines, warehouse.read(DIM_CUSTOMER), products, watermarks.last_id
    )
    warehouse.append(FACT_SALES, new_facts)
    return warehouse.stored(FACT_SALES).after(watermarks.last_date)


def read_unprocessed_lines(warehouse: Warehouse) -> DataFrame:
    """Return staged lines after the fact table's watermark, pruning earlier raw partitions."""
    watermark = warehouse.existing(FACT_SALES).marks().last_date
    return stage_sales(warehouse.existing(RAW_SALES).after(watermark), bookkeeping=True)


def refresh_stock_totals(warehouse: Warehouse) -> DataFrame:
    """Merge newly loaded days into the stored per-SKU stock totals and return the result.

    A full load creates a new version of the raw table, which rebuilds the totals from scratch.
    """
    raw = warehouse.existing(RAW_STOCK)
    existing = (
        warehouse.stored(STOCK_TOTALS)
        .read()
        .filter(col("raw_version") == raw.version())
    )
    new_stock = stage_stock(
        raw.after(existing.agg(F.max("last_stock_date")).first()[0])
    )
    combined = existing.unionByName(
        dimensions.stock_totals(new_stock), allowMissingColumns=True
    )
    totals = combined.groupBy("sku").agg(*_build_aggregations(_STOCK_AGGREGATIONS))
    warehouse.replace(
        STOCK_TOTALS, totals.withColumn("raw_version", lit(raw.version()))
    )
    return warehouse.read(STOCK_TOTALS)


@temporary_storage()
def merge_customers(warehouse: Warehouse, sales: DataFrame) -> None:
    """Merge new staged lines into the customer dimension, recording each customer's prior tier."""
    existing = warehouse.read(DIM_CUSTOMER, bookkeeping=True)
    new_lines, max_key = _get_new_lines_and_max_key(
        sales, existing, "last_purchase_date", "customer_key"
    )
    if new_lines.isEmpty():
        return
    totals = existing.withColumn("previous_tier", col("customer_tier")).unionByName(
        dimensions.customer_totals(new_lines), allowMissingColumns=True
    )
    merged = _merge_totals(
        totals,
        dimensions.CUSTOMER_GRAIN,
        _CUSTOMER_AGGREGATIONS,
        "customer_key",
        max_key,
    )
    warehouse.replace(DIM_CUSTOMER, dimensions.add_customer_attributes(merged))


@temporary_storage()
def merge_products(warehouse: Warehouse, sales: DataFrame) -> None:
    """Merge new staged lines into the product dimension and refresh its stock metrics."""
    existing = warehouse.read(DIM_PRODUCT, bookkeeping=True)
    new_lines, max_key = _get_new_lines_and_max_key(
        sales, existing, "last_sale_date", "product_key"
    )
    totals = existing.unionByName(
        dimensions.product_totals(new_lines), allowMissingColumns=True
    )
    merged = _merge_totals(
        totals, dimensions.PRODUCT_GRAIN, _PRODUCT_AGGREGATIONS, "product_key", max_key
    )
    enriched = dimensions.add_product_attributes(
        merged, refresh_stock_totals(warehouse)
    )
    warehouse.replace(DIM_PRODUCT, enriched)


def assign_surrogate_keys(
    members: DataFrame, grain: Sequence[str], key_col: str, max_key: int
) -> DataFrame:
    """Fill null ``key_col`` values with sequential keys after ``max_key``, ordered by ``grain``."""
    is_new = col(key_col).isNull()
    new_members = add_row_numbers(
        members.filter(is_new), nulls_last(*grain), key_col, max_key
    )
    return members.filter(~is_new).unionByName(new_members)


def _get_new_lines_and_max_key(
    sales: DataFrame, existing: DataFrame, date_col: str, key_col: str
) -> tuple[DataFrame, int]:
    """Return the lines after the dimension's latest ``date_col``, and its maximum ``key_col``."""
    watermark, max_key = existing.agg(F.max(date_col), F.max(key_col)).first()
    return sales.filter(is_after_watermark(watermark)), max_key or 0


def _merge_totals(
    totals: DataFrame,
    grain: Sequence[str],
    rules: AggregationRules,
    key_col: str,
    max_key: int,
) -> DataFrame:
    """Aggregate by ``grain``, preserving existing keys and assigning new ones after ``max_key``."""
    members = materialize(
        totals.groupBy(*grain).agg(
            F.max(key_col).alias(key_col), *_build_aggregations(rules)
        )
    )
    return assign_surrogate_keys(members, grain, key_col, max_key)


def _build_aggregations(rules: AggregationRules) -> list[Column]:
    return [aggregate_fn(name).alias(name) for name, aggregate_fn in rules.items()]
