"""Date, customer and product dimensions.

The customer and product dimensions are built in three steps: compute mergeable aggregates, assign
sequential surrogate keys, then derive metrics and labels from the aggregates. Incremental updates
reuse the first and last steps.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, date_diff, expr

from weftmart.functions.amounts import ratio
from weftmart.functions.dates import CALENDAR_END, CALENDAR_START
from weftmart.functions.labels import customer_tier, size_label, stock_status
from weftmart.operators.joins import lookup
from weftmart.operators.ordering import nulls_last, add_row_numbers
from weftmart.operators.periods import date_spine
from weftmart.schemas import AMOUNT, TOTAL
from weftmart.session import map_concurrently

# Natural key columns of each dimension, in the sort order used to assign surrogate keys.
CUSTOMER_GRAIN = ("customer_name",)
PRODUCT_GRAIN = ("style", "sku", "staged_size")

# Data type and SQL expression for each calendar column. Full month and day names are padded to nine
# characters, weeks are ISO weeks, Sunday is day 0, and the fiscal year is the calendar year.
_CALENDAR_COLUMN_SPECS = {
    "date_key": ("int", "date_format(full_date, 'yyyyMMdd')"),
    "full_date": ("date", "full_date"),
    "year": ("int", "year(full_date)"),
    "quarter": ("int", "quarter(full_date)"),
    "month_num": ("int", "month(full_date)"),
    "month_name": ("string", "rpad(date_format(full_date, 'MMMM'), 9)"),
    "month_short": ("string", "date_format(full_date, 'MMM')"),
    "year_month": ("string", "date_format(full_date, 'yyyy-MM')"),
    "week_of_year": ("int", "weekofyear(full_date)"),
    "day_of_week": ("int", "dayofweek(full_date) - 1"),
    "day_name": ("string", "rpad(date_format(full_date, 'EEEE'), 9)"),
    "day_short": ("string", "date_format(full_date, 'EEE')"),
    "day_of_month": ("int", "day(full_date)"),
    "day_of_year": ("int", "dayofyear(full_date)"),
    "is_weekend": ("boolean", "weekday(full_date) >= 5"),
    "is_weekday": ("boolean", "weekday(full_date) < 5"),
    "fiscal_year": ("int", "year(full_date)"),
    "fiscal_quarter": ("int", "quarter(full_date)"),
}
DATE_COLUMNS = {name: dtype for name, (dtype, _) in _CALENDAR_COLUMN_SPECS.items()}

CUSTOMER_COLUMNS = {
    "customer_key": "bigint",
    "customer_name": "string",
    "first_purchase_date": "date",
    "last_purchase_date": "date",
    "total_active_days": "bigint",
    "total_line_items": "bigint",
    "total_units_purchased": TOTAL,
    "total_revenue": TOTAL,
    "avg_order_line_value": AMOUNT,
    "days_since_last_purchase": "int",
    "customer_tier": "string",
}
CUSTOMER_INTERNAL_COLUMNS = {"billed_lines": "bigint", "previous_tier": "string"}

PRODUCT_COLUMNS = {
    "product_key": "bigint",
    "sku": "string",
    "style": "string",
    "size": "string",
    "times_sold": "bigint",
    "total_units_sold": TOTAL,
    "total_revenue": TOTAL,
    "avg_unit_price": AMOUNT,
    "min_unit_price": AMOUNT,
    "max_unit_price": AMOUNT,
    "first_sale_date": "date",
    "last_sale_date": "date",
    "total_stock": "bigint",
    "avg_stock_level": AMOUNT,
    "max_stock_level": "int",
    "stock_status": "string",
}
PRODUCT_INTERNAL_COLUMNS = {
    "staged_size": "string",
    "price_sum": TOTAL,
    "priced_lines": "bigint",
}


def dim_date(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    return add_calendar_attributes(date_spine(spark, start_date, end_date))


def add_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the calendar columns from ``full_date``, keeping any other columns after them."""
    calendar_exprs = (
        f"CAST({sql} AS {dtype}) AS {name}"
        for name, (dtype, sql) in _CALENDAR_COLUMN_SPECS.items()
    )
    return dates.selectExpr(*calendar_exprs, *dates.drop("full_date").columns)


def dim_customer(sales: DataFrame) -> DataFrame:
    """Build one row per staged customer name, with lifetime metrics, recency and a revenue tier."""
    keyed = add_row_numbers(
        customer_totals(sales), nulls_last(*CUSTOMER_GRAIN), "customer_key"
    )
    return add_customer_attributes(keyed).withColumn(
        "previous_tier", col("customer_tier")
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by customer.

    Distinct active days are counted with a bitmask, so partial aggregates are shuffled once per
    64-day bucket instead of once per day.
    """
    epoch_day = "unix_date(transaction_date)"
    buckets = sales.groupBy(*CUSTOMER_GRAIN, expr(f"shiftright({epoch_day}, 6)")).agg(
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        expr(f"bit_or(shiftleft(1L, {epoch_day} & 63))").alias("days"),
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("revenue"),
        count("gross_amount").alias("billed"),
    )
    return buckets.groupBy(*CUSTOMER_GRAIN).agg(
        F.min("first_day").alias("first_purchase_date"),
        F.max("last_day").alias("last_purchase_date"),
        F.sum(bit_count("days")).alias("total_active_days"),
        F.sum("lines").alias("total_line_items"),
        F.sum("units")
        .cast(buckets.schema["units"].dataType)
        .alias("total_units_purchased"),
        F.sum("revenue")
        .cast(buckets.schema["revenue"].dataType)
        .alias("total_revenue"),
        F.sum("billed").alias("billed_lines"),
    )


def add_customer_attributes(totals: DataFrame) -> DataFrame:
    """Add average line value, tier, and recency relative to the latest purchase by any customer."""
    as_of_date = totals.agg(F.max("last_purchase_date")).scalar()
    return totals.withColumns(
        {
            "avg_order_line_value": ratio("total_revenue", "billed_lines", AMOUNT),
            "days_since_last_purchase": date_diff(as_of_date, "last_purchase_date"),
            "customer_tier": customer_tier(col("total_revenue")),
        }
    )


def dim_product(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Build one row per SKU, style and size sold, with sales and stock metrics."""
    keyed = add_row_numbers(
        product_totals(sales), nulls_last(*PRODUCT_GRAIN), "product_key"
    )
    return add_product_attributes(keyed, stock_totals(stock))


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales lines by product."""
    return (
        _get_product_lines(sales)
        .groupBy(*PRODUCT_GRAIN)
        .agg(
            count("*").alias("times_sold"),
            F.sum("quantity").cast(TOTAL).alias("total_units_sold"),
            F.sum("gross_amount").alias("total_revenue"),
            F.sum("unit_price").alias("price_sum"),
            count("unit_price").alias("priced_lines"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            F.min("transaction_date").alias("first_sale_date"),
            F.max("transaction_date").alias("last_sale_date"),
        )
    )


def stock_totals(stock: DataFrame) -> DataFrame:
    """Aggregate stock records by SKU."""
    return stock.groupBy("sku").agg(
        F.sum("stock_level").alias("total_stock"),
        count("stock_level").alias("stock_records"),
        F.max("stock_level").alias("max_stock_level"),
        F.max("transaction_date").alias("last_stock_date"),
    )


def add_product_attributes(totals: DataFrame, stock: DataFrame) -> DataFrame:
    """Add the size label, average unit price and SKU-level metrics from ``stock_totals``.

    ``total_stock`` sums the stock level over all records for the SKU, so it is not the stock on
    hand; see ``analytics.stock`` for that.
    """
    avg_stock_level = ratio("total_stock", "stock_records", AMOUNT).alias(
        "avg_stock_level"
    )
    stock_metrics = stock.select(
        "sku", "total_stock", avg_stock_level, "max_stock_level"
    )
    joined = lookup(totals, stock_metrics, ["sku"]).fillna(
        0, stock_metrics.drop("sku").columns
    )
    return joined.withColumns(
        {
            "size": size_label("staged_size"),
            "avg_unit_price": ratio("price_sum", "priced_lines", AMOUNT),
            "stock_status": stock_status(col("total_stock")),
        }
    )


def customer_keys(sales: DataFrame) -> DataFrame:
    """Return only the customer names and surrogate keys of ``dim_customer``."""
    names = sales.select(*CUSTOMER_GRAIN).distinct()
    return add_row_numbers(names, nulls_last(*CUSTOMER_GRAIN), "customer_key")


def get_distinct_products(sales: DataFrame) -> DataFrame:
    """Return the distinct natural keys of ``dim_product``."""
    return _get_product_lines(sales).select(*PRODUCT_GRAIN).distinct()


def product_keys(sales: DataFrame) -> DataFrame:
    """Return the natural and surrogate keys of ``dim_product``, which do not depend on stock."""
    return add_row_numbers(
        get_distinct_products(sales), nulls_last(*PRODUCT_GRAIN), "product_key"
    )


def build_dimension_keys(sales: DataFrame) -> list[DataFrame]:
    """Build the customer and product key lookups, the only dimension data a fact table needs."""
    key_builders = [customer_keys, product_keys]
    return map_concurrently(
        sales.sparkSession, lambda build_keys: build_keys(sales), key_builders
    )


def _get_product_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(col("sku").isNotNull()).withColumnRenamed("size", "staged_size")
