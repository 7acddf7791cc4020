"""Stock level history, stockouts and reconciliation with sales.

A SKU's daily stock level comes from its last record of the day. Records are deduplicated first, so
the size of each SKU's window partition is bounded by the date range, regardless of record count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    explode,
    last,
    lead,
    max_by,
    struct,
    trunc,
    when,
)

from weftmart.functions.amounts import coalesce_zero, ratio, total
from weftmart.functions.dates import month_key
from weftmart.functions.labels import stock_status
from weftmart.operators.joins import as_of_join, lookup
from weftmart.operators.periods import date_series, build_validity_periods
from weftmart.operators.versions import keep_last
from weftmart.schemas import STOCK_KEY

STOCK_COVER_DAYS = 28
RECORD_ORDER = ("transaction_date", "raw_id")


def filter_stock_level_records(stock: DataFrame) -> DataFrame:
    """Filter to staged records with a non-null SKU and stock level."""
    return stock.select("sku", *RECORD_ORDER, "stock_level").filter(
        col("sku").isNotNull() & col("stock_level").isNotNull()
    )


def month_end_stock(stock: DataFrame) -> DataFrame:
    """Return each SKU's month-end stock levels since its first record, forward-filling gaps."""
    records = filter_stock_level_records(stock).withColumn(
        "month", trunc("transaction_date", "month")
    )
    next_month = lead("month").over(Window.partitionBy("sku").orderBy("month"))
    final_month = records.agg(F.max("month")).scalar()
    return (
        keep_last(records, ["sku", "month"], RECORD_ORDER)
        .withColumn("until", coalesce(add_months(next_month, -1), final_month))
        .withColumn("month", explode(date_series(col("month"), col("until"), "month")))
        .select(
            "sku",
            month_key("month").alias("month_key"),
            "stock_level",
            col("transaction_date").alias("recorded_on"),
            stock_status(col("stock_level")).alias("stock_status"),
        )
    )


def stock_at_sale(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Join each sales line to its SKU's stock level as of the sale date and flag oversold lines."""
    lines = sales.select("raw_id", "sku", "transaction_date", "quantity")
    levels = _daily_stock_levels(stock).select(
        "sku",
        "transaction_date",
        col("transaction_date").alias("stock_date"),
        "stock_level",
    )
    with_stock = as_of_join(lines, levels, "sku", "transaction_date", "raw_id")
    return with_stock.withColumn("oversold", col("quantity") > col("stock_level"))


def stock_cover(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute days of stock cover per SKU from its sales rate over the last four weeks."""
    age_days = date_diff(
        sales.agg(F.max("transaction_date")).scalar(), "transaction_date"
    )
    sku_sales = (
        sales.filter(col("sku").isNotNull())
        .withColumn("recent", when(age_days < STOCK_COVER_DAYS, col("quantity")))
        .groupBy("sku")
        .agg(
            F.sum("recent").alias("units"),
            F.max("transaction_date").alias("last_sale_date"),
        )
    )
    level_record = when(
        col("stock_level").isNotNull(), struct(*RECORD_ORDER, "stock_level")
    )
    levels = (
        stock.filter(col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.max(level_record)["stock_level"].alias("stock_level"))
    )
    days_of_cover = ratio(
        f"{STOCK_COVER_DAYS}L * if(stock_level < 0, 0, stock_level)", "units"
    )
    return levels.join(sku_sales, "sku", "full").select(
        "sku",
        col("stock_level").alias("on_hand"),
        coalesce_zero("units").alias("units_28d"),
        days_of_cover.alias("days_of_cover"),
        "last_sale_date",
    )


def stockout_spells(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the periods when a SKU's stock level was zero or less, with the units sold in each."""
    date_col = "transaction_date"
    daily = _daily_stock_levels(stock).select(
        "sku", date_col, (col("stock_level") <= 0).alias("is_out")
    )
    periods = build_validity_periods(daily, "sku", date_col, "is_out").select(
        "sku",
        col("valid_from").alias(date_col),
        struct("valid_from", "valid_to", "is_out").alias("period"),
    )
    daily_sales = sales.groupBy("sku", date_col).agg(F.sum("quantity").alias("units"))
    # Forward-fill each period across the sale dates to avoid a range join.
    current_period = last("period", ignorenulls=True).over(
        Window.partitionBy("sku").orderBy(date_col)
    )
    return (
        periods.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("period", current_period)
        .filter("period.is_out")
        .groupBy("sku", "period")
        .agg(total("units").alias("units_sold"))
        .select(
            "sku",
            col("period.valid_from").alias("out_from"),
            col("period.valid_to").alias("restocked_on"),
            date_diff("period.valid_to", "period.valid_from").alias("days_out"),
            "units_sold",
        )
    )


def broken_size_runs(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Find styles with some but not all sizes out of stock, and those sizes' share of units sold.

    A size is out of stock if the latest level of each of its SKUs is zero or less. Sizes with no
    known level are excluded. These styles appear in stock in aggregate but still lose sales.
    """
    levels = keep_last(filter_stock_level_records(stock), ["sku"], RECORD_ORDER).select(
        "sku", "stock_level"
    )
    sku_sales = (
        sales.dropna(subset=["style", "size"])
        .groupBy("style", "size", "sku")
        .sum("quantity")
    )
    sizes = (
        lookup(
            sku_sales.toDF("style", "size", "sku", "units"), levels, ["sku"], "inner"
        )
        .groupBy("style", "size")
        .agg(F.sum("units").alias("units"), (F.max("stock_level") <= 0).alias("is_out"))
    )
    stockout_share = ratio(
        "100 * sum(if(is_out, units, 0))", "sum(units)", "decimal(5,2)"
    )
    return (
        sizes.groupBy("style")
        .agg(
            count("*").alias("sizes"),
            count_if("is_out").alias("sizes_out"),
            total("units").alias("units_sold"),
            stockout_share.alias("out_share_pct"),
        )
        .filter("0 < sizes_out AND sizes_out < sizes")
    )


def reconcile_with_sales(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Reconcile sales and stock quantities by date, customer and SKU, summarised by month."""

    def sum_units(df: DataFrame, output_col: str) -> DataFrame:
        with_sku = df.filter(col("sku").isNotNull())
        return with_sku.groupBy(*STOCK_KEY).agg(total("quantity").alias(output_col))

    sales_units = col("sales_units")
    stock_units = col("stock_units")
    outcome = (
        when(stock_units.isNull(), "sales_only")
        .when(sales_units.isNull(), "stock_only")
        .when(sales_units == stock_units, "equal")
        .otherwise("different")
    )
    return (
        sum_units(sales, "sales_units")
        .join(sum_units(stock, "stock_units"), list(STOCK_KEY), "full")
        .groupBy(
            month_key("transaction_date").alias("month_key"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("key_count"),
            total(sales_units).alias("sales_units"),
            total(stock_units).alias("stock_units"),
        )
    )


def _daily_stock_levels(stock: DataFrame) -> DataFrame:
    per_day = filter_stock_level_records(stock).groupBy("sku", "transaction_date")
    return per_day.agg(max_by("stock_level", "raw_id").alias("stock_level"))
