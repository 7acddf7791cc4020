"""Add contiguous ids and load timestamps to typed rows, and verify the loaded raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from weftmart.functions.dates import date_literal, utc_now
from weftmart.operators.ordering import add_row_numbers
from weftmart.sources.monthly_tables import Watermarks


def is_after_watermark(watermark: Column | date | None) -> Column:
    """Check whether a row is dated strictly after the watermark. Always true without one."""
    watermark_date = (
        watermark if isinstance(watermark, Column) else date_literal(watermark)
    )
    return watermark_date.isNull() | (col("transaction_date") > watermark_date)


def add_load_metadata(
    df: DataFrame, order: Sequence[str], last_id: int = 0
) -> DataFrame:
    """Add ``id``, continuing from ``last_id`` in the given order, and ``loaded_at``."""
    return add_row_numbers(df, order, "id", last_id).withColumn("loaded_at", utc_now())


def prepare_incremental_rows(
    watermarks: Watermarks, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the rows dated after a raw table's date watermark, with load metadata for appending.

    Rows for an already loaded date are skipped, even new ones. ``deliveries.late_rows``
    lists them and ``deliveries.merge_sales`` upserts them.
    """
    return add_load_metadata(
        df.filter(is_after_watermark(watermarks.last_date)), order, watermarks.last_id
    )


def verify_load(sales_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Summarize both raw tables in one row: row counts, date ranges, distinct customers and SKUs."""
    transaction_date = col("transaction_date")
    is_sale = col("is_sale")
    tagged_sales_df = sales_df.select(
        transaction_date, "customer_name", "sku", lit(True).alias("is_sale")
    )
    tagged_stock_df = stock_df.select(transaction_date, lit(False).alias("is_sale"))
    return tagged_sales_df.unionByName(tagged_stock_df, allowMissingColumns=True).agg(
        count_if(is_sale).alias("sales_count"),
        count_if(~is_sale).alias("stock_count"),
        F.min(when(is_sale, transaction_date)).alias("sales_first_date"),
        F.max(when(is_sale, transaction_date)).alias("sales_last_date"),
        F.min(when(~is_sale, transaction_date)).alias("stock_first_date"),
        F.max(when(~is_sale, transaction_date)).alias("stock_last_date"),
        count_distinct("customer_name").alias("unique_customers"),
        count_distinct("sku").alias("unique_skus"),
    )
