"""Running aggregates over streams of raw rows.

Rows can arrive years late and none may be dropped, so there is no watermark. The state store holds
one row per result row, and each batch is partially aggregated per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size

from weftmart.analytics.stock import RECORD_ORDER, filter_stock_level_records
from weftmart.functions.amounts import total
from weftmart.functions.labels import customer_tier, size_label, stock_status
from weftmart.operators.versions import keep_last
from weftmart.sources.folders import Folder
from weftmart.streaming.sinks import StreamJob, create_upsert_job
from weftmart.warehouse.staging import stage_sales, stage_stock


def daily_revenue(raw_sales: DataFrame, folder: Folder) -> StreamJob:
    """Aggregate line count, units and revenue by sale date and size."""
    totals_df = (
        stage_sales(raw_sales)
        .groupBy(col("transaction_date").alias("sale_date"), size_label().alias("size"))
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("gross_amount").alias("revenue"),
        )
    )
    return create_upsert_job(totals_df, folder, ["sale_date", "size"])


def customer_tiers(raw_sales: DataFrame, folder: Folder) -> StreamJob:
    """Maintain each customer's lifetime metrics and tier.

    The ``collect_set`` state is bounded by the number of calendar days.
    """
    customer_metrics_df = (
        stage_sales(raw_sales)
        .groupBy("customer_name")
        .agg(
            F.min("transaction_date").alias("first_purchase_date"),
            F.max("transaction_date").alias("last_purchase_date"),
            size(collect_set("transaction_date"))
            .cast("bigint")
            .alias("total_active_days"),
            count("*").alias("total_line_items"),
            F.sum("gross_amount").alias("total_revenue"),
        )
        .withColumn("customer_tier", customer_tier(col("total_revenue")))
    )
    return create_upsert_job(customer_metrics_df, folder, ["customer_name"])


def stock_levels(raw_stock: DataFrame, folder: Folder) -> StreamJob:
    """Maintain each SKU's level and status from its latest record, regardless of arrival order."""
    stock_df = filter_stock_level_records(stage_stock(raw_stock))
    latest_df = keep_last(
        stock_df, ["sku"], RECORD_ORDER, record_count=count("*")
    ).select(
        "sku",
        "raw_id",
        col("transaction_date").alias("recorded_on"),
        "stock_level",
        stock_status(col("stock_level")).alias("stock_status"),
        "record_count",
    )
    return create_upsert_job(latest_df, folder, ["sku"])
