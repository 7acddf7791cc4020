"""Joins of streaming sales lines to stored dimensions and to streaming stock records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weftmart.functions.dates import date_key
from weftmart.functions.labels import size_label
from weftmart.operators.joins import salted_lookup, tiled_join
from weftmart.operators.periods import collect_distinct_days
from weftmart.operators.versions import keep_first
from weftmart.schemas import AMOUNT, QUANTITY, STOCK_KEY
from weftmart.sources.folders import Folder
from weftmart.sources.monthly_tables import DatePartitionSpec, MonthlyTable
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.sources.tables import StoredTable
from weftmart.streaming.sinks import StreamJob, append_batch
from weftmart.warehouse.staging import stage_pending, stage_sales, stage_stock

_ENRICHED_COLUMNS = {
    "pending_id": "bigint",
    "date_key": "int",
    "customer_key": "bigint",
    "customer_tier": "string",
    "product_key": "bigint",
    "stock_status": "string",
    "gross_amount": AMOUNT,
}
_PAIR_COLUMNS = {
    "sales_id": "bigint",
    "stock_id": "bigint",
    "transaction_date": "date",
    "sku": "string",
    "quantity": QUANTITY,
    "stock_level": "int",
    "oversold": "boolean",
}


def enrich_deliveries(
    pending_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    folder: Folder,
) -> StreamJob:
    """Append each valid sales line once with its dimension keys, which are null when unmatched.

    If several products match the line's SKU and size, the lowest product key is used.
    """
    customer_lookup_df = customers_df.select(
        "customer_name", "customer_key", "customer_tier"
    )
    product_status_df = products_df.select("sku", "size", "product_key", "stock_status")
    product_lookup_df = materialize(
        keep_first(product_status_df, ["sku", "size"], ["product_key"])
    )
    table = StoredTable(folder / "table", _ENRICHED_COLUMNS)

    @temporary_storage()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = materialize(batch_df)
        with_customer_df = salted_lookup(
            sales_df, customer_lookup_df, ["customer_name"], "pending_id"
        )
        enriched_df = salted_lookup(
            with_customer_df, product_lookup_df, ["sku", "size"], "pending_id", sales_df
        )
        append_batch(table, enriched_df, batch_id)

    staged_df = stage_pending(pending_df).select(
        col("raw_id").alias("pending_id"),
        date_key("transaction_date").alias("date_key"),
        "customer_name",
        "sku",
        size_label().alias("size"),
        "gross_amount",
    )
    return StreamJob(staged_df, folder, write_batch, table.read)


def match_sales_with_stock(
    raw_sales: DataFrame, raw_stock: DataFrame, folder: Folder
) -> StreamJob:
    """Join sales lines to stock records on date, customer and SKU, and append each matched pair.

    A match can arrive arbitrarily late, so a stream-stream join could never evict state, and it
    would hold a hot key in a single state partition. Earlier rows are stored in a history table
    instead. Each batch reads only its own dates from it, and a tiled join handles skewed keys.
    """
    sales_df = stage_sales(raw_sales).selectExpr(
        "raw_id AS sales_id", *STOCK_KEY, "quantity"
    )
    stock_df = stage_stock(raw_stock).selectExpr(
        "raw_id AS stock_id", *STOCK_KEY, "stock_level"
    )
    combined_df = sales_df.unionByName(stock_df, allowMissingColumns=True).filter(
        col("sku").isNotNull()
    )
    history_table = MonthlyTable(
        folder / "seen",
        dict(combined_df.dtypes),
        DatePartitionSpec("transaction_date", "sales_id"),
    )
    pairs_table = StoredTable(folder / "pairs", _PAIR_COLUMNS)

    @temporary_storage()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(batch_df)
        history_df = history_table.on_days(
            collect_distinct_days(new_df, "transaction_date")
        )
        # Commit the pairs before the history, so a retry can't append duplicate pairs.
        append_batch(
            pairs_table,
            _join_sales_to_stock(new_df, history_df.union(new_df)).union(
                _join_sales_to_stock(history_df, new_df)
            ),
            batch_id,
        )
        append_batch(history_table, new_df, batch_id)

    return StreamJob(combined_df, folder, write_batch, pairs_table.read)


def _join_sales_to_stock(
    sales_source_df: DataFrame, stock_source_df: DataFrame
) -> DataFrame:
    sales_df = sales_source_df.filter(col("sales_id").isNotNull()).drop(
        "stock_id", "stock_level"
    )
    stock_df = stock_source_df.filter(col("stock_id").isNotNull()).drop(
        "sales_id", "quantity"
    )
    is_oversold = col("quantity") > col("stock_level")
    joined_df = tiled_join(sales_df, stock_df, STOCK_KEY, "sales_id", "stock_id")
    return joined_df.withColumn("oversold", is_oversold)
