"""Staging layer: filter out invalid raw rows and standardise names and codes.

Rows are not deduplicated. The transformations are defined as SQL fragments so that catalog views,
batch DataFrames and streams all share the same logic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weftmart.schemas import LINE_AMOUNTS
from weftmart.sources.datasets import read_table

VALID_STOCK = "transaction_date IS NOT NULL AND customer_name IS NOT NULL"
VALID_SALE = f"{VALID_STOCK} AND quantity > 0"

_PERIOD_COLUMNS = (
    "transaction_date",
    "date_format(transaction_date, 'yyyy-MM') AS month_key",
    "month_year",
)


def standardise_text_sql(expr: str) -> str:
    """Return SQL that trims and uppercases a string expression."""
    return f"upper(trim({expr}))"


def standardise_columns_sql(*columns: str) -> list[str]:
    """Return SQL expressions that standardise each string column, keeping its name."""
    return [f"{standardise_text_sql(name)} AS {name}" for name in columns]


def _hash_key_sql(id_column: str, name_column: str, sku_column: str) -> str:
    values = f"string({id_column}), string(transaction_date), {name_column}, nvl({sku_column}, '')"
    return f"md5(concat_ws('|', {values}))"


# Internal columns holding the raw customer name and SKU, and the SQL that recomputes the hash key
# once those values have been restored to their original columns.
SALES_INTERNAL_COLUMNS = {"stored_name": "customer_name", "stored_sku": "sku"}
RESTORED_TRANSACTION_ID = _hash_key_sql("raw_id", *SALES_INTERNAL_COLUMNS.values())

_SALES_COLUMNS = (
    "id AS raw_id",
    # Hash the raw values so that the key traces back to exactly one raw row.
    f"{_hash_key_sql('id', 'customer_name', 'sku')} AS transaction_id",
    *_PERIOD_COLUMNS,
    *standardise_columns_sql("customer_name", "style", "sku", "size"),
    *LINE_AMOUNTS,
    "loaded_at",
)
_ALL_SALES_COLUMNS = (
    *_SALES_COLUMNS,
    *(f"{name} AS {alias}" for alias, name in SALES_INTERNAL_COLUMNS.items()),
)
_STOCK_COLUMNS = (
    "id AS raw_id",
    *_PERIOD_COLUMNS,
    *standardise_columns_sql("customer_name", "style", "sku"),
    *LINE_AMOUNTS,
    "stock AS stock_level",
    "loaded_at",
)

SALES_VIEW = f"SELECT {', '.join(_SALES_COLUMNS)} FROM {{raw}} WHERE {VALID_SALE}"
FULL_SALES_VIEW = (
    f"SELECT {', '.join(_ALL_SALES_COLUMNS)} FROM {{raw}} WHERE {VALID_SALE}"
)
STOCK_VIEW = f"SELECT {', '.join(_STOCK_COLUMNS)} FROM {{raw}} WHERE {VALID_STOCK}"


def stage_sales(raw_sales: DataFrame, bookkeeping: bool = False) -> DataFrame:
    """Stage the sales lines that have a date, a customer and a positive quantity."""
    columns = _ALL_SALES_COLUMNS if bookkeeping else _SALES_COLUMNS
    return raw_sales.filter(VALID_SALE).selectExpr(*columns)


def stage_stock(raw_stock: DataFrame) -> DataFrame:
    """Stage the stock records that have a date and a customer, regardless of quantity."""
    return raw_stock.filter(VALID_STOCK).selectExpr(*_STOCK_COLUMNS)


def stage_pending(pending_sales: DataFrame) -> DataFrame:
    """Stage incoming lines that have not been loaded yet, using ``pending_id`` as ``raw_id``."""
    placeholders = {
        "id": col("pending_id"),
        "loaded_at": lit(None).cast("timestamp_ntz"),
    }
    return stage_sales(pending_sales.withColumns(placeholders))


def read_staged_sales(
    spark: SparkSession, data_dir: str, bookkeeping: bool = False
) -> DataFrame:
    """Read and stage the sales lines in ``data_dir``."""
    return stage_sales(read_table(spark, data_dir, "sales_transactions"), bookkeeping)


def read_staged_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the stock records in ``data_dir``."""
    return stage_stock(read_table(spark, data_dir, "stock_inventory"))
