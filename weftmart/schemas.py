"""Namespaces and explicit schemas for the input tables. No job uses schema inference."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

# Warehouse namespaces, used both in the catalog and as folder names.
RAW = "raw"
STAGING = "staging"
WAREHOUSE = "warehouse"

QUANTITY = "decimal(10,2)"
AMOUNT = "decimal(12,2)"
TOTAL = "decimal(22,2)"

SALES_KEY = ("transaction_date", "customer_name", "sku", "size")
STOCK_KEY = ("transaction_date", "customer_name", "sku")
LINE_AMOUNTS = ("quantity", "unit_price", "gross_amount")

SALES_VALUES = {
    "transaction_date": "date",
    "month_year": "string",
    "customer_name": "string",
    "style": "string",
    "sku": "string",
    "size": "string",
    "quantity": QUANTITY,
    "unit_price": AMOUNT,
    "gross_amount": AMOUNT,
}
STOCK_VALUES = {
    **{name: dtype for name, dtype in SALES_VALUES.items() if name != "size"},
    "stock": "int",
}

# Map the column headers in a report's two sections to the string columns they are read into.
SALES_HEADINGS = {
    "DATE": "date_text",
    "Months": "month_text",
    "CUSTOMER": "customer_text",
    "Style": "style_text",
    "SKU": "sku_text",
    "Size": "size_text",
    "PCS": "pcs_text",
    "RATE": "rate_text",
    "GROSS AMT": "gross_text",
}
STOCK_HEADINGS = {
    "CUSTOMER": "customer_text",
    "DATE": "date_text",
    "Months": "month_text",
    "Style": "style_text",
    "SKU": "sku_text",
    "PCS": "pcs_text",
    "RATE": "rate_text",
    "GROSS AMT": "gross_text",
    "Stock": "stock_text",
}

REPORT_LINES = {"report_id": "bigint", "line_no": "bigint", "line_text": "string"}
SALES_EXTRACT = {
    "row_index": "bigint",
    **dict.fromkeys(SALES_HEADINGS.values(), "string"),
}
STOCK_EXTRACT = {
    "row_index": "bigint",
    **dict.fromkeys(STOCK_HEADINGS.values(), "string"),
}
SALES_TRANSACTIONS = {"id": "bigint", **SALES_VALUES, "loaded_at": "timestamp_ntz"}
STOCK_INVENTORY = {"id": "bigint", **STOCK_VALUES, "loaded_at": "timestamp_ntz"}
PENDING_SALES = {"pending_id": "bigint", "delivered_on": "date", **SALES_VALUES}
ETL_LOG = {
    "id": "bigint",
    "run_id": "string",
    "step": "string",
    "status": "string",
    "rows_processed": "int",
    "details": "string",
    "started_at": "timestamp_ntz",
    "completed_at": "timestamp_ntz",
}
QUALITY_RULES = {
    "rule_id": "bigint",
    "checked_table": "string",
    "checked_column": "string",
    "kind": "string",
    "severity": "string",
    "accepted": "array<string>",
    "parent_table": "string",
    "parent_column": "string",
}

INPUT_TABLES = {
    "report_lines": REPORT_LINES,
    "sales_extract": SALES_EXTRACT,
    "stock_extract": STOCK_EXTRACT,
    "sales_transactions": SALES_TRANSACTIONS,
    "stock_inventory": STOCK_INVENTORY,
    "pending_sales": PENDING_SALES,
    "etl_log": ETL_LOG,
    "quality_rules": QUALITY_RULES,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job results, without using Python workers."""
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))
