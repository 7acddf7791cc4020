"""Parse the string fields of extracted sales and stock rows into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, upper, when

from weftmart.functions.parsing import parse_date, parse_decimal, parse_int
from weftmart.functions.text import coalesce_empty, strip
from weftmart.schemas import SALES_VALUES

# Size values that are normalized to uppercase. All others are left unchanged.
SIZE_SPELLINGS = (
    "s",
    "m",
    "l",
    "xl",
    "xxl",
    "xxxl",
    "4xl",
    "5xl",
    "free",
    "Free",
    "pcs",
    "Pcs",
)

# Separator between style and size in a standard-cut SKU.
SKU_INFIX = "-KR-"

# Source string column for each field shared by both sections.
NUMBER_SOURCES = {
    "quantity": "pcs_text",
    "unit_price": "rate_text",
    "gross_amount": "gross_text",
}
_SOURCE_COLUMNS = {
    "transaction_date": "date_text",
    "month_year": "month_text",
    "customer_name": "customer_text",
    "style": "style_text",
    "sku": "sku_text",
    **NUMBER_SOURCES,
}


def type_sales(extract: DataFrame) -> DataFrame:
    """Add typed sales columns alongside the raw string columns.

    A missing SKU is derived from style and size. A SKU that lacks either part, whether supplied
    or derived, cannot identify a product and is set to null.
    """
    size, sku = col("size"), col("sku")
    derived_sku = concat(
        coalesce_empty("style"), lit(SKU_INFIX), coalesce_empty("size")
    )
    return (
        _parse_common_fields(extract)
        .withColumn("size", strip("size_text"))
        .withColumn(
            "size", when(size.isin(*SIZE_SPELLINGS), upper(size)).otherwise(size)
        )
        .withColumn("sku", when(sku != "", sku).otherwise(derived_sku))
        .withColumn("sku", when(~_is_incomplete_sku(sku), sku))
    )


def type_stock(extract: DataFrame) -> DataFrame:
    """Add typed stock columns. Missing SKUs are not derived because stock rows have no size."""
    trimmed_df = _parse_common_fields(extract).withColumn("stock", strip("stock_text"))
    return trimmed_df.withColumn("stock", parse_int(col("stock")))


def _parse_common_fields(extract: DataFrame) -> DataFrame:
    trimmed_df = extract.withColumns(
        {name: strip(source) for name, source in _SOURCE_COLUMNS.items()}
    )
    numeric_columns = {
        name: parse_decimal(col(name), SALES_VALUES[name]) for name in NUMBER_SOURCES
    }
    return trimmed_df.withColumns(
        {"transaction_date": parse_date(col("transaction_date")), **numeric_columns}
    )


def _is_incomplete_sku(sku: Column) -> Column:
    return sku.startswith(SKU_INFIX) | sku.endswith(SKU_INFIX)
