"""The sales fact table.

Sales lines are joined to products on SKU and size, not style. The join therefore fans out: a SKU
sold under two styles has each of its lines duplicated, both here and in downstream reports.
``build_line_level_facts`` avoids the fan-out; ``quality.audits.measure_join_fanout`` measures it.

Rows are sorted by date, so date filters can skip most files using Parquet statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct, when

from weftmart.functions.amounts import amount_difference, list_amount
from weftmart.functions.dates import date_key, date_key_sql
from weftmart.functions.labels import UNKNOWN_SIZE, size_label
from weftmart.operators.joins import salted_lookup
from weftmart.operators.ordering import (
    nulls_last,
    add_row_numbers_presorted,
    add_row_numbers_by_range,
    add_row_numbers,
)
from weftmart.operators.ranges import (
    RANGE_COLUMN,
    Lookup,
    compute_range_partitioning,
    leading_sizes,
    lookup_in_ranges,
)
from weftmart.schemas import AMOUNT, QUANTITY, SALES_KEY, TOTAL
from weftmart.sources.scratch import materialize
from weftmart.warehouse.dimensions import (
    CUSTOMER_GRAIN,
    PRODUCT_GRAIN,
    get_distinct_products,
)
from weftmart.warehouse.staging import (
    RESTORED_TRANSACTION_ID,
    SALES_INTERNAL_COLUMNS,
    standardise_text_sql,
)

FACT_COLUMNS = {
    "sale_id": "bigint",
    "date_key": "int",
    "customer_key": "bigint",
    "product_key": "bigint",
    "transaction_id": "string",
    "sku": "string",
    "size": "string",
    "style": "string",
    "month_year": "string",
    "quantity": QUANTITY,
    "unit_price": AMOUNT,
    "gross_amount": AMOUNT,
    "expected_amount": TOTAL,
    "discount_amount": TOTAL,
    "loaded_at": "timestamp_ntz",
    "sale_date": "date",
}
FACT_INTERNAL_COLUMNS = {"raw_id": "bigint"}
FACT_ORDER = (*SALES_KEY, "raw_id", "product_key")

SHARED_SKU_COLUMNS = {
    "shared_sku": "string",
    "shared_size": "string",
    "products": "bigint",
}

# Fact rows and measures derived directly from staged sales, using the customer name in place of the
# surrogate key. Reports that only aggregate get the same results without a global sort.
UNKEYED_FACTS_VIEW = f"""
    SELECT {date_key_sql("transaction_date")} AS date_key, transaction_date AS sale_date,
           customer_name AS customer_key, sku, size, quantity, unit_price, gross_amount
    FROM {{sales}}
    LEFT JOIN {{shared}} ON sku <=> shared_sku AND nvl(size, '{UNKNOWN_SIZE}') <=> shared_size
    LATERAL VIEW explode(sequence(1, nvl(products, 1))) AS product_no
"""


def fact_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, after: int = 0
) -> DataFrame:
    """Build one row per staged line and matching product; ``sale_id`` starts at ``after + 1``.

    The lines are shuffled once, and the shuffle is much smaller if ``sales`` includes its internal
    columns. Intermediate rows are not materialized, so write the result before reading it more
    than once.
    """
    lines, staged = _drop_hash_keys(sales)
    lookups = _build_key_lookups(staged, customers, products)
    ranges = compute_range_partitioning(lines, list(staged.values()), *lookups)
    keyed = lookup_in_ranges(lines, ranges, *lookups)
    sizes = leading_sizes(lines, ranges, *lookups)
    sort_order = [asc_nulls_last(staged.get(name, name)) for name in FACT_ORDER]
    numbered = add_row_numbers_by_range(
        keyed, RANGE_COLUMN, sort_order, "sale_id", after, sizes
    )
    return with_measures(_restore_hash_keys(numbered)).select(
        *FACT_COLUMNS, *FACT_INTERNAL_COLUMNS
    )


def keyed_lines(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up customer and product keys, returning one row per staged line and matching product."""
    lines, staged = _drop_hash_keys(sales)
    lookups = _build_key_lookups(staged, customers, products)
    ranges = compute_range_partitioning(lines, list(staged.values()), *lookups)
    return _restore_hash_keys(lookup_in_ranges(lines, ranges, *lookups)).drop(
        RANGE_COLUMN
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add the fact table's row-level date columns and derived measures."""
    return _with_dates(df).withColumns(
        {
            "expected_amount": list_amount().cast(TOTAL),
            "discount_amount": amount_difference().cast(TOTAL),
        }
    )


def get_filtered_facts(
    sales: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return ``sale_id`` and the given staged ``columns`` for fact rows matching ``condition``.

    Intended for highly selective filters. No dimensions are built. Non-matching lines carry only
    their sort keys through the sort, and only their row numbers are materialized.
    """
    with_join_keys = sales.withColumns(
        {"shared_sku": col("sku"), "shared_size": size_label()}
    )
    product_counts = materialize(shared_skus(sales))
    exploded = salted_lookup(
        with_join_keys, product_counts, ["shared_sku", "shared_size"], "raw_id"
    ).select(
        *SALES_KEY,
        "raw_id",
        when(condition, struct(*columns)).alias("found"),
        expr("explode(sequence(1, nvl(products, 1)))"),
    )
    ordered = exploded.orderBy(*nulls_last(*SALES_KEY, "raw_id")).select("found")
    return (
        add_row_numbers_presorted(ordered, "sale_id")
        .dropna()
        .select("sale_id", "found.*")
    )


def build_line_level_facts(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build exactly one fact row per staged line by including style in the product join key."""
    lines = sales.select("raw_id", *SALES_KEY, "style", "quantity", "gross_amount")
    joined = salted_lookup(
        lines.withColumn("staged_size", col("size")),
        products.select(*PRODUCT_GRAIN, "product_key"),
        PRODUCT_GRAIN,
        "raw_id",
    )
    keyed = _with_customer_keys(joined.drop("style", "staged_size"), sales, customers)
    return _with_dates(_with_sale_ids(keyed)).select(
        "sale_id",
        "raw_id",
        "date_key",
        "customer_key",
        "product_key",
        "sale_date",
        "quantity",
        "gross_amount",
    )


def shared_skus(sales: DataFrame) -> DataFrame:
    """Return the (SKU, size) pairs that match more than one product, with their product counts."""
    return (
        get_distinct_products(sales)
        .groupBy("sku", size_label("staged_size"))
        .count()
        .toDF(*SHARED_SKU_COLUMNS)
        .filter("products > 1")
    )


def unkeyed_facts(sales: DataFrame) -> DataFrame:
    """Run ``UNKEYED_FACTS_VIEW`` against the given staged sales."""
    product_counts = materialize(shared_skus(sales))
    return sales.sparkSession.sql(
        UNKEYED_FACTS_VIEW, sales=sales, shared=product_counts
    )


def _build_key_lookups(
    staged: Mapping[str, Column], customers: DataFrame, products: DataFrame
) -> list[Lookup]:
    product_lookup = products.select(
        "sku", size_label("staged_size").alias("size"), "product_key"
    )
    customer_lookup = customers.select(*CUSTOMER_GRAIN, "customer_key")
    return [
        (product_lookup, {"sku": staged["sku"], "size": size_label()}),
        (customer_lookup, {name: staged[name] for name in CUSTOMER_GRAIN}),
    ]


def _drop_hash_keys(sales: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the lines pruned for the shuffle, and expressions for their staged sort keys.

    Hash keys don't compress, so ``transaction_id`` is dropped when it can be recomputed. In that
    case customer name and SKU are shuffled only in raw form, from which both the hash key and
    their standardised values can be derived.
    """
    lines = sales.drop("month_key")
    staged = {name: col(name) for name in (*SALES_KEY, "raw_id")}
    if not SALES_INTERNAL_COLUMNS.keys() <= set(sales.columns):
        return lines, staged
    raw_columns = {
        name: col(raw_name) for raw_name, name in SALES_INTERNAL_COLUMNS.items()
    }
    lines = lines.withColumns(raw_columns).drop(
        "transaction_id", *SALES_INTERNAL_COLUMNS
    )
    return lines, staged | _standardised_text_columns()


def _restore_hash_keys(lines: DataFrame) -> DataFrame:
    if "transaction_id" in lines.columns:
        return lines
    restored = lines.withColumn("transaction_id", expr(RESTORED_TRANSACTION_ID))
    return restored.withColumns(_standardised_text_columns())


def _standardised_text_columns() -> dict[str, Column]:
    return {
        name: expr(standardise_text_sql(name))
        for name in SALES_INTERNAL_COLUMNS.values()
    }


def _with_customer_keys(
    df: DataFrame, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    customer_lookup = customers.select(*CUSTOMER_GRAIN, "customer_key")
    return salted_lookup(
        df, customer_lookup, CUSTOMER_GRAIN, "raw_id", sample_from=sales
    )


def _with_sale_ids(df: DataFrame) -> DataFrame:
    return add_row_numbers(df, nulls_last(*FACT_ORDER), "sale_id")


def _with_dates(lines: DataFrame) -> DataFrame:
    date_column = "transaction_date"
    return lines.withColumns(
        {"date_key": date_key(date_column), "sale_date": col(date_column)}
    )
