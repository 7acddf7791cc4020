"""Named queries that run an end-to-end job on a data directory and return its output or report.

Each query uses an isolated warehouse in scratch storage and does not modify the data directory.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from weftmart.functions.amounts import total
from weftmart.functions.dates import utc_now
from weftmart.operators.joins import salted_lookup
from weftmart.operators.periods import collect_distinct_months
from weftmart.operators.ranges import RANGE_COLUMN, lookup_in_ranges
from weftmart.plans import (
    deliveries,
    exports,
    loading,
    month_store,
    publishing,
    star_updates,
)
from weftmart.plans.comparison import compare_warehouses
from weftmart.plans.drill import refresh_with_simulated_crashes
from weftmart.plans.etl import TARGET_TABLES, LoadMode, run_etl
from weftmart.plans.refresh import CHECK_RESULTS, StageState, run_daily_refresh
from weftmart.plans.star_corrections import correct_star
from weftmart.schemas import (
    LINE_AMOUNTS,
    SALES_VALUES,
    TOTAL,
    conform_to_schema,
    create_small_dataframe,
)
from weftmart.session import map_concurrently
from weftmart.sources.csv_files import read_csv, write_csv
from weftmart.sources.datasets import read_table
from weftmart.sources.monthly_tables import read_marks
from weftmart.sources.scratch import checkpoint, new_scratch_folder
from weftmart.warehouse import dimensions, facts, models
from weftmart.warehouse.build import (
    CONTROL_COLUMNS,
    build_models,
    compute_control_totals,
)
from weftmart.warehouse.models import create_scratch_warehouse
from weftmart.warehouse.staging import stage_pending, stage_sales, read_staged_sales
from weftmart.warehouse.store import Model, Table

_CHECK_COUNTS = {"failed_checks": "bigint", "warned_checks": "bigint"}
_ATTEMPT_COLUMNS = {
    "attempt": "int",
    "quarantined_rows": "bigint",
    **_CHECK_COUNTS,
    "fact_rows": "bigint",
    "fact_revenue": TOTAL,
    "exported": "boolean",
}
_DATASET_COLUMNS = {
    "dataset": "string",
    **CONTROL_COLUMNS,
    **_CHECK_COUNTS,
    "export_status": "string",
}
_STAGE_COLUMNS = {
    "stage": "string",
    "status": "string",
    "attempts": "int",
    "row_count": "bigint",
}


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, date ranges, and distinct customer and SKU counts for the raw tables."""
    return loading.verify_load(
        *(read_table(spark, data_dir, t.name) for t in models.RAW_TABLES)
    )


def incremental_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first pending delivery, resume with the rest, and return a receipt for each."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    pending = read_table(spark, data_dir, "pending_sales")
    deliveries.catch_up(
        warehouse, pending, through=pending.agg(F.min("delivered_on")).first()[0]
    )
    deliveries.catch_up(warehouse, pending)
    return deliveries.read_delivery_receipts(warehouse)


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending rows that an incremental load would skip: resent, changed or missing sales."""
    existing = read_table(spark, data_dir, "sales_transactions")
    return deliveries.late_rows(existing, read_table(spark, data_dir, "pending_sales"))


def upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending lines into the raw sales table and return it with each row's merge action."""
    pending = read_table(spark, data_dir, "pending_sales")
    return deliveries.merge_sales(
        create_scratch_warehouse(spark, data_dir), pending
    ).drop("loaded_at")


def month_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition staged sales by month, upsert pending lines and rewrite only affected months."""
    existing = read_table(spark, data_dir, "sales_transactions")
    pending = read_table(spark, data_dir, "pending_sales")
    folder = new_scratch_folder(spark, "sales-by-month")
    month_store.write_months(folder, stage_sales(existing))
    previous_counts = checkpoint(
        month_store.read_months(folder).groupBy("month_key").count()
    )

    merged = deliveries.upsert_rows(
        existing, pending, read_marks(existing).last_id, utc_now()
    )
    affected_months = collect_distinct_months(pending)
    month_store.refresh_months(folder, stage_sales(merged), affected_months)
    return (
        month_store.read_months(folder)
        .groupBy("month_key")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("gross_amount").alias("revenue"),
        )
        .join(
            previous_counts.withColumnRenamed("count", "previous_line_count"),
            "month_key",
            "left",
        )
        .fillna(0, ["previous_line_count"])
        .withColumn("rewritten", col("month_key").isin(affected_months))
    )


def dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new pending lines and return the customer dimension with stable keys and prior tiers."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, [models.DIM_CUSTOMER])
    star_updates.merge_customers(warehouse, _stage_new_pending_lines(spark, data_dir))
    merged = warehouse.read(models.DIM_CUSTOMER, bookkeeping=True)
    return merged.select(*models.DIM_CUSTOMER.columns, "previous_tier")


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new pending lines and return the product dimension, preserving existing keys."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, [models.DIM_PRODUCT])
    star_updates.merge_products(warehouse, _stage_new_pending_lines(spark, data_dir))
    return warehouse.read(models.DIM_PRODUCT)


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new pending lines, extend the star schema, and return the appended fact rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, models.LAYERS["marts"])
    pending = read_table(spark, data_dir, "pending_sales")
    new_rows = loading.prepare_incremental_rows(
        warehouse.stored(models.RAW_SALES).marks(), pending, ["pending_id"]
    )
    warehouse.append(models.RAW_SALES, new_rows)
    id_mapping = new_rows.select(col("id").alias("raw_id"), "pending_id")
    key_cols = ("date_key", "customer_key", "product_key")
    amount_cols = ("quantity", "gross_amount", "expected_amount", "discount_amount")
    appended = star_updates.extend_star(warehouse).join(id_mapping, "raw_id")
    return appended.select(
        "sale_id", "pending_id", *key_cols, *amount_cols, "sale_date"
    )


def star_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending lines, correct the star schema, and return facts joined to dimensions."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, models.LAYERS["marts"])
    last_id = warehouse.stored(models.FACT_SALES).marks().last_id
    pending = read_table(spark, data_dir, "pending_sales")
    deliveries.merge_sales(warehouse, pending)
    correct_star(warehouse, pending)

    key_cols = ("sale_id", "transaction_id", "date_key", "customer_key", "product_key")
    amount_cols = (*LINE_AMOUNTS, "expected_amount", "discount_amount")
    is_new = (col("sale_id") > last_id).alias("is_new")
    fact_df = warehouse.read(models.FACT_SALES).select(
        *key_cols, "style", *amount_cols, "sale_date", is_new
    )
    customers = warehouse.read(models.DIM_CUSTOMER).selectExpr(
        "customer_key", "total_revenue AS customer_revenue", "customer_tier"
    )
    products = warehouse.read(models.DIM_PRODUCT).selectExpr(
        "product_key", "total_revenue AS product_revenue"
    )
    dim_lookups = (customers, ["customer_key"]), (products, ["product_key"])
    return lookup_in_ranges(fact_df, ["sale_id"], *dim_lookups).drop(RANGE_COLUMN)


def warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a rebuild after merging the pending lines would add, remove or restate."""
    old = create_scratch_warehouse(spark, data_dir)
    new = create_scratch_warehouse(spark, data_dir)
    deliveries.merge_sales(new, read_table(spark, data_dir, "pending_sales"))
    map_concurrently(
        spark,
        lambda warehouse: build_models(warehouse, models.LAYERS["marts"]),
        [old, new],
    )
    return compare_warehouses(old, new)


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, export its nine datasets as CSV, and return each export's result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)
    results = exports.export_datasets(warehouse, new_scratch_folder(spark, "exports"))
    return create_small_dataframe(spark, results, exports.EXPORT_COLUMNS)


def export_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts and customers as CSV, then read and join the files as a BI tool would."""
    folder = new_scratch_folder(spark, "exports")
    sales = read_staged_sales(spark, data_dir, bookkeeping=True)
    builders = [dimensions.dim_customer, dimensions.product_keys]
    customers, products = map_concurrently(spark, lambda build: build(sales), builders)
    table_dfs = {
        models.FACT_SALES: facts.fact_sales(sales, customers, products),
        models.DIM_CUSTOMER: customers,
    }

    def round_trip_csv(table: Table) -> DataFrame:
        df = conform_to_schema(table_dfs[table], table.columns)
        write_csv(df, folder, table.name)
        return read_csv(folder, table.name, df.schema)

    exported_facts, exported_customers = map_concurrently(
        spark, round_trip_csv, table_dfs
    )
    tiers = exported_customers.select("customer_key", "customer_name", "customer_tier")
    return salted_lookup(exported_facts, tiers, ["customer_key"], "sale_id").select(
        "sale_id",
        "sale_date",
        "customer_name",
        "customer_tier",
        "product_key",
        "sku",
        "size",
        "month_year",
        "quantity",
        "gross_amount",
        "discount_amount",
        "loaded_at",
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report eight row counts and four business metrics."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)
    return exports.summarise(warehouse)


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the raw tables as they are, then quarantine invalid rows and retry."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    folder = new_scratch_folder(spark, "exports")
    first_attempt = publishing.publish_if_valid(warehouse, folder)
    quarantined_count = publishing.quarantine_offenders(warehouse)
    second_attempt = publishing.publish_if_valid(warehouse, folder)
    return create_small_dataframe(
        spark,
        [(1, 0, *first_attempt), (2, quarantined_count, *second_attempt)],
        _ATTEMPT_COLUMNS,
    )


def _stage_new_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    watermark = read_marks(read_table(spark, data_dir, "sales_transactions")).last_date
    pending = read_table(spark, data_dir, "pending_sales")
    return stage_pending(pending.filter(loading.is_after_watermark(watermark)))


def _union_raw_tables(raw_dfs: dict[Table, DataFrame]) -> DataFrame:
    sales, stock = (df.withColumn("target", lit(t.name)) for t, df in raw_dfs.items())
    combined = sales.unionByName(stock, allowMissingColumns=True)
    return combined.select("target", "id", *SALES_VALUES, "stock")
