"""Named queries for splitting reports and cleaning their rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weftmart.ingest import cleaning
from weftmart.ingest.cleaning import SALES, SECTIONS, STOCK, Section
from weftmart.operators.balance import repartition_if_skewed
from weftmart.schemas import RAW
from weftmart.session import map_concurrently
from weftmart.sources.datasets import read_table
from weftmart.sources.scratch import materialize
from weftmart.warehouse.models import create_scratch_warehouse

ROW_ORDER = ("row_index",)


def type_sales_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows with parsed dates and numbers, normalized sizes and derived SKUs."""
    return SALES.add_types(_extract(spark, data_dir, SALES)).select(
        *ROW_ORDER, *SALES.values
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid sales row per business key, with a hash key, and log metrics."""
    cleaned_df = cleaning.clean_and_report(
        _extract(spark, data_dir, SALES), SALES, ROW_ORDER
    ).rows
    return cleaned_df.select(
        *ROW_ORDER, cleaning.transaction_id().alias("transaction_id"), *SALES.values
    )


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid stock row per business key and log metrics."""
    return cleaning.clean_and_report(
        _extract(spark, data_dir, STOCK), STOCK, ROW_ORDER
    ).rows


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse errors, missing SKUs, dropped rows, duplicates and amount mismatches by section."""
    sales_metrics_df, stock_metrics_df = (
        cleaning.compute_cleaning_metrics(
            _extract(spark, data_dir, section), section, ROW_ORDER
        )
        for section in SECTIONS
    )
    return sales_metrics_df.unionByName(stock_metrics_df).drop("unparsed_by_column")


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected sales rows with reasons, and save the full rows to a quarantine table."""
    rejected_df = cleaning.get_rejected_rows(_extract(spark, data_dir, SALES), SALES)
    quarantine_df = create_scratch_warehouse(spark).save(
        "sales_quarantine", rejected_df, RAW
    )
    return quarantine_df.select(
        *ROW_ORDER, "reason", "kept_row_index", "date_text", "customer_text"
    )


def text_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned strings that exceed their column's maximum length."""

    def find_violations(section: Section) -> DataFrame:
        cleaned_df = cleaning.clean_rows(
            _extract(spark, data_dir, section), section, ROW_ORDER
        )
        section_df = cleaned_df.withColumn("section", lit(section.name))
        return cleaning.find_length_violations(section_df, ["section", *ROW_ORDER])

    return find_violations(SALES).unionByName(find_violations(STOCK))


def _extract(spark: SparkSession, data_dir: str, section: Section) -> DataFrame:
    return repartition_if_skewed(
        read_table(spark, data_dir, f"{section.name}_extract"), ROW_ORDER
    )
