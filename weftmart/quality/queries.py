"""Named queries for checks, audits and run monitoring."""

from pyspark.sql import DataFrame, SparkSession

from weftmart.functions.amounts import breaks_amount_rule
from weftmart.quality import audits, monitoring
from weftmart.quality.declared_rules import CHECKABLE_TABLES, run_rules
from weftmart.quality.profile import profile_columns
from weftmart.quality.suite import get_all_failing_rows, run_suite
from weftmart.schemas import LINE_AMOUNTS
from weftmart.sources.datasets import read_table
from weftmart.warehouse.build import build_models
from weftmart.warehouse.facts import get_filtered_facts, unkeyed_facts
from weftmart.warehouse.models import RAW_TABLES, create_scratch_warehouse
from weftmart.warehouse.reports import MONTHLY_REVENUE_VIEW
from weftmart.warehouse.staging import stage_sales, read_staged_sales, read_staged_stock


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run all 62 checks, reporting each outcome in ``status``."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)
    return run_suite(warehouse).to_frame(spark)


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the warehouse, and list every row that makes a check warn or fail."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse)
    return get_all_failing_rows(warehouse, run_suite(warehouse))


def declared_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule table's checks on the raw tables and return each outcome."""
    tables = {name: read_table(spark, data_dir, name) for name in CHECKABLE_TABLES}
    return run_rules(read_table(spark, data_dir, "quality_rules"), tables)


def gross_amount_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows with a non-positive value or a gross amount far above quantity times price."""
    columns = ["transaction_id", *LINE_AMOUNTS]
    candidates = get_filtered_facts(
        read_staged_sales(spark, data_dir), breaks_amount_rule(), columns
    )
    return audits.find_amount_mismatches(candidates)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, SKUs and dates in the stock records that are missing from the dimensions."""
    return audits.find_stock_orphans(
        read_staged_sales(spark, data_dir), read_staged_stock(spark, data_dir)
    )


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in staged sales and the revenue they add."""
    return audits.find_duplicate_keys(read_staged_sales(spark, data_dir))


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the extra fact rows and revenue caused by join fan-out, by SKU and size."""
    return audits.measure_join_fanout(read_staged_sales(spark, data_dir))


def month_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly lines and revenue by whether the source month label matches the date."""
    return audits.audit_month_labels(read_staged_sales(spark, data_dir))


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sales load lag in days, with the cumulative share of rows."""
    return audits.measure_load_lags(read_table(spark, data_dir, "sales_transactions"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose raw sales row count is far above or below the baseline for that weekday."""
    return audits.find_volume_anomalies(
        read_table(spark, data_dir, "sales_transactions")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue from the raw table through to the monthly report."""
    raw = read_table(spark, data_dir, "sales_transactions")
    staged = stage_sales(raw)
    facts = unkeyed_facts(staged)
    return audits.reconcile_layers(
        raw, staged, facts, spark.sql(MONTHLY_REVENUE_VIEW, facts=facts)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for every column of both raw tables."""
    sales_profile, stock_profile = (
        profile_columns(read_table(spark, data_dir, table.name), table.name)
        for table in RAW_TABLES
    )
    return sales_profile.unionByName(stock_profile)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, last step, row counts and duration of each logged load run."""
    return monitoring.run_history(read_table(spark, data_dir, "etl_log"))


def step_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, successes, row counts and durations for each load step by month."""
    return monitoring.step_statistics(read_table(spark, data_dir, "etl_log"))
