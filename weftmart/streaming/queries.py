"""Named queries that replay a data folder through a streaming job and return its final result."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from weftmart.sources.datasets import read_table
from weftmart.sources.folders import Folder
from weftmart.sources.scratch import new_scratch_folder
from weftmart.streaming import intake, live_totals, matching
from weftmart.streaming.replay import NUM_REPLAY_BATCHES, TableReplay, run_replay
from weftmart.streaming.sinks import StreamJob
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    create_scratch_warehouse,
)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean extracted sales rows as they arrive and deduplicate them across batches."""
    return _run_job_on_replay(
        spark, data_dir, "sales_extract", intake.clean_arriving_sales
    )


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sales line from a stream of inserts and corrections."""
    return _run_job_on_replay(
        spark, data_dir, "pending_sales", intake.keep_current_versions
    )


def stream_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, rejected, mismatched and late rows per load day during staging."""
    return _run_job_on_replay(
        spark, data_dir, "sales_transactions", intake.stage_with_checks
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by sale date and size, including late-arriving lines."""
    return _run_job_on_replay(
        spark, data_dir, "sales_transactions", live_totals.daily_revenue
    )


def stream_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime metrics and tier, updated incrementally as sales arrive."""
    return _run_job_on_replay(
        spark, data_dir, "sales_transactions", live_totals.customer_tiers
    )


def stream_stock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stock level and status of each SKU."""
    return _run_job_on_replay(
        spark, data_dir, "stock_inventory", live_totals.stock_levels
    )


def stream_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming sales lines with stored dimension keys, which are null when unmatched."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    build_models(warehouse, [DIM_CUSTOMER, DIM_PRODUCT])
    pending_replay = _create_replay(spark, data_dir, "pending_sales")
    job = matching.enrich_deliveries(
        pending_replay.stream,
        warehouse.read(DIM_CUSTOMER),
        warehouse.read(DIM_PRODUCT),
        new_scratch_folder(spark, "stream"),
    )
    return run_replay(job, pending_replay)


def stream_sales_stock_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sales and stock streams, flagging lines whose quantity exceeds the stock level."""
    sales_replay = _create_replay(spark, data_dir, "sales_transactions")
    stock_replay = _create_replay(spark, data_dir, "stock_inventory")
    folder = new_scratch_folder(spark, "stream")
    job = matching.match_sales_with_stock(
        sales_replay.stream, stock_replay.stream, folder
    )
    return run_replay(job, sales_replay, stock_replay)


def _create_replay(spark: SparkSession, data_dir: str, table_name: str) -> TableReplay:
    """Create a replay of the table ordered by its first column, which is its ID."""
    df = read_table(spark, data_dir, table_name)
    return TableReplay(df, order=df.columns[0])


def _run_job_on_replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[DataFrame, Folder], StreamJob],
) -> DataFrame:
    replay = _create_replay(spark, data_dir, table_name)
    return run_replay(
        job_factory(replay.stream, new_scratch_folder(spark, "stream")), replay
    )
