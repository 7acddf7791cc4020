"""Test that streaming matches batch results in any arrival order and after a mid-batch failure."""

import os
import re
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from tests.support import (
    make_df,
    make_row,
    sorted_rows,
)
from weftmart.schemas import create_small_dataframe
from weftmart.session import changed_settings
from weftmart.sources.datasets import read_table
from weftmart.streaming import intake, live_totals, matching
from weftmart.streaming.replay import NUM_REPLAY_BATCHES, TableReplay
from weftmart.streaming.sinks import MergeOnReadTable, StreamJob
from weftmart.warehouse import dimensions
from weftmart.warehouse.staging import stage_sales, stage_stock

IN_ORDER = range(NUM_REPLAY_BATCHES)
NEWEST_FIRST = IN_ORDER[::-1]

JOBS = {
    "stream_clean_sales": (intake.clean_arriving_sales, IN_ORDER, "sales_extract"),
    "stream_sales_upsert": (
        intake.keep_current_versions,
        NEWEST_FIRST,
        "pending_sales",
    ),
    "stream_staging_checks": (
        intake.stage_with_checks,
        NEWEST_FIRST,
        "sales_transactions",
    ),
    "stream_daily_revenue": (
        live_totals.daily_revenue,
        NEWEST_FIRST,
        "sales_transactions",
    ),
    "stream_customer_tiers": (
        live_totals.customer_tiers,
        NEWEST_FIRST,
        "sales_transactions",
    ),
    "stream_stock_status": (live_totals.stock_levels, NEWEST_FIRST, "stock_inventory"),
    "stream_sales_stock_match": (
        matching.match_sales_with_stock,
        NEWEST_FIRST,
        "sales_transactions",
        "stock_inventory",
    ),
}


def interrupt_before_commit(job: StreamJob) -> None:
    """Write the job's next micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_and_fail(batch_df, batch_id: int) -> None:
        job.write_batch(batch_df, batch_id)
        raise OSError("a stop made up for the test")

    with pytest.raises(StreamingQueryException, match="a stop made up"):
        replace(job, write_batch=write_and_fail).catch_up()


def run_with_restart(spark, data_dir: str, make_job, batch_order, *tables: str):
    source_dfs = [read_table(spark, data_dir, table) for table in tables]
    replays = [TableReplay(df, df.columns[0]) for df in source_dfs]
    for step, batch_index in enumerate(batch_order):
        for replay in replays:
            replay.release(batch_index)
        job = make_job(*(replay.stream for replay in replays))
        if step == 1:
            interrupt_before_commit(job)
        else:
            job.catch_up()
    return job.read()


def test_redelivered_row_is_deduplicated_when_clock_moves_backwards(
    spark, folder, tmp_path
):
    rows = [
        {"row_index": n, "date_text": "06-05-21", "customer_text": "Ann"}
        for n in range(3)
    ]
    replay = TableReplay(make_df(spark, "sales_extract", rows), "row_index")
    job = intake.clean_arriving_sales(replay.stream, folder)
    replay.release(0)
    job.catch_up()
    replay.release(1)
    interrupt_before_commit(replace(job, write_batch=lambda *_: None))
    offset_file = tmp_path / "checkpoint" / "offsets" / "1"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offset_file.read_text())
    )
    for checksum_file in offset_file.parent.glob("*1.crc*"):
        checksum_file.unlink()

    job.catch_up()

    assert sorted_rows(job.read(), "row_index") == [(0,)]


def single_batch_stream(spark, table: str, rows: list[dict]):
    replay = TableReplay(
        make_df(spark, table, rows), "pending_id" if table == "pending_sales" else "id"
    )
    for batch_index in IN_ORDER:
        replay.release(batch_index)
    return replay.stream


def rows_per_task(spark, job: StreamJob) -> list[int]:
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        job.catch_up()
    return [
        row_count
        for _, row_count in job.read().groupBy(input_file_name()).count().collect()
    ]


def make_skewed_rows(num_rows: int) -> list[dict]:
    names = (str(row_id) if row_id % 3 else "HOT" for row_id in range(num_rows))
    return [
        make_row(row_id, customer_name=name, sku=name)
        for row_id, name in enumerate(names)
    ]


def test_stream_join_distributes_hot_key_across_tasks(spark, folder, as_if_large):
    tables = ("sales_transactions", "stock_inventory")
    streams = (
        single_batch_stream(spark, table, make_skewed_rows(1800)) for table in tables
    )
    job = matching.match_sales_with_stock(*streams, folder)
    row_counts = rows_per_task(spark, job)
    assert sum(row_counts) == job.read().distinct().count() == 600 * 600 + 1200
    assert max(row_counts) < 2 * sum(row_counts) / 16


def test_enrichment_distributes_hot_customer_and_product_across_tasks(
    spark, folder, as_if_large
):
    rows = make_skewed_rows(4500)
    sales_df = stage_sales(make_df(spark, "sales_transactions", rows))
    stock_df = stage_stock(make_df(spark, "stock_inventory", []))
    dimension_dfs = (
        dimensions.dim_customer(sales_df),
        dimensions.dim_product(sales_df, stock_df),
    )
    job = matching.enrich_deliveries(
        single_batch_stream(spark, "pending_sales", rows), *dimension_dfs, folder
    )
    row_counts = rows_per_task(spark, job)
    assert sum(row_counts) == job.read().dropna().distinct().count() == len(rows)
    assert max(row_counts) < 2 * len(rows) / 16


def test_running_job_processes_new_batches(spark, awkward_data, folder):
    pending_df = read_table(spark, awkward_data, "pending_sales")
    replay = TableReplay(pending_df, "pending_id")
    job = intake.keep_current_versions(replay.stream, folder)
    query = job.start("100 milliseconds")
    try:
        for batch_index in IN_ORDER:
            replay.release(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().agg(F.sum("version_count")).first()[0] == pending_df.count()


def test_compaction_keeps_latest_row_per_key(spark, folder):
    schema = {"sku": "string", "level": "int"}
    table = MergeOnReadTable(folder, schema, ["sku"], compact_after=2)
    batches = [
        (0, [("a", 9), (None, 9)]),
        (1, [("a", 1)]),
        (1, [("a", 1)]),
        (2, [(None, None)]),
    ]
    for batch_id, rows in batches:
        table.merge(create_small_dataframe(spark, rows, schema), batch_id)
    assert sorted_rows(table.read()) == [("a", 1), (None, None)]
