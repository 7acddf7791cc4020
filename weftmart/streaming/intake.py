"""Streaming ingestion of report files, sales extracts, pending sales and raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expr,
    lit,
    to_date,
    when,
)

from weftmart.functions.amounts import is_amount_mismatch, total
from weftmart.functions.dates import UNDATED
from weftmart.ingest import sections
from weftmart.ingest.cleaning import SALES, SECTIONS, clean_rows
from weftmart.operators.joins import lookup
from weftmart.operators.periods import collect_distinct_days
from weftmart.operators.versions import keep_last
from weftmart.schemas import REPORT_LINES, SALES_KEY
from weftmart.session import map_concurrently
from weftmart.sources.folders import Folder
from weftmart.sources.monthly_tables import DatePartitionSpec, MonthlyTable
from weftmart.sources.report_files import number_lines
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.sources.tables import StoredTable
from weftmart.streaming.sinks import StreamJob, append_batch, create_upsert_job
from weftmart.warehouse.staging import VALID_SALE, stage_sales

_POSITION_COLUMNS = {name: REPORT_LINES[name] for name in sections.POSITION}
REPORT_TABLES = {
    **{section.name: {**_POSITION_COLUMNS, **section.values} for section in SECTIONS},
    "set_aside_lines": {**REPORT_LINES, "reason": "string"},
    "reports": {"report_id": "bigint", "status": "string"},
}

LATE_AFTER_DAYS = 1


def ingest_reports(report_stream: DataFrame, folder: Folder) -> StreamJob:
    """Parse and clean each report from ``watch_reports`` independently, and append its rows.

    The job writes the ``REPORT_TABLES`` to ``folder``. Its result has one row per report.
    """
    tables = {
        name: StoredTable(folder / name, columns)
        for name, columns in REPORT_TABLES.items()
    }

    @temporary_storage()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            sections.parse_lines(number_lines(batch_df), from_zero=True)
        )
        is_rejected = col("outcome") == sections.REJECTED_REPORT
        status = when(is_rejected, "rejected").otherwise("accepted").alias("status")
        outputs = {
            section.name: clean_rows(
                sections.section_rows(parsed_df, section.name),
                section,
                ["line_no"],
                ["report_id"],
            )
            for section in SECTIONS
        }
        outputs["set_aside_lines"] = sections.set_aside_lines(parsed_df)
        outputs["reports"] = parsed_df.select("report_id", status).distinct()
        _append_all(tables, outputs, batch_id)

    def read() -> DataFrame:
        return _compute_report_totals(
            *(tables[name].read() for name in ("reports", "sales", "stock"))
        )

    return StreamJob(report_stream, folder, write_batch, read)


def clean_arriving_sales(extract: DataFrame, folder: Folder) -> StreamJob:
    """Append the first valid row per business key, dropping duplicates however late they arrive.

    ``dropDuplicates`` would keep an arbitrary row of a batch rather than the first. Instead, each
    batch is deduplicated in row order, then anti-joined against the keys already stored for its
    dates. This needs no watermark and no state other than the table.
    """
    columns = {"row_index": "bigint", **SALES.values}
    table = MonthlyTable(
        folder / "table", columns, DatePartitionSpec("transaction_date", "row_index")
    )

    @temporary_storage()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = materialize(clean_rows(batch_df, SALES, ["row_index"]))
        existing_keys_df = table.on_days(
            collect_distinct_days(deduplicated_df, "transaction_date")
        ).select(*SALES.key)
        append_batch(
            table,
            lookup(deduplicated_df, existing_keys_df, SALES.key, "left_anti"),
            batch_id,
        )

    return StreamJob(extract, folder, write_batch, table.read)


def keep_current_versions(pending: DataFrame, folder: Folder) -> StreamJob:
    """Upsert the latest version of each sales line, along with its version count."""
    latest_df = keep_last(pending, SALES_KEY, ["pending_id"], version_count=count("*"))
    return create_upsert_job(
        latest_df.select(*pending.columns, "version_count"), folder, SALES_KEY
    )


def stage_with_checks(raw: DataFrame, folder: Folder) -> StreamJob:
    """Route raw sales to a ``staged`` or ``rejected`` table. The result has counts per load day."""
    tables = {
        name: StoredTable(folder / name, dict(df.dtypes))
        for name, df in _split_by_validity(raw).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_all(tables, _split_by_validity(batch_df), batch_id)

    def read() -> DataFrame:
        batch_counts_df = tables["counts"].read()
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_counts_df.drop("load_day").columns
        )
        return batch_counts_df.groupBy("load_day").agg(*sum_exprs)

    return StreamJob(raw, folder, write_batch, read)


def _split_by_validity(raw: DataFrame) -> dict[str, DataFrame]:
    is_valid = coalesce(expr(VALID_SALE), lit(False))
    load_day = to_date("loaded_at")
    is_late = date_diff(load_day, "transaction_date") > LATE_AFTER_DAYS
    counts_df = raw.groupBy(
        coalesce(load_day.cast("string"), lit(UNDATED)).alias("load_day")
    ).agg(
        count("*").alias("row_count"),
        count_if(~is_valid).alias("rejected_rows"),
        count_if(is_valid).alias("staged_rows"),
        count_if(is_valid & is_amount_mismatch()).alias("amount_mismatches"),
        count_if(is_valid & is_late).alias("late_rows"),
    )
    return {
        "staged": stage_sales(raw),
        "rejected": raw.filter(~is_valid),
        "counts": counts_df,
    }


def _compute_report_totals(
    reports_df: DataFrame, sales_df: DataFrame, stock_df: DataFrame
) -> DataFrame:
    sales_totals_df = sales_df.groupBy("report_id").agg(
        count("*").alias("sales_rows"), total("gross_amount").alias("sales_revenue")
    )
    stock_totals_df = stock_df.groupBy("report_id").agg(
        count("*").alias("stock_rows"), F.sum("stock").alias("stock_total")
    )
    return (
        reports_df.join(sales_totals_df, "report_id", "left")
        .join(stock_totals_df, "report_id", "left")
        .select(
            "report_id",
            "status",
            "sales_rows",
            "stock_rows",
            "sales_revenue",
            "stock_total",
        )
        .fillna(0)
    )


def _append_all(
    tables: dict[str, StoredTable], outputs: dict[str, DataFrame], batch_id: int
) -> None:
    def append_output(name: str) -> None:
        append_batch(tables[name], outputs[name], batch_id)

    map_concurrently(next(iter(outputs.values())).sparkSession, append_output, tables)
