"""Publish only data that passes the quality checks, and quarantine the raw rows that fail them."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, count, expr, when

from weftmart.functions.amounts import breaks_amount_rule, total
from weftmart.functions.dates import in_calendar
from weftmart.operators.periods import collect_distinct_months
from weftmart.plans.exports import export_or_raise
from weftmart.quality.suite import run_suite
from weftmart.schemas import RAW
from weftmart.session import SMALL_PARTITION_SETTINGS, changed_settings
from weftmart.sources.folders import Folder
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import FACT_SALES, RAW_SALES
from weftmart.warehouse.staging import VALID_SALE
from weftmart.warehouse.store import Table, Warehouse

QUARANTINED_SALES = Table(
    RAW, "quarantined_sales", {**RAW_SALES.columns, "reason": "string"}
)


class PublishResult(NamedTuple):
    """The result of a publish attempt: check counts, fact table totals and export status."""

    failed_checks: int
    warned_checks: int
    fact_rows: int
    fact_revenue: Decimal
    exported: bool


def publish_if_valid(warehouse: Warehouse, exports: Folder) -> PublishResult:
    """Build the warehouse from its raw tables, validate it, and export it unless a check fails."""
    build_models(warehouse)
    suite_result = run_suite(warehouse)
    if suite_result.passed:
        export_or_raise(warehouse, exports)
    row_count, revenue = (
        warehouse.read(FACT_SALES).agg(count("*"), total("gross_amount")).first()
    )
    failed_checks = suite_result.with_status("fail")
    warned_checks = suite_result.with_status("warn")
    return PublishResult(
        len(failed_checks), len(warned_checks), row_count, revenue, suite_result.passed
    )


@temporary_storage()
def quarantine_offenders(warehouse: Warehouse) -> int:
    """Move raw sales rows that fail quality checks to the quarantine table and return their count.

    The quarantine table is written first, skipping rows it already contains, so a crash between
    the two writes neither loses rows nor duplicates them on retry. Valid rows are written by the
    tasks that read them, without a shuffle.
    """
    flagged_df = warehouse.read(RAW_SALES).withColumn("reason", _quarantine_reason())
    invalid_df = materialize(flagged_df.filter(col("reason").isNotNull()))
    quarantined_df = warehouse.stored(QUARANTINED_SALES).read()
    warehouse.append(QUARANTINED_SALES, invalid_df.subtract(quarantined_df))
    months = collect_distinct_months(invalid_df)
    valid_df = (
        warehouse.stored(RAW_SALES)
        .in_months(months)
        .filter(_quarantine_reason().isNull())
    )
    with changed_settings(warehouse.spark, SMALL_PARTITION_SETTINGS):
        warehouse.rewrite_months(RAW_SALES, valid_df, months, dealt=True)
    return invalid_df.count()


def _quarantine_reason() -> Column:
    """Return why a raw row would fail a check, or null. Rows dropped in staging are never checked."""
    reason = (
        when(col("gross_amount").isNull(), "missing_amount")
        .when(~in_calendar("transaction_date"), "outside_calendar")
        .when(breaks_amount_rule(), "amount_rule")
    )
    return when(expr(VALID_SALE), reason)
