"""ETL job that loads report files into the two raw tables and records each step in the run log."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from weftmart.ingest import sections
from weftmart.ingest.cleaning import (
    SALES,
    SECTIONS,
    STOCK,
    CleaningResult,
    Section,
    clean_and_report,
)
from weftmart.plans.loading import prepare_incremental_rows, verify_load
from weftmart.plans.run_log import RunLog, describe_error
from weftmart.quality.monitoring import FINAL_STEP, FAILED, SUCCESS
from weftmart.schemas import RAW, REPORT_LINES
from weftmart.session import (
    SMALL_PARTITION_SETTINGS,
    changed_settings,
    map_concurrently,
)
from weftmart.sources.monthly_tables import Watermarks, MonthlyTable
from weftmart.sources.report_files import read_reports
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.warehouse.models import RAW_SALES, RAW_STOCK
from weftmart.warehouse.store import Table, Warehouse

log = logging.getLogger(__name__)

TARGET_TABLES = {SALES.name: RAW_SALES, STOCK.name: RAW_STOCK}
REJECTED_LINES = Table(
    RAW, "set_aside_lines", {"run_id": "string", **REPORT_LINES, "reason": "string"}
)

_SETTINGS = {
    **SMALL_PARTITION_SETTINGS,
    # Whole-stage codegen for parsing or casting a line yields a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": 8000,
    # With the default 4 MB, tasks get equal file counts and the first gets all the large reports.
    "spark.sql.files.openCostInBytes": "128k",
}

# Use small partitions: a cleaning task keeps every line it scans and sorts them with their counters.
_SECTION_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class LoadMode(StrEnum):
    """Whether to overwrite the raw tables, append rows after their watermarks, or only verify."""

    FULL = "full"
    INCREMENTAL = "incremental"
    VERIFY_ONLY = "verify-only"


class NoAcceptedReport(ValueError):
    """None of the delivered reports has a stock header."""


@dataclass(frozen=True)
class EtlReport:
    """Run summary: row counts per section after each step, and the final state of the raw tables.

    A failed run has an ``error`` and no metrics. A verify-only run reports only its
    ``verification``.
    """

    mode: LoadMode
    run_id: str | None = None
    started_at: datetime | None = None
    completed_at: datetime | None = None
    duration_seconds: Decimal | None = None
    extracted: Mapping[str, int] = field(default_factory=dict)
    cleaned: Mapping[str, int] = field(default_factory=dict)
    loaded: Mapping[str, int] = field(default_factory=dict)
    verification: Row | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        """The run status: ``success`` or ``failed``."""
        return FAILED if self.error else SUCCESS


@temporary_storage()
def run_etl(
    warehouse: Warehouse, reports: str | None, mode: LoadMode = LoadMode.FULL
) -> EtlReport:
    """Split, clean and load all reports under the path ``reports`` as one batch.

    Errors are recorded in the run log and re-raised, with the run's report attached as the
    ``report`` attribute. A table is never left partially written.
    """
    if mode is LoadMode.VERIFY_ONLY:
        return EtlReport(mode, verification=_verify(warehouse))
    run_log = RunLog(warehouse, mode.value)

    def build_report(**results) -> EtlReport:
        timings = run_log.started_at, run_log.completed_at, run_log.duration_seconds
        return EtlReport(mode, run_log.run_id, *timings, **results)

    try:
        with run_log.recording_failure(), changed_settings(warehouse.spark, _SETTINGS):
            metrics = _run_steps(warehouse, reports, mode, run_log)
    except Exception as error:
        error.report = build_report(error=describe_error(error))
        raise
    return build_report(**metrics)


def _run_steps(
    warehouse: Warehouse, reports: str, mode: LoadMode, run_log: RunLog
) -> dict:
    run_log.started("extract")
    lines_df = read_reports(warehouse.spark, reports)
    parsed_df = materialize(
        sections.parse_lines(lines_df, from_zero=True), by="outcome"
    )
    extracted_counts = _quarantine_and_count_lines(warehouse, parsed_df, run_log.run_id)
    run_log.succeeded("extract", extracted_counts)

    run_log.started("transform")
    cleaning_results = _clean_sections(parsed_df)
    cleaned_counts = {
        name: result.counts.clean_rows for name, result in cleaning_results.items()
    }
    run_log.succeeded("transform", cleaned_counts)

    run_log.started("load")
    loaded_counts = _load(warehouse, cleaning_results, mode)
    run_log.succeeded("load", loaded_counts)

    verification = _verify(warehouse)
    run_log.succeeded(FINAL_STEP, loaded_counts)
    return {
        "extracted": extracted_counts,
        "cleaned": cleaned_counts,
        "loaded": loaded_counts,
        "verification": verification,
    }


def _quarantine_and_count_lines(
    warehouse: Warehouse, parsed_df: DataFrame, run_id: str
) -> dict[str, int]:
    """Quarantine rejected lines and return the line count for each section."""
    rejected_df = sections.set_aside_lines(parsed_df)
    warehouse.append(REJECTED_LINES, rejected_df.withColumn("run_id", lit(run_id)))
    counts_by_outcome = dict(parsed_df.groupBy("outcome").count().collect())
    log.info("report lines by outcome: %s", counts_by_outcome)
    if counts_by_outcome.keys() <= {sections.REJECTED_REPORT}:
        raise NoAcceptedReport("no delivered report has a stock header")
    return {name: counts_by_outcome.get(name, 0) for name in TARGET_TABLES}


def _clean_sections(parsed_df: DataFrame) -> dict[str, CleaningResult]:
    def clean_section(section: Section) -> tuple[str, CleaningResult]:
        section_df = sections.section_rows(parsed_df, section.name)
        return section.name, clean_and_report(section_df, section, sections.POSITION)

    with changed_settings(parsed_df.sparkSession, _SECTION_SCAN_SETTINGS):
        return dict(map_concurrently(parsed_df.sparkSession, clean_section, SECTIONS))


def _load(
    warehouse: Warehouse, cleaning_results: Mapping[str, CleaningResult], mode: LoadMode
) -> dict[str, int]:
    """Load both tables, assigning all ids first to minimize the time between the two writes.

    A full load overwrites each table. Ids are contiguous, so they give the number of rows written.
    """
    is_full_load = mode is LoadMode.FULL

    def prepare_table(name: str) -> tuple[str, Watermarks, DataFrame]:
        watermarks = (
            Watermarks()
            if is_full_load
            else _get_watermarks_before_append(warehouse.stored(TARGET_TABLES[name]))
        )
        return (
            name,
            watermarks,
            prepare_incremental_rows(
                watermarks, cleaning_results[name].rows, sections.POSITION
            ),
        )

    write = warehouse.replace if is_full_load else warehouse.append
    loaded_counts = {}
    for name, previous_watermarks, df in map_concurrently(
        warehouse.spark, prepare_table, TARGET_TABLES
    ):
        write(TARGET_TABLES[name], df)
        loaded_counts[name] = (
            warehouse.stored(TARGET_TABLES[name]).marks().last_id
            - previous_watermarks.last_id
        )
    return loaded_counts


def _get_watermarks_before_append(table: MonthlyTable) -> Watermarks:
    """Copy the seed, as appending would anyway, and reuse the copy's watermarks to avoid a scan."""
    table.take_over_seed()
    return table.marks()


def _verify(warehouse: Warehouse) -> Row:
    verification = verify_load(
        warehouse.read(RAW_SALES), warehouse.read(RAW_STOCK)
    ).first()
    log.info("raw tables: %s", verification.asDict())
    return verification
