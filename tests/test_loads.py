"""Test warehouse state after full and incremental loads, including reruns and interruptions."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    SALES_HEADER,
    write_reports,
    make_df,
    make_row,
    make_report_text,
    sorted_rows,
    write_tables,
    written_plans,
)
from weftmart.plans import deliveries, month_store, star_updates
from weftmart.plans.etl import REJECTED_LINES, LoadMode, NoAcceptedReport, run_etl
from weftmart.plans.run_log import MAX_ERROR_LENGTH, RUN_LOG, RunLog
from weftmart.quality.monitoring import order_events
from weftmart.sources import monthly_tables
from weftmart.warehouse import models
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import RAW_SALES, RAW_STOCK
from weftmart.warehouse.staging import stage_sales

MONDAY_REPORT = make_report_text(
    sales=[("06-07-21", "Bo", 100), ("06-06-21", "Ann", 100)],
    stock=[("06-06-21", "Ann", 100)],
)


def write_raw_sales(warehouse, *rows: dict) -> None:
    warehouse.replace(RAW_SALES, make_df(warehouse.spark, "sales_transactions", rows))


def test_full_load_overwrites_tables_and_keeps_first_row_per_key(warehouse, tmp_path):
    write_raw_sales(warehouse, make_row(70))
    # The unclosed quote is a synthetic error.
    resent_report = make_report_text(
        [("06-07-21", "Bo", 90), ("06-07-21", '"Cy', 1), ("06-08-21", "Cy", 100)]
    )

    result = run_etl(
        warehouse, write_reports(tmp_path / "in", MONDAY_REPORT, resent_report)
    )

    assert (result.extracted["sales"], result.loaded) == (4, {"sales": 3, "stock": 1})
    loaded_rows = sorted_rows(
        warehouse.read(RAW_SALES), "id", "customer_name", "gross_amount"
    )
    assert loaded_rows == [(1, "Bo", 100), (2, "Ann", 100), (3, "Cy", 100)]
    assert warehouse.read(RAW_SALES).filter("loaded_at IS NULL").isEmpty()
    rejected_rows = sorted_rows(
        warehouse.read(REJECTED_LINES), "report_id", "line_no", "reason"
    )
    assert rejected_rows == [(1, 2, "broken_quoting")]
    assert (
        run_etl(warehouse, None, LoadMode.VERIFY_ONLY).verification
        == result.verification
    )
    events_df = order_events(warehouse.read(RUN_LOG))
    assert sorted_rows(
        events_df, "event_no", "step", "status", "rows_processed", "completed"
    ) == [
        (1, "extract", "started", None, False),
        (2, "extract", "success", 5, True),
        (3, "transform", "started", None, False),
        (4, "transform", "success", 4, True),
        (5, "load", "started", None, False),
        (6, "load", "success", 4, True),
        (7, "pipeline", "success", 4, True),
    ]


def test_load_parses_lines_into_fields_once(warehouse, tmp_path):
    with written_plans() as plans:
        result = run_etl(warehouse, write_reports(tmp_path / "in", MONDAY_REPORT))

    assert result.loaded == {"sales": 2, "stock": 1}
    assert sum("regexp_extract_all(" in plan for plan in plans.values()) == 1


def test_each_load_step_prunes_partitions_by_outcome(warehouse, tmp_path):
    # The malformed lines and the report without a stock header are synthetic.
    sales_rows = [
        *[("06-07-21", "Bo", "")] * 2,
        ("", "Cy", 1),
        ("06-07-21", "", 1),
        ("", '"', 1),
    ]
    reports_path = write_reports(
        tmp_path / "in", make_report_text(sales_rows) + "\n\n", SALES_HEADER, ""
    )

    with written_plans() as plans:
        result = run_etl(warehouse, reports_path)

    assert result.extracted == {"sales": 4, "stock": 0}
    assert result.cleaned == result.loaded == {"sales": 1, "stock": 0}
    rejected_rows = sorted_rows(
        warehouse.read(REJECTED_LINES), "report_id", "line_no", "reason"
    )
    assert rejected_rows == [(0, 5, "broken_quoting"), (1, 0, "rejected_report")]
    assert (
        len(re.findall(r"PartitionFilters: \[[^\]]*outcome", "".join(plans.values())))
        == 3
    )


def test_empty_delivery_raises_no_accepted_report(warehouse, tmp_path):
    with pytest.raises(NoAcceptedReport):
        run_etl(warehouse, write_reports(tmp_path / "in", ""))
    assert warehouse.read(REJECTED_LINES).isEmpty()


def test_existing_rows_are_scanned_once_for_watermarks(spark, tmp_path, monkeypatch):
    scanned_counts = []
    read_marks = monthly_tables.read_marks

    def spy_read_marks(rows, *args, **kwargs):
        scanned_counts.append(rows.count())
        return read_marks(rows, *args, **kwargs)

    monkeypatch.setattr(monthly_tables, "read_marks", spy_read_marks)
    rows = [
        *[make_row(1, "2021-06-06")] * 2,
        make_row(9, transaction_date=None, customer_name=None),
    ]
    data_dir = write_tables(tmp_path / "data", sales_transactions=rows)
    warehouse = models.create_scratch_warehouse(spark, data_dir)

    result = run_etl(
        warehouse, write_reports(tmp_path / "in", MONDAY_REPORT), LoadMode.INCREMENTAL
    )

    assert result.loaded == {"sales": 1, "stock": 1}
    assert sorted_rows(warehouse.read(RAW_SALES), "id") == [(1,), (1,), (9,), (10,)]
    assert (
        sum(scanned_counts)
        == result.verification.sales_count + result.verification.stock_count
    )


def test_first_append_copies_existing_rows_without_shuffle(spark, tmp_path):
    rows = [make_row(1, "2021-05-01"), make_row(2)]
    data_dir = write_tables(tmp_path / "data", sales_transactions=rows)
    warehouse = models.create_scratch_warehouse(spark, data_dir)
    sales_table = warehouse.stored(RAW_SALES)

    with written_plans() as plans:
        run_etl(
            warehouse,
            write_reports(tmp_path / "in", MONDAY_REPORT),
            LoadMode.INCREMENTAL,
        )

    copy_plan, _ = (
        plan for path, plan in plans.items() if path.startswith(sales_table.folder.path)
    )
    assert "Exchange" not in copy_plan
    assert sorted_rows(sales_table.in_months(["2021-05"]), "id") == [(1,)]
    assert sorted_rows(sales_table.in_months(["2021-06"]), "id") == [(2,), (3,), (4,)]


def test_reports_with_skewed_sizes_are_distributed_without_shuffle(warehouse, tmp_path):
    large_report = make_report_text([("06-07-21", "Bo", 100)] * 12_000)

    with written_plans() as plans:
        result = run_etl(
            warehouse,
            write_reports(tmp_path / "in", *[large_report] * 4, *[MONDAY_REPORT] * 12),
        )

    assert result.extracted == {"sales": 48_024, "stock": 12}
    assert not any("hashpartitioning(place" in plan for plan in plans.values())


def test_incremental_load_uses_separate_watermark_per_table(warehouse, tmp_path):
    new_rows = [("06-07-21", "Cy", 100), ("06-08-21", "Cy", 100)]
    monday_path = write_reports(tmp_path / "monday", MONDAY_REPORT)
    tuesday_path = write_reports(
        tmp_path / "tuesday", make_report_text(new_rows, new_rows)
    )

    runs = [
        run_etl(warehouse, path, LoadMode.INCREMENTAL)
        for path in (monday_path, tuesday_path, tuesday_path)
    ]

    assert [(run.loaded["sales"], run.loaded["stock"]) for run in runs] == [
        (2, 1),
        (1, 2),
        (0, 0),
    ]
    assert sorted_rows(warehouse.read(RAW_STOCK), "id") == [(1,), (2,), (3,)]
    assert sorted_rows(warehouse.read(RUN_LOG), "id") == list(zip(range(1, 22)))


def test_failed_load_is_logged_and_leaves_raw_tables_unchanged(warehouse, tmp_path):
    write_raw_sales(warehouse, make_row(70))
    with pytest.raises(NoAcceptedReport):
        run_etl(warehouse, write_reports(tmp_path / "in", SALES_HEADER))
    assert sorted_rows(warehouse.read(RAW_SALES), "id") == [(70,)]
    events = sorted_rows(warehouse.read(RUN_LOG), "step", "status")
    assert events == [("extract", "started"), ("pipeline", "failed")]


def test_arbitrarily_named_files_load_identically_from_any_folder(warehouse, tmp_path):
    for folder_name in ("north", "south", "east"):
        (tmp_path / folder_name).mkdir()
        for day, gross in (("02", 90), ("01", 100)):
            text = make_report_text(
                [("06-01-21", "Ann", gross), ("06-01-21", day, gross)]
            )
            (tmp_path / folder_name / f"sales_2021-06-{day}.csv").write_text(text)
        run_etl(warehouse, str(tmp_path / folder_name))
        loaded_rows = sorted_rows(
            warehouse.read(RAW_SALES), "id", "customer_name", "gross_amount"
        )
        assert loaded_rows == [(1, "Ann", 100), (2, "01", 100), (3, "02", 90)]


def test_each_run_records_mode_duration_and_rejected_lines(warehouse, tmp_path):
    # The unclosed quote is a synthetic error.
    first_run = run_etl(
        warehouse,
        write_reports(tmp_path / "a", MONDAY_REPORT + '\n"'),
        LoadMode.INCREMENTAL,
    )
    with pytest.raises(NoAcceptedReport) as exc_info:
        run_etl(warehouse, write_reports(tmp_path / "b", SALES_HEADER))
    runs = [first_run, exc_info.value.report]

    assert [f"{run.mode} {run.status}" for run in runs] == [
        "incremental success",
        "full failed",
    ]
    assert first_run.started_at < first_run.completed_at <= runs[1].started_at
    assert first_run.duration_seconds > 0
    pipeline_events_df = warehouse.read(RUN_LOG).filter("step = 'pipeline'")
    assert sorted_rows(
        pipeline_events_df, "completed_at", "run_id", "mode", "duration_seconds"
    ) == [
        (run.completed_at, run.run_id, run.mode, run.duration_seconds) for run in runs
    ]
    rejected_rows = sorted_rows(warehouse.read(REJECTED_LINES), "reason", "run_id")
    assert rejected_rows == [
        ("broken_quoting", first_run.run_id),
        ("rejected_report", runs[1].run_id),
    ]


def test_long_error_is_truncated_in_log_but_raised_in_full(warehouse):
    with pytest.raises(OSError, match="x{900}"), RunLog(
        warehouse, "full"
    ).recording_failure():
        raise OSError("x" * 900)
    assert len(warehouse.read(RUN_LOG).first().details) == MAX_ERROR_LENGTH


def test_deliveries_are_processed_exactly_once_across_restarts(spark, warehouse):
    write_raw_sales(warehouse, make_row(70, "2021-06-05"))
    row_specs = [(1, 5, 6), (2, 7, 6), (3, 6, 7), (5, 8, 8), (4, 9, 8)]
    rows = [
        make_row(n, f"2021-06-0{day}", delivered_on=date(2021, 6, delivery_day))
        for n, day, delivery_day in row_specs
    ]
    pending_df = make_df(spark, "pending_sales", rows)

    deliveries.catch_up(warehouse, pending_df, through=date(2021, 6, 6))
    deliveries.catch_up(warehouse, pending_df)
    deliveries.catch_up(warehouse, pending_df)

    stored_rows = sorted_rows(warehouse.read(RAW_SALES), "id", "transaction_date")
    assert [(row_id, sale_date.day) for row_id, sale_date in stored_rows] == [
        (70, 5),
        (71, 7),
        (72, 9),
        (73, 8),
    ]
    receipts = sorted_rows(
        deliveries.read_delivery_receipts(warehouse), "delivered_on", "loaded_rows"
    )
    assert [loaded_count for _, loaded_count in receipts] == [1, 0, 2]


def test_merge_is_idempotent_and_timestamps_only_changed_rows(
    spark, warehouse, as_if_large
):
    write_raw_sales(
        warehouse, make_row(1, sku=None), make_row(2, sku=None), make_row(5)
    )
    versions = [make_row(1, sku=None, style="old"), make_row(9, sku=None, style=None)]
    pending_df = make_df(
        spark,
        "pending_sales",
        [*versions, make_row(3), make_row(4, customer_name="ann")],
    )

    columns = ("id", "style", "action", "loaded_at")
    merged = sorted_rows(deliveries.merge_sales(warehouse, pending_df), *columns)
    rerun_df = deliveries.merge_sales(warehouse, pending_df)

    assert [(*row, loaded_at > datetime(2022, 1, 1)) for *row, loaded_at in merged] == [
        (1, None, "updated", True),
        (2, None, "updated", True),
        (5, "A1", "unchanged", False),
        (6, "A1", "inserted", True),
    ]
    expected = [
        (row_id, style, "unchanged", loaded_at)
        for row_id, style, _, loaded_at in merged
    ]
    assert sorted_rows(rerun_df, *columns) == expected


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_ones(spark, folder):
    def make_staged_df(*rows: dict):
        return stage_sales(make_df(spark, "sales_transactions", rows))

    store = folder / "months"
    may_row = make_row(1, "2021-05-31")
    month_store.write_months(store, make_staged_df(may_row, make_row(2, "2021-06-01")))
    may_files = (store / "month_key=2021-05").names()
    corrected_df = make_staged_df(
        may_row,
        make_row(2, "2021-06-01", quantity=Decimal(0)),
        make_row(3, "2021-07-01"),
    )

    for _ in range(2):
        month_store.refresh_months(store, corrected_df, ["2021-06", "2021-07"])
        assert sorted_rows(month_store.read_months(store)) == sorted_rows(corrected_df)

    assert (store / "month_key=2021-05").names() == may_files
    assert not (store / "month_key=2021-06").exists()


def test_incremental_star_update_preserves_surrogate_keys_and_matches_full_rebuild(
    spark, warehouse
):
    def collect_without_key(table, surrogate_key: str) -> list[tuple]:
        return sorted_rows(warehouse.read(table).drop(surrogate_key))

    write_raw_sales(warehouse, make_row(1, customer_name="BO"))
    warehouse.replace(RAW_STOCK, make_df(spark, "stock_inventory", [make_row(1)]))
    build_models(warehouse, models.LAYERS["marts"])
    new_rows = [
        make_row(2, "2021-06-09", style="A0", sku="A0"),
        make_row(3, "2021-06-07", customer_name="BO"),
    ]
    warehouse.append(RAW_SALES, make_df(spark, "sales_transactions", new_rows))

    # Simulate an earlier run that was interrupted after merging the customer dimension.
    star_updates.merge_customers(warehouse, warehouse.read(models.STG_SALES))
    assert star_updates.extend_star(warehouse).count() == 2
    assert star_updates.extend_star(warehouse).isEmpty()

    keys = sorted_rows(
        warehouse.read(models.FACT_SALES), "sale_id", "customer_key", "product_key"
    )
    assert keys == [(1, 1, 1), (2, 1, 1), (3, 2, 2)]
    dimensions = {
        models.DIM_CUSTOMER: "customer_key",
        models.DIM_PRODUCT: "product_key",
    }
    incremental_rows = [
        collect_without_key(*dimension) for dimension in dimensions.items()
    ]
    build_models(warehouse, list(dimensions))
    assert incremental_rows == [
        collect_without_key(*dimension) for dimension in dimensions.items()
    ]
