"""Test the daily refresh, exports and publishing, mostly through the CLI."""

import csv
import re
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pytest

from tests.support import (
    write_reports,
    make_df,
    make_row,
    make_report_text,
    sorted_rows,
    write_tables,
    written_plans,
)
from weftmart.cli import main
from weftmart.plans import exports
from weftmart.plans.drill import refresh_with_simulated_crashes
from weftmart.plans.publishing import QUARANTINED_SALES, quarantine_offenders
from weftmart.plans.refresh import RUN_SUMMARY
from weftmart.plans.run_log import RUN_LOG
from weftmart.quality.monitoring import run_history
from weftmart.warehouse import models
from weftmart.warehouse.build import build_models

VALID_LINES = [("06-05-21", "Ann", 100), ("07-05-21", "Bo", 110)]


def read_exported_rows(export_dir: Path, dataset: str) -> list[dict]:
    csv_texts = (
        part_file.read_text()
        for part_file in sorted((export_dir / dataset).glob("*.csv"))
    )
    return [row for text in csv_texts for row in csv.DictReader(text.splitlines())]


def test_interrupted_refresh_produces_complete_exports_and_summary(
    warehouse, folder, tmp_path
):
    reports_dir = write_reports(
        tmp_path / "in", make_report_text(VALID_LINES, VALID_LINES)
    )
    crash_points = [models.RAW_STOCK, models.FACT_SALES]

    stages = refresh_with_simulated_crashes(
        warehouse.folder, reports_dir, folder / "out", crash_points
    )

    assert {stage.status for stage in stages} == {"success"}
    assert [stage.attempts for stage in stages] == [2, 1, 2, 1, 1, 1, 1]
    assert sorted_rows(run_history(warehouse.read(RUN_LOG)), "outcome") == [
        ("failed",),
        ("success",),
    ]
    monthly_rows = read_exported_rows(tmp_path / "out", "monthly_revenue")
    assert [row["mom_growth_pct"] for row in monthly_rows] == ["", "10.00"]
    assert all(
        read_exported_rows(tmp_path / "out", model.name)
        for model in exports.EXPORTED_MODELS
    )
    summary = dict(sorted_rows(warehouse.read(RUN_SUMMARY), "metric", "value"))
    assert (summary["raw.sales_transactions"], summary["total_revenue"]) == (2, 210)


def test_cli_loads_extends_and_queries_warehouse(spark, tmp_path):
    def run_and_read_output(*command: str) -> list[tuple]:
        output_path = str(tmp_path / uuid4().hex)
        assert main([*command, "--output", output_path]) == 0
        return sorted_rows(spark.read.parquet(output_path))

    root = str(tmp_path / "warehouse")
    data_dir = write_tables(
        tmp_path / "data", pending_sales=[make_row(1, "2023-01-02")]
    )
    pending_path = f"{data_dir}/pending_sales.parquet"
    steps = {
        "load": [
            write_reports(tmp_path / "in", make_report_text(VALID_LINES, VALID_LINES))
        ],
        "build": [],
        "catch-up": [pending_path],
        "merge": [pending_path],
        "extend": [],
        "correct": [pending_path],
        "compact": [],
        "superseded": [str(tmp_path / "out")],
        "verify": [],
        "check": [],
        "export": [str(tmp_path / "out")],
        "summary": [],
    }
    for command, args in steps.items():
        assert main([command, root, *args]) == 0

    monthly_rows = run_and_read_output(
        "sql", root, "SELECT year_month, total_revenue FROM warehouse.monthly_revenue"
    )
    assert monthly_rows == [("2021-06", 100), ("2021-07", 110), ("2023-01", 100)]
    assert [
        row[-1]
        for row in run_and_read_output("trend", root, "2023-01-01", "2023-01-02")
    ] == [0, 50]
    assert run_and_read_output("compare", root, root) == []
    assert run_and_read_output("query", "tier_histogram", root) == [("Bronze", 2, 310)]
    assert [run[1:6] for run in run_and_read_output("query", "run_history", root)] == [
        ("success", "load", 4, 4, 4)
    ]


def test_command_on_empty_warehouse_reports_missing_table(spark, tmp_path, caplog):
    assert main(["verify", str(tmp_path)]) == 1
    assert "raw.sales_transactions does not exist" in caplog.text


def test_watch_ingests_reports_from_folder(spark, tmp_path, capsys):
    reports_dir = write_reports(tmp_path / "in", make_report_text(VALID_LINES))
    assert main(["watch", reports_dir, str(tmp_path / "intake"), "--once"]) == 0
    assert "210.00" in capsys.readouterr().out


def test_failed_checks_block_export_until_invalid_rows_are_quarantined(
    spark, tmp_path, capsys
):
    reports_dir = write_reports(
        tmp_path / "in", make_report_text([*VALID_LINES, ("07-06-21", "Cy", 7777)])
    )
    root = str(tmp_path / "warehouse")
    export_dir = tmp_path / "out"

    assert main(["refresh", root, reports_dir, str(export_dir), "--retries", "0"]) == 1
    assert "checks     failed" in capsys.readouterr().out
    assert not export_dir.exists()

    assert (
        main(["failing-rows", root, "fact_sales", "gross_amount", "business_rule"]) == 0
    )
    assert "7777.00" in capsys.readouterr().out

    assert main(["publish", root, str(export_dir)]) == 0
    assert [
        row["gross_amount"] for row in read_exported_rows(export_dir, "fact_sales")
    ] == ["100.00", "110.00"]


def test_invalid_rows_are_quarantined_once_with_reason(spark, warehouse):
    rows = [
        make_row(1),
        make_row(2, gross_amount=None),
        make_row(3, "1969-01-01"),
        make_row(4, unit_price=Decimal(0)),
        make_row(5, quantity=Decimal(0)),
    ]
    # Reloading the rows simulates a crash between the quarantine write and the raw table rewrite.
    for _ in range(2):
        warehouse.replace(models.RAW_SALES, make_df(spark, "sales_transactions", rows))
        assert quarantine_offenders(warehouse) == 3

    assert sorted_rows(warehouse.read(models.RAW_SALES), "id") == [(1,), (5,)]
    assert sorted_rows(warehouse.read(QUARANTINED_SALES), "id", "reason") == [
        (2, "missing_amount"),
        (3, "outside_calendar"),
        (4, "amount_rule"),
    ]


@pytest.mark.parametrize("stored", [False, True])
def test_quarantine_does_not_shuffle_valid_rows(spark, tmp_path, stored):
    rows = [make_row(1), make_row(2, gross_amount=None), make_row(3, "2021-07-01")]
    warehouse = models.create_scratch_warehouse(
        spark, write_tables(tmp_path, sales_transactions=rows)
    )
    sales_table = warehouse.stored(models.RAW_SALES)
    if stored:
        sales_table.replace(sales_table.read())

    with written_plans() as plans:
        assert quarantine_offenders(warehouse) == 1

    (rewrite_plan,) = (
        plan for path, plan in plans.items() if path.startswith(sales_table.folder.path)
    )
    assert "Exchange" not in rewrite_plan
    assert sorted_rows(sales_table.read(), "id") == [(1,), (3,)]
    assert sorted_rows(sales_table.in_months(["2021-07"]), "id") == [(3,)]


def test_export_and_summary_tolerate_missing_datasets(warehouse, folder):
    build_models(warehouse, [models.DIM_DATE])

    results = exports.export_datasets(warehouse, folder / "out")
    summary = sorted_rows(exports.summarise(warehouse), "status", "metric", "value")

    assert [result[:3] for result in results if not result.error] == [
        ("dim_date", "success", 7670)
    ]
    assert [result.status for result in results].count("failed") == 8
    assert [status for status, *_ in summary[:-1]] == ["missing"] * 11
    assert summary[-1] == ("ok", "warehouse.dim_date", 7670)
