"""Check that merges, corrections and table maintenance avoid unnecessary I/O and lose no data."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from tests.by_hand import lines, shown
from tests.support import get_final_plan, make_df, make_row, sorted_rows, written_plans
from weftmart.plans import deliveries, star_corrections, star_updates, upkeep
from weftmart.plans.publishing import quarantine_offenders
from weftmart.session import changed_settings
from weftmart.sources.datasets import read_table
from weftmart.sources.monthly_tables import Watermarks
from weftmart.warehouse import models
from weftmart.warehouse.build import build_models
from weftmart.warehouse.models import FACT_SALES, RAW_SALES, RAW_STOCK


def write_raw_tables(warehouse, sales_rows: list[dict]) -> None:
    warehouse.replace(
        RAW_SALES, make_df(warehouse.spark, "sales_transactions", sales_rows)
    )
    warehouse.replace(
        RAW_STOCK, make_df(warehouse.spark, "stock_inventory", [make_row(1)])
    )


def files(warehouse, table) -> set[str]:
    return set(warehouse.read(table).inputFiles())


def get_partition_months(paths) -> set[str]:
    return {re.search(r"month=([^/]+)", path)[1] for path in paths}


def count_table_scans(warehouse, table, job) -> int:
    """Run the job and count the file scans of the table in its write plans."""
    full_path_conf = {"spark.sql.maxMetadataStringLength": 2000}
    with changed_settings(warehouse.spark, full_path_conf), written_plans() as plans:
        job()
    plan_lines = "\n".join(plans.values()).splitlines()
    return sum(
        "FileScan" in line and warehouse.stored(table).folder.path in line
        for line in plan_lines
    )


def test_merge_scans_once_each_for_affected_and_unaffected_rows(warehouse, as_if_large):
    edge_cases = [
        make_row(2, transaction_date=None),
        make_row(3, customer_name=None),
        make_row(4, "2021-06-06"),
    ]
    write_raw_tables(
        warehouse,
        [*[make_row(1, sku=None)] * 2, *edge_cases, make_row(5, customer_name="")],
    )
    pending_rows = lines(
        "sku size gross", (None, "M", 1), (None, "M", None), ("", None, 3)
    )
    pending_df = make_df(warehouse.spark, "pending_sales", pending_rows * 2)

    assert (
        count_table_scans(
            warehouse, RAW_SALES, lambda: deliveries.merge_sales(warehouse, pending_df)
        )
        == 2
    )
    deliveries.merge_sales(warehouse, pending_df.limit(0))

    merged = shown(warehouse.read(RAW_SALES).toArrow(), "id", "gross_amount")
    assert merged == ["1 -", "1 -", "2 100", "3 100", "4 100", "5 100", "6 3"]


def test_merge_rewrites_only_affected_partitions_and_is_visible_to_new_readers(
    spark, warehouse
):
    write_raw_tables(
        warehouse, lines("day gross", ("05-01", 1), ("06-01", 2), ("07-01", 3))
    )
    snapshot_df = warehouse.read(RAW_SALES)
    files_before = files(warehouse, RAW_SALES)

    deliveries.merge_sales(
        warehouse, make_df(spark, "pending_sales", lines("day", ("06-01",)))
    )

    assert get_partition_months(files(warehouse, RAW_SALES) ^ files_before) == {
        "2021-06"
    }
    assert sorted_rows(snapshot_df, "id", "gross_amount") == [(1, 1), (2, 2), (3, 3)]
    from_path_df = read_table(spark, warehouse.folder.path, RAW_SALES.name)
    for df in (
        warehouse.read(RAW_SALES),
        spark.table(RAW_SALES.qualified_name),
        from_path_df,
    ):
        assert sorted_rows(df, "id", "gross_amount") == [(1, 1), (2, 100), (3, 3)]


def test_failed_rewrite_leaves_partitions_and_watermarks_unchanged(warehouse):
    write_raw_tables(warehouse, lines("day", ("05-01",), ("06-01",)))
    table = warehouse.stored(RAW_SALES)
    failing_df = table.read().filter(
        assert_true(col("id") < 2, "made-up fault").isNull()
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.rewrite_months(failing_df, ["2021-05", "2021-06"])
    assert sorted_rows(table.read(), "id") == [(1,), (2,)]
    assert table.marks() == Watermarks(date(2021, 6, 1), 2)

    table.rewrite_months(table.read().limit(0), ["2021-05", "2021-06"])
    assert table.after(date(2021, 1, 1)).isEmpty() and table.marks() == Watermarks(
        None, 2
    )


def test_quarantined_delivery_is_not_reloaded(spark, warehouse):
    write_raw_tables(warehouse, [make_row(1)])
    pending_df = make_df(
        spark, "pending_sales", lines("day", ("06-06",), ("2068-01-01",))
    )
    deliveries.catch_up(warehouse, pending_df)

    assert quarantine_offenders(warehouse) == 1
    deliveries.merge_sales(warehouse, pending_df.filter("pending_id = 1"))
    deliveries.catch_up(warehouse, pending_df)

    assert sorted_rows(warehouse.read(RAW_SALES), "id") == [(1,), (2,)]
    assert sorted_rows(deliveries.read_delivery_receipts(warehouse), "loaded_rows") == [
        (2,)
    ]
    assert warehouse.stored(RAW_SALES).marks() == Watermarks(date(2021, 6, 6), 3)


def test_incremental_update_prunes_partitions_and_accumulates_stock_totals(
    spark, warehouse
):
    write_raw_tables(warehouse, lines("day", ("05-01",), ("06-01",)))
    build_models(warehouse, models.LAYERS["marts"])
    plan = get_final_plan(star_updates.read_unprocessed_lines(warehouse))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2021-06", plan)

    def refresh_totals() -> list[tuple]:
        return sorted_rows(
            star_updates.refresh_stock_totals(warehouse), "total_stock", "stock_records"
        )

    new_stock_df = make_df(
        spark, "stock_inventory", [make_row(2, "2021-06-06", stock=1)]
    )
    assert refresh_totals() == [(7, 1)]
    warehouse.append(RAW_STOCK, new_stock_df)
    assert refresh_totals() == refresh_totals() == [(8, 2)]
    warehouse.replace(RAW_STOCK, new_stock_df)
    assert refresh_totals() == [(1, 1)]


def test_correction_resumes_after_interruption_and_skips_unaffected_partitions(
    spark, warehouse, monkeypatch
):
    def collect_mart_rows() -> list:
        surrogate_keys = ("sale_id", "customer_key", "product_key")
        return [
            sorted_rows(warehouse.read(table).drop(*surrogate_keys))
            for table in models.LAYERS["marts"][1:]
        ]

    rows = [
        ("03-01", "BO", "X"),
        ("04-01", "BO", "Y"),
        ("05-01", "CY", "Z"),
        ("06-01", "BO", "Y"),
    ]
    write_raw_tables(warehouse, lines("day who sku", *rows))
    build_models(warehouse, models.LAYERS["marts"])
    files_before = files(warehouse, FACT_SALES)
    # A resent line, a cancellation, a correction, and a late-arriving line with a second style for X.
    pending_rows = [(*rows[1], "A1", 1), (*rows[2], "A1", 0), (*rows[3], "A1", 2)]
    pending_rows.append(("06-02", "AL", "X", "B2", 1))
    pending_df = make_df(
        spark, "pending_sales", lines("day who sku style qty", *pending_rows)
    )
    deliveries.merge_sales(warehouse, pending_df)

    with monkeypatch.context() as patch:
        patch.setattr(star_corrections, "_correct_facts", lambda *_: 0)
        star_corrections.correct_star(warehouse, pending_df)
    assert star_corrections.correct_star(warehouse, pending_df) == 5
    files_after = files(warehouse, FACT_SALES)
    corrected_rows = collect_mart_rows()
    assert star_corrections.correct_star(warehouse, pending_df) == 0

    assert files(warehouse, FACT_SALES) == files_after and get_partition_months(
        files_before & files_after
    ) == {"2021-04"}
    facts = warehouse.read(FACT_SALES).toArrow()
    assert shown(facts, "sale_id", "customer_key", "product_key", "quantity") == [
        *("1 1 1 1", "2 1 2 1", "4 1 2 2", "5 1 4 1", "6 3 1 1", "7 3 4 1")
    ]
    build_models(warehouse, models.LAYERS["marts"])
    assert corrected_rows == collect_mart_rows()


def test_correction_compares_only_delivered_lines_within_a_day(
    spark, warehouse, monkeypatch
):
    write_raw_tables(warehouse, [make_row(n, sku=f"S{n}") for n in range(1, 201)])
    build_models(warehouse, models.LAYERS["marts"])
    pending_df = make_df(spark, "pending_sales", lines("sku gross", ("S7", 5)))
    deliveries.merge_sales(warehouse, pending_df)
    compared_counts = []
    keyed_lines = star_corrections.facts.keyed_lines

    def spy_keyed_lines(sales, *dimensions):
        compared_counts.append(sales.count())
        return keyed_lines(sales, *dimensions)

    monkeypatch.setattr(star_corrections.facts, "keyed_lines", spy_keyed_lines)
    assert star_corrections.correct_star(warehouse, pending_df) == 1
    assert compared_counts == [1]
    amounts = sorted_rows(
        warehouse.read(FACT_SALES, bookkeeping=True), "raw_id", "gross_amount"
    )
    assert amounts == [(n, 5 if n == 7 else 100) for n in range(1, 201)]


def test_correction_scans_raw_sales_once_per_target_table(
    spark, warehouse, as_if_large
):
    rows = [(" ann ", None, None, 1), ("", "x ", None, 2), (None, "X", "M", 3)]
    write_raw_tables(warehouse, lines("who sku size gross", *rows, rows[1]))
    build_models(warehouse, models.LAYERS["marts"])
    key_columns = ("sale_id", "transaction_id", "customer_key", "product_key")
    keys_before = sorted_rows(warehouse.read(FACT_SALES), *key_columns)
    pending_rows = lines("who sku size gross", (*rows[0][:3], None), (*rows[1][:3], 5))
    pending_df = make_df(spark, "pending_sales", pending_rows * 2)
    deliveries.merge_sales(warehouse, pending_df)

    def run_correction() -> None:
        assert star_corrections.correct_star(warehouse, pending_df) == 3

    assert count_table_scans(warehouse, RAW_SALES, run_correction) == 3
    facts = warehouse.read(FACT_SALES, bookkeeping=True).toArrow()
    assert shown(facts, "raw_id", "sku", "gross_amount") == ["1 - -", "2 X 5", "4 X 5"]
    assert sorted_rows(facts, *key_columns) == keys_before


def test_compaction_merges_appended_files_and_supersedes_old_folders(spark, warehouse):
    write_raw_tables(warehouse, lines("day", ("05-01",), ("06-01",)))
    deliveries.catch_up(
        warehouse, make_df(spark, "pending_sales", [make_row(1), make_row(2)])
    )
    rows_before = sorted_rows(warehouse.read(RAW_SALES))

    assert upkeep.compact(warehouse) == {RAW_SALES.name: ["2021-06"]}
    assert upkeep.compact(warehouse) == {}

    assert (
        sorted_rows(warehouse.read(RAW_SALES)) == rows_before
        and len(files(warehouse, RAW_SALES)) == 2
    )
    assert deliveries.read_delivery_receipts(warehouse).count() == 1
    superseded_paths = [
        folder.path
        for folder in upkeep.find_superseded_folders(warehouse, models.RAW_TABLES)
    ]
    assert len(superseded_paths) == 2 and get_partition_months(superseded_paths) == {
        "2021-06"
    }
    assert not any(
        folder in path
        for folder in superseded_paths
        for path in files(warehouse, RAW_SALES)
    )
