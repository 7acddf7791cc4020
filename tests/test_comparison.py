"""Tests for the correctness and efficiency of diffing two versions of a dataset."""

import pytest

from tests.by_hand import lines, shown
from tests.support import get_final_plan, make_row, write_tables, written_plans
from weftmart.plans import comparison
from weftmart.plans.queries import warehouse_diff
from weftmart.schemas import create_small_dataframe

COLUMNS = {"key": "string", "a": "string", "b": "string", "gross_amount": "int"}


def test_unchanged_rows_are_filtered_before_joins(spark, as_if_large, monkeypatch):
    join_row_counts = []
    original_lookup = comparison.lookup

    def spy_lookup(df, *args):
        join_row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(comparison, "lookup", spy_lookup)
    common = [(f"K{n}", "x", None, n) for n in range(500)]
    old = [
        ("gone", "x", "x", 1),
        (None, "x", None, 1),
        ("mix", "x", "y", 1),
        ("mix", "y", "x", 1),
    ]
    new = [
        ("come", "x", "x", 2),
        (None, None, "x", 1),
        ("mix", "x", "x", 1),
        ("mix", "y", "y", 1),
    ]
    dfs = (
        create_small_dataframe(spark, rows, COLUMNS)
        for rows in (common + old, common + new + common[3:4])
    )

    assert shown(comparison.diff_by_key(*dfs, "key").toArrow()) == [
        "K3 changed a,b,gross_amount,key 1 2 3 6",
        "come added - 0 1 0 2",
        "gone removed - 1 0 1 0",
        "- changed a,b 1 1 1 1",
    ]
    assert max(join_row_counts) < 20


@pytest.mark.parametrize("summaries", [False, True])
def test_diff_handles_null_keys_duplicate_rows_and_empty_input(spark, summaries):
    def run_diff(old: list[tuple], new: list[tuple]) -> list[str]:
        dfs = (create_small_dataframe(spark, rows, COLUMNS) for rows in (old, new))
        return shown(comparison.diff_by_key(*dfs, "key", summaries).toArrow())

    common = [
        ("", None, None, None),
        *[("twice", "x", "x", 1)] * 2,
        ("more", "x", "x", 1),
    ]
    old = [(None, "x", None, None), ("mix", "x", "y", 1), ("mix", "y", "x", 1)]
    new = [
        (None, None, "x", None),
        ("mix", "x", "x", 1),
        ("mix", "y", "y", 1),
        common[-1],
    ]

    assert run_diff(common + old, common + new) == [
        "more changed a,b,gross_amount,key 1 2 1 2",
        "- changed a,b 1 1 0 0",
    ]
    assert run_diff(old, []) == ["mix removed - 2 0 2 0", "- removed - 1 0 0 0"]


def test_model_diffs_are_materialized_separately(spark, tmp_path):
    data_dir = write_tables(tmp_path, sales_transactions=[make_row(1)])
    plan = get_final_plan(warehouse_diff(spark, data_dir))
    assert "Exchange" not in plan and plan.count("FileScan") == len(
        comparison.COMPARISON_KEYS
    )


def test_each_reporting_view_is_computed_once(ask):
    with written_plans() as plans:
        diff = ask(
            "warehouse_diff",
            lines("gross", (100,)),
            pending_sales=lines("gross", (90,)),
        )

    changes = shown(diff, "model", "row_key", "change", "old_revenue", "new_revenue")
    for view, row_key, window_marker in [
        ("monthly_revenue", "2021-06", "lag(total_revenue#"),
        ("daily_sales_trend", "2021-06-05", " AS recent_revenue#"),
        ("size_distribution", "M", " AS all_revenue#"),
    ]:
        assert f"{view} {row_key} changed 100 90" in changes
        assert sum(window_marker in plan for plan in plans.values()) == 1
