"""Tests for data quality checks and audits against hand-computed results."""

from datetime import date, datetime, timedelta

from pyspark.sql.functions import explode, lit, sequence

from tests.by_hand import lines, shown
from tests.support import make_row
from weftmart.quality.audits import find_volume_anomalies


def test_gross_amount_of_exactly_150_percent_of_list_amount_passes(ask):
    sales = lines(
        "day style sku price gross",
        *(("06-09", "A", "X", 100, 150.01), ("06-01", "B", "X", 100, 150)),
        *(("06-02", "A", "Y", None, 999), ("06-03", "A", None, None, 0)),
    )
    failures = shown(
        ask("gross_amount_failures", sales), "sale_id", "undiscounted_amount"
    )
    assert failures == ["4 -", "5 100", "6 100"]


def test_failing_rows_are_listed_under_each_check_they_fail(ask):
    sales = lines("day gross", ("06-01", 100), ("06-02", None), ("2031-01-01", 1))
    failures = shown(
        ask("check_failing_rows", sales), "model", "column_name", "kind", "row_key"
    )
    assert failures == [
        "fact_sales date_key not_null 3",
        "fact_sales gross_amount not_null 2",
    ]


def test_orphans_include_empty_strings_and_customers_without_valid_sales(ask):
    sales = lines("who qty", ("ann", 1), ("BO", 0))
    stock = lines("day who sku", ("2030-12-31", "BO", None), ("2031-01-01", "BO", ""))
    orphans = shown(ask("orphan_references", sales, [*stock, make_row(3)]))
    assert orphans == ["customer BO 2 1", "date 2031-01-01 1 2", "sku  1 2"]


def test_rows_after_first_per_key_count_as_duplicates(ask):
    sales = lines(
        "who sku gross",
        ("a", None, None),
        ("A ", None, 5),
        ("A", None, 5),
        ("A", "", 5),
    )
    assert shown(ask("duplicate_sales_keys", sales)) == ["1 2021-06-05 A - M 3 2 10"]


def test_null_and_unknown_sizes_fan_out_on_same_join_key(ask):
    rows = [("A", "X", None, 1), ("A", "X", "unknown", 2), (None, "X", None, None)]
    sales = lines(
        "style sku size gross", *rows, ("A", None, "M", 1), ("B", None, "M", 1)
    )
    assert shown(ask("fact_fanout_audit", sales)) == ["X UNKNOWN 3 3 6 6"]


def test_layer_reconciliation_flags_fanout_and_out_of_range_dates(ask):
    rows = [("06-01", "A", "X", 1), ("06-01", "B", "X", 1), ("07-01", "A", "Y", 1)]
    sales = lines(
        "day style sku qty", *rows, ("07-01", "A", "Y", 0), ("1969-01-01", "A", "Y", 1)
    )
    assert shown(
        ask("layer_reconciliation", [*sales, make_row(9, transaction_date=None)])
    ) == [
        "1969-01 1 100 1 100 1 100 0 False",
        "2021-06 2 200 2 200 4 400 400 False",
        "2021-07 2 200 1 100 1 100 100 True",
        "none 1 100 0 0 0 0 0 True",
    ]


def test_month_label_audit_is_case_insensitive(ask):
    sales = lines("month_year", (" jun-21",), ("Jun-22",), ("June",), ("",), (None,))
    findings = shown(ask("month_label_audit", sales), "finding", "line_count")
    assert findings == ["agrees 1", "free_text 1", "missing 2", "other_month 1"]


def test_load_lag_uses_calendar_days_and_skips_nulls(ask):
    timestamps = [
        datetime(2021, 6, 5, 23, 59),
        datetime(2021, 6, 6),
        datetime(2021, 6, 6, 23),
        None,
    ]
    lags = shown(ask("load_lag_profile", lines("loaded_at", *zip(timestamps))))
    assert lags == ["0 1 100 33.33", "1 2 200 100"]


def test_detects_volume_anomalies_with_short_low_volume_history(spark):
    counts_by_day = {
        **dict.fromkeys(range(21), 4),
        7: 4000,
        8: 8,
        9: 9,
        10: 2,
        18: 1,
        19: 0,
    }
    rows = [
        (date(2021, 6, 1) + timedelta(day), count)
        for day, count in counts_by_day.items()
        if count
    ]
    counts_df = spark.createDataFrame(rows, "transaction_date date, rows int")
    raw_df = counts_df.select("transaction_date", explode(sequence(lit(1), "rows")))
    assert [day[8:] for day in shown(find_volume_anomalies(raw_df).toArrow())] == [
        *("08 4000 4 high", "10 9 4 high", "19 1 4 low", "20 0 4 missing")
    ]


def test_column_profile_distinguishes_spaces_from_other_whitespace(ask):
    sales = lines(
        "style size", ("", None), ("  ", None), ("\t", None), *[("é😀x", None)] * 2
    )
    profile = set(shown(ask("column_profile", sales)))
    assert len(profile) == 22
    assert {
        *(
            "sales_transactions style 5 0 4 2 2 3",
            "sales_transactions size 5 5 0 0 0 -",
        ),
        *("sales_transactions id 5 0 5 1 - -", "stock_inventory stock 0 0 0 0 - -"),
    } <= profile


def test_step_statistics_deduplicate_events(ask):
    def make_event(event_id, run_id, status, offset_seconds, rows_processed=None):
        timestamp = datetime(2021, 6, 30, 23, 59, 58) + timedelta(
            seconds=offset_seconds
        )
        values = event_id, run_id, "load", status, rows_processed, timestamp, timestamp
        columns = "id run_id step status rows_processed started_at completed_at".split()
        return dict(zip(columns, values, strict=True))

    events = [
        make_event(1, "a", "started", 0),
        make_event(2, "a", "started", 3),
        make_event(5, "b", "started", 1),
    ]
    events += [make_event(3, "a", "success", 4, 9), make_event(4, "a", "success", 5, 7)]
    statistics = shown(
        ask("step_statistics", etl_log=[*events, make_event(6, "c", "success", 0, 1)])
    )
    assert statistics == ["2021-06 load 2 1 7 5000000 5000000"]


def test_declared_rules_report_pass_warn_fail_or_invalid(ask):
    relationship_rule = {"kind": "relationships", "parent_table": "stock_inventory"}
    rules = [
        {"kind": "not_null", "severity": "warn"},
        {"kind": "unique", "severity": "WARN"},
        {"kind": "accepted_values", "accepted": ["A", "a", None]},
        {**relationship_rule, "parent_column": "sku"},
        {**relationship_rule, "parent_column": "stock"},
    ]
    target = {"checked_table": "sales_transactions", "checked_column": "sku"}
    rule_rows = [
        {"rule_id": rule_id, **target, **rule} for rule_id, rule in enumerate(rules)
    ]
    sales = lines("sku", ("A",), ("A",), ("a",), (None,), (None,))
    stock = lines("sku", ("A",))
    outcomes = shown(ask("declared_rule_checks", sales, stock, quality_rules=rule_rows))
    assert outcomes == [
        "0 2 0 warn",
        "1 2 1 fail",
        "2 0 0 pass",
        "3 1 1 fail",
        "4 - - invalid",
    ]


def test_rows_at_watermark_count_as_late(ask):
    sales = lines("day gross", ("06-05", 1), ("06-05", None))
    rows = [
        ("06-05", "ANN", None),
        ("06-05", "ANN", 2),
        ("06-04", "ANN", 1),
        ("06-05", "ann", 1),
    ]
    pending = lines("day who gross", *rows, ("06-06", "ANN", 1))
    late_rows = ask("late_rows_audit", sales, pending_sales=pending)
    findings = shown(late_rows, "pending_id", "days_behind", "finding", "stored_rows")
    assert findings == [
        "1 0 resent 2",
        "2 0 changed 2",
        "3 1 missing 0",
        "4 0 missing 0",
    ]


def test_text_limits_count_code_points_and_skip_dropped_rows(ask):
    rows = [("é" * 200 + " ", "06-05-21"), ("😀" * 201, "06-05-21"), ("x" * 300, None)]
    extract = [
        {
            "row_index": row_index,
            "customer_text": name,
            "date_text": day,
            "sku_text": "A",
        }
        for row_index, (name, day) in enumerate(rows)
    ]
    violations = shown(ask("text_limit_violations", sales_extract=extract))
    assert violations == ["sales 1 customer_name 201 200"]


def test_warehouse_diff_lists_only_changed_columns(ask):
    sales = lines("who sku gross", ("ANN", "X", 100), ("BO", "Y", 100))
    incoming_rows = [("ANN", "X", 1, 90), ("BO", "Y", 0, 0), ("AL", "Y", 1, 100)]
    pending = lines("who sku qty gross", *incoming_rows)
    diff = ask("warehouse_diff", sales, pending_sales=pending)
    changes = shown(
        diff, "model", "change", "changed_columns", "old_revenue", "new_revenue"
    )
    assert [change for change in changes if change.startswith(("dim", "fact"))] == [
        "dim_customer added - 0 100",
        "dim_customer changed avg_order_line_value,total_revenue 100 90",
        "dim_customer removed - 100 0",
        "dim_product changed total_revenue 100 90",
        "fact_sales added - 0 100",
        "fact_sales changed discount_amount,gross_amount 100 90",
        "fact_sales removed - 100 0",
    ]
