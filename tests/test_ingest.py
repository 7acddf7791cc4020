"""Test report splitting and cleaning on hand-written reports with synthetic errors."""

import logging
from hashlib import md5

from tests.support import SALES_HEADER, STOCK_HEADER, make_df, report_rows, sorted_rows
from weftmart.ingest import cleaning
from weftmart.ingest.cleaning import SALES, STOCK

REPORT = [
    (SALES_HEADER, "header"),
    ('0,06-05-21,Jun-21,"Bo ""B"", & Co",A1,N/A, M,1,"1,275.00",1275', "sales"),
    ("1,,Jun-21,Ann,A1,A1-KR-M,M,1,1,1", "sales"),
    ("2,a remark too short to end the section", "sales"),
    (" \t", "blank"),
    ('3,06-05-21,"open', "broken_quoting"),
    ("4,06-05-21,,,,,,,,,", "too_many_fields"),
    ("5,A1,12,,,,,,,", "summary"),
    ("6,06-05-21,Jun-21,Ann,A1,A1-KR-M,M,1,1,1", "summary"),
    ("7,CUSTOMER,DATE,SKU,Style,Months,PCS,RATE,GROSS AMT,Stock", "header"),
    ("8,Ann,06-05-21,A1-KR-M,A1,Jun-21,1,1,1,7", "stock"),
    (STOCK_HEADER, "stock"),
]


def lines(spark):
    reports = {1: [text for text, _ in REPORT], 2: [SALES_HEADER, REPORT[1][0]]}
    return make_df(spark, "report_lines", report_rows(reports))


def extract(spark, section, *row_overrides: dict):
    valid_row = {
        "date_text": "06-05-21",
        "customer_text": "Ann",
        "style_text": "A1",
        "sku_text": "A1-KR-M",
        "size_text": "M",
        "pcs_text": "1",
        "rate_text": "100",
        "gross_text": "100",
        "stock_text": "7",
    }
    rows = [
        {**valid_row, **overrides, "row_index": index}
        for index, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, f"{section.name}_extract", rows[::-1])


def test_sizes_are_normalised_before_filling_missing_skus(spark):
    raw_df = extract(
        spark,
        SALES,
        {"sku_text": None, "size_text": " xl"},
        {"sku_text": " ", "size_text": "Xl"},
        {"sku_text": None, "size_text": None},
        {"sku_text": None, "style_text": None},
        {"sku_text": "A1-KR-"},
    )
    skus = [sku for _, sku in sorted_rows(SALES.add_types(raw_df), "row_index", "sku")]
    assert skus == ["A1-KR-XL", "A1-KR-Xl", None, None, None]


def test_each_row_is_kept_or_rejected_with_a_reason(spark, as_if_large):
    raw_df = extract(
        spark,
        SALES,
        {},
        {"date_text": "6-5-21", "customer_text": "Ann\t"},
        {"gross_text": "90"},
        {"customer_text": "ANN"},
        {"customer_text": " "},
        {"date_text": " "},
        {"date_text": "99-99-99", "customer_text": None},
        {"customer_text": None},
    )
    valid_df = cleaning.clean_rows(raw_df, SALES, ["row_index"])
    assert sorted_rows(valid_df, "row_index", "customer_name") == [
        (0, "Ann"),
        (3, "ANN"),
        (4, ""),
    ]
    assert sorted_rows(
        cleaning.get_rejected_rows(raw_df, SALES),
        "row_index",
        "reason",
        "kept_row_index",
    ) == [
        (1, "duplicate", 0),
        (2, "conflict", 0),
        (5, "missing_date", None),
        (6, "bad_date", None),
        (7, "missing_customer", None),
    ]


def test_transaction_id_hashes_canonical_string(spark):
    typed_df = SALES.add_types(
        extract(spark, SALES, {"size_text": None, "rate_text": "1e2"})
    )
    expected = md5(b"2021-06-05|Ann|A1-KR-M||1.00|100.00").hexdigest()[:16]
    assert typed_df.select(cleaning.transaction_id()).first()[0] == expected


def test_suspect_values_are_logged_without_dropping_rows(spark, caplog):
    raw_df = extract(
        spark, STOCK, {"stock_text": "2.5"}, {"sku_text": "B", "gross_text": "101.01"}
    )
    with caplog.at_level(logging.INFO, "weftmart"):
        cleaned = cleaning.clean_and_report(raw_df, STOCK, ["row_index"])
    assert sorted_rows(cleaned.rows, "row_index", "stock") == [(0, None), (1, 7)]
    assert "kept 2 of 2 rows" in caplog.text
    assert "1 values of stock are not whole numbers" in caplog.text
    assert "1 kept rows (50.0%) are billed more than 1.00 off" in caplog.text
