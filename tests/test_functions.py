"""Test column expressions against values computed by hand or in plain Python.

The malformed input strings are synthetic.
"""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col
from weftmart.functions.amounts import breaks_amount_rule, is_amount_mismatch, ratio
from weftmart.functions.dates import date_key
from weftmart.functions.labels import customer_tier, stock_status
from weftmart.functions.parsing import parse_date, parse_decimal, parse_int
from weftmart.functions.text import strip
from weftmart.schemas import AMOUNT, QUANTITY, TOTAL, create_small_dataframe


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    df = create_small_dataframe(
        spark, [(value,) for value in expected], {"value": data_type}
    )
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\t a b\xa0\r\n": "a b", "\u3000": "", "\u200ba": "\u200ba", None: None}
    assert_maps(spark, strip, expected)


def test_parse_date_uses_month_day_year_with_pivot_year_69(spark):
    valid_cases = {
        "06-05-21": date(2021, 6, 5),
        "6-5-21": date(2021, 6, 5),
        "02-29-00": date(2000, 2, 29),
        "12-31-68": date(2068, 12, 31),
        "01-01-69": date(1969, 1, 1),
    }
    invalid_inputs = [
        "02-29-21",
        "13-05-21",
        "99-99-99",
        "06-05-2021",
        "6-5-1",
        "06/05/21",
        "",
        None,
    ]
    assert_maps(spark, parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "1,275.00": Decimal(1275),
        "+1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "25E-1": Decimal("2.5"),
        "9999999999.994": Decimal("9999999999.99"),
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
    }
    invalid_inputs = [
        "9999999999.995",
        "1e999999999",
        "inf",
        "NaN",
        "1 000",
        "٣",
        "",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert_maps(spark, lambda text: parse_decimal(text, AMOUNT), expected)


def test_parse_int_accepts_only_whole_numbers_in_range(spark):
    valid_cases = {"7.00": 7, "1e3": 1000, "-0": 0, "2,147,483,647": 2**31 - 1}
    invalid_inputs = ["2.5", "7.000000000001", "1e-20", "2147483648", "x"]
    assert_maps(spark, parse_int, valid_cases | dict.fromkeys(invalid_inputs))


def test_ratio_avoids_double_rounding(spark):
    rng = random.Random(2)
    just_under_half_a_cent = (Decimal("4999999999.99"), 10**12)
    pairs = [just_under_half_a_cent, (Decimal("0.01"), 2), (Decimal("-0.01"), 2)]
    pairs += [(Decimal(rng.randrange(-(10**9), 10**9)) / 100, n) for n in range(1, 200)]
    df = create_small_dataframe(
        spark, [*pairs, (Decimal(1), 0)], {"a": TOTAL, "b": "bigint"}
    )
    with localcontext(prec=60):
        expected = [(a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs]
    assert [actual for (actual,) in df.select(ratio("a", "b")).collect()] == [
        *expected,
        None,
    ]


def test_amount_rules_at_boundary_values(spark):
    cases = {
        ("2", "50", "101.00"): (False, False),
        ("2", "50", "98.99"): (True, False),
        ("2", "50", "150.00"): (True, False),
        ("2", "50", "150.01"): (True, True),
        ("2", None, "0"): (None, True),
        ("2", None, "100"): (None, None),
    }
    schema = {"quantity": QUANTITY, "unit_price": AMOUNT, "gross_amount": AMOUNT}
    df = create_small_dataframe(
        spark, [[text and Decimal(text) for text in c] for c in cases], schema
    )
    flags_df = df.select(is_amount_mismatch(), breaks_amount_rule())
    assert flags_df.collect() == list(cases.values())


def test_customer_tier_thresholds_are_inclusive(spark):
    expected = {
        None: "Bronze",
        Decimal("9999.99"): "Bronze",
        Decimal(10_000): "Silver",
        Decimal(50_000): "Gold",
        Decimal(100_000): "Platinum",
    }
    assert_maps(spark, customer_tier, expected, TOTAL)


def test_stock_status_is_out_of_stock_only_at_zero(spark):
    expected = {-1: "Low Stock", 0: "Out of Stock", 4: "Low Stock", 5: "In Stock"}
    assert_maps(spark, stock_status, expected, "int")


def test_date_key_is_null_outside_calendar_range(spark):
    expected = {
        date(2009, 12, 31): None,
        date(2010, 1, 1): 20100101,
        date(2030, 12, 31): 20301231,
        date(2031, 1, 1): None,
    }
    assert_maps(spark, lambda _: date_key("value"), expected, "date")
