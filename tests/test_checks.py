"""Tests for data quality failure counts and failing rows against a brute-force reference."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, make_row, sorted_rows
from weftmart.quality import checks
from weftmart.quality.audits import find_volume_anomalies
from weftmart.quality.checks import (
    Check,
    CheckKind,
    Severity,
    count_failures,
    failing_rows,
)
from weftmart.quality.suite import SUITE, ChecksFailed, SuiteResult
from weftmart.schemas import create_small_dataframe

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
PARENT_KEYS = [None, *BOUNDARY_VALUES, *range(100, 300), 100]
CHILD_KEYS = {
    "sound": [None, None, *BOUNDARY_VALUES, *range(100, 200)],
    "barely_faulty": [*BOUNDARY_VALUES, 63, 62],
    "faulty": random.Random(1).choices([None, *range(250, 350)], k=400),
}


def expected_violations_by_check(values: list, value_type: type) -> dict[Check, list]:
    non_null = [value for value in values if value is not None]
    accepted = tuple(map(value_type, range(100, 260)))
    return {
        Check("child", "id", CheckKind.NOT_NULL): [
            value for value in values if value is None
        ],
        Check("child", "id", CheckKind.UNIQUE): [
            value for value in non_null if non_null.count(value) > 1
        ],
        Check("child", "id", CheckKind.ACCEPTED_VALUES, accepted=accepted): [
            value for value in non_null if value not in accepted
        ],
        Check("child", "id", CheckKind.RELATIONSHIPS, parent=("parent", "key")): [
            value for value in non_null if int(value) not in PARENT_KEYS
        ],
        Check(
            "child", "id", CheckKind.BUSINESS_RULE, broken_when=lambda: col("id") < 0
        ): [value for value in non_null if int(value) < 0],
    }


@pytest.mark.parametrize("children", CHILD_KEYS)
@pytest.mark.parametrize(("kind", "sql_type"), [(int, "bigint"), (str, "string")])
def test_failure_counts_and_rows_match_brute_force(
    spark, as_if_large, children, kind, sql_type
):
    def cast_values(values: list) -> list:
        return [None if value is None else kind(value) for value in values]

    tables = {
        "child": create_small_dataframe(
            spark, list(zip(cast_values(CHILD_KEYS[children]))), {"id": sql_type}
        ),
        "parent": create_small_dataframe(
            spark, list(zip(cast_values(PARENT_KEYS))), {"key": sql_type}
        ),
    }
    expected_violations = expected_violations_by_check(
        cast_values(CHILD_KEYS[children]), kind
    )

    failure_counts = count_failures(list(expected_violations), tables)

    for check, values in expected_violations.items():
        assert failure_counts[check] == (len(values), len(set(values) - {None}))
        assert Counter(sorted_rows(failing_rows(check, tables))) == Counter(zip(values))


def test_unique_check_does_not_shuffle_distinct_strings(spark, monkeypatch):
    shuffled_values = []
    original_evidence = checks._evidence

    def spy_evidence(*args):
        shuffled_values.extend(sorted_rows(original_evidence(*args), "value"))
        return original_evidence(*args)

    monkeypatch.setattr(checks, "_evidence", spy_evidence)
    check = Check("lines", "key", CheckKind.UNIQUE)
    tables = {"lines": spark.range(300).selectExpr("md5(string(id)) AS key")}
    assert count_failures([check], tables) == {check: (0, 0)}
    assert shuffled_values == [(None,)] * 300


def test_flags_missing_low_and_high_volume_against_weekday_baseline(spark):
    days = [date(2021, 3, 1) + timedelta(offset) for offset in range(70)]
    volumes = {day: 6 if day.weekday() == 6 else 20 for day in days}
    volumes |= {days[42]: 0, days[49]: 41, days[50]: 40, days[51]: 9, days[52]: 10}
    rows = [
        make_row(0, str(day)) for day, volume in volumes.items() for _ in range(volume)
    ]

    assert sorted_rows(
        find_volume_anomalies(make_df(spark, "sales_transactions", rows))
    ) == [
        (days[42], 0, 20, "missing"),
        (days[49], 41, 20, "high"),
        (days[51], 9, 20, "low"),
    ]


def test_unique_check_encodes_strings_in_single_numeric_column(spark):
    check = Check("lines", "key", CheckKind.UNIQUE)
    tables = {"lines": spark.range(500).selectExpr("md5(string(id)) AS key")}

    shuffle_input = checks._evidence([check], tables, masked={check}).toArrow()

    assert [
        name
        for name in shuffle_input.column_names
        if len(shuffle_input[name].unique()) > 1
    ] == ["mask_no"]
    assert count_failures([check], tables) == {check: (0, 0)}
    tables_with_duplicates = {"lines": tables["lines"].union(tables["lines"].limit(3))}
    assert count_failures([check], tables_with_duplicates) == {check: (6, 3)}


def test_suite_has_62_distinct_checks():
    assert Counter(check.kind for check in set(SUITE)) == {
        CheckKind.UNIQUE: 17,
        CheckKind.NOT_NULL: 36,
        CheckKind.ACCEPTED_VALUES: 5,
        CheckKind.RELATIONSHIPS: 3,
        CheckKind.BUSINESS_RULE: 1,
    }


def test_suite_fails_on_errors_but_not_warnings():
    warning_check = Check("sales", "size", CheckKind.NOT_NULL, Severity.WARN)
    error_check = Check("sales", "id", CheckKind.UNIQUE)
    SuiteResult({warning_check: 3, error_check: 0}).raise_on_failure()
    with pytest.raises(ChecksFailed, match="unique check on sales.id"):
        SuiteResult({warning_check: 0, error_check: 1}).raise_on_failure()
