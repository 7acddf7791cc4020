"""Checks that analysts declare as rows of a rule table instead of in code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from weftmart.quality.checks import Check, CheckKind, Severity, count_failures
from weftmart.schemas import create_small_dataframe

CHECKABLE_TABLES = ("sales_transactions", "stock_inventory", "pending_sales", "etl_log")

_RESULT_COLUMNS = {
    "rule_id": "bigint",
    "failing_rows": "bigint",
    "failing_values": "bigint",
    "status": "string",
}


def run_rules(rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result per rule. Rules that can't run are ``invalid`` and don't block the rest.

    The rules are collected to the driver because they are needed to build the query plan. The
    data is not collected. Duplicate checks are run only once.
    """
    dtypes = {
        (name, column): dtype
        for name, df in tables.items()
        for column, dtype in df.dtypes
    }
    checks_by_rule = {
        rule.rule_id: _rule_to_check(rule, dtypes) for rule in rules.collect()
    }
    checks = list(dict.fromkeys(check for check in checks_by_rule.values() if check))
    results = {
        check: (*counts, check.status(counts.rows))
        for check, counts in count_failures(checks, tables).items()
    }
    invalid = (None, None, "invalid")
    rows = [
        (rule_id, *results.get(check, invalid))
        for rule_id, check in checks_by_rule.items()
    ]
    return create_small_dataframe(rules.sparkSession, rows, _RESULT_COLUMNS)


def _rule_to_check(rule: Row, dtypes: Mapping[tuple[str, str], str]) -> Check | None:
    """Convert a rule to a check. Return None for unknown names or incompatible column types."""
    target = (rule.checked_table, rule.checked_column)
    parent = (rule.parent_table, rule.parent_column)
    if target not in dtypes:
        return None
    severity = Severity.WARN if rule.severity == Severity.WARN else Severity.ERROR
    match rule.kind:
        case CheckKind.NOT_NULL | CheckKind.UNIQUE:
            return Check(*target, CheckKind(rule.kind), severity)
        case CheckKind.ACCEPTED_VALUES if dtypes[target] == "string":
            accepted = tuple(
                value for value in rule.accepted or () if value is not None
            )
            return Check(
                *target, CheckKind.ACCEPTED_VALUES, severity, accepted=accepted
            )
        case CheckKind.RELATIONSHIPS if dtypes.get(parent) == dtypes[target]:
            return Check(*target, CheckKind.RELATIONSHIPS, severity, parent=parent)
        case _:
            return None
