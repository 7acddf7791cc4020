"""Column checks, evaluated together: one scan per table and one shuffle of values for all checks.

Each check emits at most one candidate per row: a null, a value that isn't accepted, or a value to
test for uniqueness or referential integrity. Values are partially aggregated before the shuffle,
so a skewed value that covers a third of a table costs one row per task.

Partial aggregation can't reduce distinct ids. They are dense, however, so they are packed into
bitmasks, 64 per row. This detects exactly whether a check fails, but not the failure count, so
only failed checks are rerun without bitmasks. String uniqueness checks use the same encoding on
hashes: if all hashes are distinct, so are the strings.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from weftmart.operators.joins import salted_lookup


class CheckKind(StrEnum):
    """The type of constraint a check enforces. Nulls fail only ``NOT_NULL``."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"
    ACCEPTED_VALUES = "accepted_values"
    RELATIONSHIPS = "relationships"
    BUSINESS_RULE = "business_rule"


class Severity(StrEnum):
    """Whether failing rows produce a warning or block publishing."""

    WARN = "warn"
    ERROR = "error"


@dataclass(frozen=True)
class Check:
    """A constraint on one column. Depending on the kind, one of the last three fields is set.

    ``parent`` is the referenced table and column. ``broken_when`` returns the failure predicate.
    """

    table: str
    column: str
    kind: CheckKind
    severity: Severity = Severity.ERROR
    accepted: tuple = ()
    parent: tuple[str, str] | None = None
    broken_when: Callable[[], Column] | None = None

    def status(self, failures: int) -> str:
        """Return ``pass`` if there are no failures, otherwise ``warn`` or ``fail`` by severity."""
        if not failures:
            return "pass"
        return "warn" if self.severity is Severity.WARN else "fail"


class FailureCounts(NamedTuple):
    """Counts of the rows that fail a check and of their distinct non-null values."""

    rows: int = 0
    values: int = 0


def count_failures(
    checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> dict[Check, FailureCounts]:
    """Return the failure counts for each check."""
    masked = {check for check in checks if _supports_bitmask(check, tables)}
    counts = _compute_failure_counts(checks, tables, masked)
    checks_to_rerun = [
        check for check in checks if check in masked and counts[check].rows
    ]
    return counts | _compute_failure_counts(checks_to_rerun, tables, masked=set())


def failing_rows(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that fail a check, with all their columns."""
    candidates = tables[check.table].filter(_is_failure_candidate(check))
    if check.kind is CheckKind.UNIQUE:
        value_counts = candidates.groupBy(check.column).agg(count("*").alias("_copies"))
        duplicates = value_counts.filter("_copies > 1")
        return salted_lookup(
            candidates, duplicates, [check.column], struct("*"), how="left_semi"
        )
    if check.kind is CheckKind.RELATIONSHIPS:
        table, column = check.parent
        parents = tables[table].select(col(column).alias(check.column)).distinct()
        return salted_lookup(
            candidates, parents, [check.column], struct("*"), how="left_anti"
        )
    return candidates


def _is_failure_candidate(check: Check) -> Column:
    """Return a predicate for rows that fail the check, or may fail depending on other rows."""
    value = col(check.column)
    match check.kind:
        case CheckKind.NOT_NULL:
            return value.isNull()
        case CheckKind.ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(list(check.accepted))
        case CheckKind.BUSINESS_RULE:
            return check.broken_when()
        case _:
            return value.isNotNull()


def _supports_bitmask(check: Check, tables: Mapping[str, DataFrame]) -> bool:
    if _is_string_column(check, tables):
        return check.kind is CheckKind.UNIQUE
    is_integral = isinstance(
        tables[check.table].schema[check.column].dataType, IntegralType
    )
    return is_integral and check.kind in (CheckKind.UNIQUE, CheckKind.RELATIONSHIPS)


def _is_string_column(check: Check, tables: Mapping[str, DataFrame]) -> bool:
    return tables[check.table].schema[check.column].dataType == StringType()


def _compute_failure_counts(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], masked: set[Check]
) -> dict[Check, FailureCounts]:
    if not checks:
        return {}
    unique_ids = [
        index for index, check in enumerate(checks) if check.kind is CheckKind.UNIQUE
    ]
    duplicated = expr("rows > bit_count(bits)")
    unmatched = expr("bits & ~parent_bits != 0")
    failures = (
        _evidence(checks, tables, masked)
        .groupBy("check_no", "mask_no", "value")
        .agg(
            count_if(col("bits") != 0).alias("rows"),
            bit_or("bits").alias("bits"),
            bit_or("parent_bits").alias("parent_bits"),
        )
        .filter(when(col("check_no").isin(unique_ids), duplicated).otherwise(unmatched))
        .groupBy("check_no")
        .agg(F.sum("rows"), count("value"))
    )
    counts = {
        index: FailureCounts(rows, values) for index, rows, values in failures.collect()
    }
    return {
        check: counts.get(index, FailureCounts()) for index, check in enumerate(checks)
    }


def _evidence(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], masked: set[Check]
) -> DataFrame:
    """For each check, emit one row per candidate value and one per parent column value.

    Row-level checks rarely fail, so their entries are skipped for rows that pass all of them.
    """
    cross_row = defaultdict(list)
    row_level = defaultdict(list)
    predicates = defaultdict(list)
    for index, check in enumerate(checks):
        value = f"`{check.column}`"
        if check in masked and _is_string_column(check, tables):
            # Hashes are sparse, so each gets its own bitmask. Identical masks compress best.
            value = f"shiftleft(xxhash64({value}), 6)"
        entry = when(
            _is_failure_candidate(check), _entry(index, value, check in masked, False)
        )
        if check.kind in (CheckKind.UNIQUE, CheckKind.RELATIONSHIPS):
            cross_row[check.table].append(entry)
        else:
            row_level[check.table].append(entry)
            predicates[check.table].append(_is_failure_candidate(check))
        if check.kind is CheckKind.RELATIONSHIPS:
            table, column = check.parent
            cross_row[table].append(
                _entry(index, f"`{column}`", check in masked, is_parent=True)
            )

    def explode_entries(name: str) -> DataFrame:
        has_failure = reduce(or_, predicates[name], lit(False))
        entries = when(has_failure, array(*cross_row[name], *row_level[name]))
        return tables[name].select(inline(entries.otherwise(array(*cross_row[name]))))

    entry_dfs = map(explode_entries, {**cross_row, **row_level})
    return reduce(DataFrame.unionByName, entry_dfs).filter(col("check_no").isNotNull())


def _entry(check_no: int, value: str, is_masked: bool, is_parent: bool) -> Column:
    """Encode a value as one bit, in either the bitmask for its 64-id range or its own bitmask."""
    mask_no, bit = "0", "1L"
    if is_masked:
        mask_no, value, bit = (
            f"shiftright({value}, 6)",
            "NULL",
            f"shiftleft(1L, int({value} & 63))",
        )
    bits, parent_bits = ("0L", bit) if is_parent else (bit, "0L")
    return expr(
        f"struct({check_no} AS check_no, bigint({mask_no}) AS mask_no, string({value}) AS value,"
        f" {bits} AS bits, {parent_bits} AS parent_bits)"
    )
