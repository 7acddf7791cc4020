"""Data quality checks that the warehouse must pass before any export."""

import logging
from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weftmart.functions.amounts import breaks_amount_rule
from weftmart.functions.labels import STOCK_STATUSES, TIERS
from weftmart.quality.checks import (
    Check,
    FailureCounts,
    CheckKind,
    Severity,
    count_failures,
    failing_rows,
)
from weftmart.schemas import create_small_dataframe
from weftmart.session import map_concurrently
from weftmart.warehouse.models import DATASETS, LAYERS
from weftmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Non-standard sizes are also sold, so they only trigger a warning.
STANDARD_SIZES = ("S", "M", "L", "XL", "XXL", "XXXL", "4XL", "5XL", "FREE", "PCS")

# Key columns, each of which must be unique and non-null.
_KEY_COLUMNS = {
    "sales_transactions": ["id"],
    "stock_inventory": ["id"],
    "stg_sales": ["raw_id", "transaction_id"],
    "stg_stock": ["raw_id"],
    "dim_date": ["date_key", "full_date"],
    "dim_customer": ["customer_key", "customer_name"],
    "dim_product": ["product_key"],
    "fact_sales": ["sale_id"],
    "monthly_revenue": ["year_month"],
    "daily_sales_trend": ["sale_date"],
    "top_products": ["product_key"],
    "customer_segments": ["customer_key", "customer_name"],
    "size_distribution": ["size"],
}
# Additional columns that must be non-null.
_REQUIRED_COLUMNS = {
    "stg_sales": ["transaction_date", "customer_name", "quantity"],
    "stg_stock": ["transaction_date", "customer_name"],
    "dim_date": ["year", "month_num", "day_of_week"],
    "dim_customer": ["customer_tier", "total_revenue", "first_purchase_date"],
    "dim_product": ["sku", "stock_status"],
    "fact_sales": ["date_key", "customer_key", "quantity", "gross_amount"],
    "monthly_revenue": ["total_revenue"],
    "top_products": ["revenue_rank"],
}


def _build_column_checks(
    columns: Mapping[str, list[str]], kind: CheckKind
) -> list[Check]:
    return [
        Check(table, column, kind)
        for table, names in columns.items()
        for column in names
    ]


def _build_foreign_key_check(key: str, dimension: str, severity: Severity) -> Check:
    return Check(
        "fact_sales", key, CheckKind.RELATIONSHIPS, severity, parent=(dimension, key)
    )


SUITE = (
    *_build_column_checks(_KEY_COLUMNS, CheckKind.UNIQUE),
    *_build_column_checks(_KEY_COLUMNS, CheckKind.NOT_NULL),
    *_build_column_checks(_REQUIRED_COLUMNS, CheckKind.NOT_NULL),
    Check(
        "stg_sales",
        "size",
        CheckKind.ACCEPTED_VALUES,
        Severity.WARN,
        accepted=STANDARD_SIZES,
    ),
    Check(
        "dim_date", "month_num", CheckKind.ACCEPTED_VALUES, accepted=tuple(range(1, 13))
    ),
    Check(
        "dim_date", "day_of_week", CheckKind.ACCEPTED_VALUES, accepted=tuple(range(7))
    ),
    Check("dim_customer", "customer_tier", CheckKind.ACCEPTED_VALUES, accepted=TIERS),
    Check(
        "dim_product",
        "stock_status",
        CheckKind.ACCEPTED_VALUES,
        accepted=STOCK_STATUSES,
    ),
    _build_foreign_key_check("date_key", "dim_date", Severity.WARN),
    _build_foreign_key_check("customer_key", "dim_customer", Severity.ERROR),
    _build_foreign_key_check("product_key", "dim_product", Severity.WARN),
    Check(
        "fact_sales",
        "gross_amount",
        CheckKind.BUSINESS_RULE,
        broken_when=breaks_amount_rule,
    ),
)

RESULT_COLUMNS = {
    "model": "string",
    "column_name": "string",
    "kind": "string",
    "severity": "string",
    "failures": "bigint",
    "status": "string",
}
_FAILING_ROW_COLUMNS = dict.fromkeys(
    ["model", "column_name", "kind", "severity", "row_key", "value"], "string"
)


class ChecksFailed(Exception):
    """Raised when at least one check of severity ``error`` finds failing rows."""


@dataclass(frozen=True)
class SuiteResult:
    """Failure count per check: distinct values for unique and accepted-values checks, else rows."""

    failures: Mapping[Check, int]

    def with_status(self, status: str) -> list[Check]:
        """Return the checks with the given status: ``pass``, ``warn`` or ``fail``."""
        return [
            check
            for check, count in self.failures.items()
            if check.status(count) == status
        ]

    @property
    def passed(self) -> bool:
        """Whether the data may be published. Warnings are non-blocking."""
        return not self.with_status("fail")

    def raise_on_failure(self) -> None:
        """Raise ``ChecksFailed`` unless the suite passed."""
        if not self.passed:
            raise ChecksFailed(
                ", ".join(_describe_check(check) for check in self.with_status("fail"))
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per check."""
        rows = [
            (
                check.table,
                check.column,
                check.kind,
                check.severity,
                count,
                check.status(count),
            )
            for check, count in self.failures.items()
        ]
        return create_small_dataframe(spark, rows, RESULT_COLUMNS)


def run_suite(warehouse: Warehouse) -> SuiteResult:
    """Run all checks on a built warehouse and log those that don't pass.

    Tables and staging views are checked in one query. Each reporting view is checked separately,
    because Spark would otherwise replan the whole query after each of the view's shuffles.
    """

    def run_batch(checks: Sequence[Check]) -> dict[Check, FailureCounts]:
        return count_failures(checks, _read_datasets(warehouse, checks))

    reports = [model.name for model in LAYERS["analytics"]]
    batches = [[check for check in SUITE if check.table not in reports]]
    batches += [
        [check for check in SUITE if check.table == report] for report in reports
    ]
    counts_by_check = ChainMap(*map_concurrently(warehouse.spark, run_batch, batches))

    failures = {}
    for check in SUITE:
        counts = counts_by_check[check]
        use_value_count = check.kind in (CheckKind.UNIQUE, CheckKind.ACCEPTED_VALUES)
        failures[check] = counts.values if use_value_count else counts.rows
        if counts.rows:
            level = (
                logging.ERROR if check.severity is Severity.ERROR else logging.WARNING
            )
            log.log(level, "%s: %d failing rows", _describe_check(check), counts.rows)
    return SuiteResult(failures)


def get_failing_rows(
    warehouse: Warehouse, model: str, column: str, kind: str
) -> DataFrame:
    """Return the failing rows for one check in the suite."""
    for check in SUITE:
        if (check.table, check.column, check.kind) == (model, column, kind):
            return failing_rows(check, _read_datasets(warehouse, [check]))
    raise LookupError(f"the suite has no {kind} check on {model}.{column}")


def get_all_failing_rows(warehouse: Warehouse, result: SuiteResult) -> DataFrame:
    """Return the key and checked value of each failing row, for every check that didn't pass."""

    def select_failures(check: Check) -> DataFrame:
        metadata = (check.table, check.column, check.kind.value, check.severity.value)
        values = (
            col(name).cast("string")
            for name in (_KEY_COLUMNS[check.table][0], check.column)
        )
        df = failing_rows(check, _read_datasets(warehouse, [check]))
        return df.select(*map(lit, metadata), *values)

    dfs = (select_failures(check) for check, count in result.failures.items() if count)
    return reduce(
        DataFrame.union,
        dfs,
        create_small_dataframe(warehouse.spark, [], _FAILING_ROW_COLUMNS),
    )


def _read_datasets(
    warehouse: Warehouse, checks: Sequence[Check]
) -> dict[str, DataFrame]:
    parent_tables = {check.parent[0] for check in checks if check.parent}
    table_names = {check.table for check in checks} | parent_tables
    return {name: warehouse.read(DATASETS[name]) for name in table_names}


def _describe_check(check: Check) -> str:
    return f"{check.kind} check on {check.table}.{check.column}"
