"""Exact decimal arithmetic and validation rules for quantities and monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit

from weftmart.schemas import AMOUNT, TOTAL

AMOUNT_TOLERANCE = Decimal("1.00")
MAX_MARKUP = Decimal("1.5")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0 and cast to the ``TOTAL`` type."""
    return coalesce(value, lit(0)).cast(TOTAL)


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def ratio_sql(dividend: str, divisor: str, decimal_type: str = TOTAL) -> str:
    """Return SQL for a quotient rounded once (HALF_UP) to two places; null if the divisor is 0.

    Decimal division already rounds, to as few as six places, and double rounding can be off by a
    cent. Subtracting the remainder first truncates the quotient to three places without rounding.
    """
    scaled = f"(CAST({dividend} AS decimal(26,2)) * 1000)"
    safe_divisor = f"nullif({divisor}, 0)"
    return f"CAST(({scaled} - {scaled} % {safe_divisor}) / {safe_divisor} / 1000 AS {decimal_type})"


def mean_sql(column: str) -> str:
    """Return SQL for the mean of an amount column, ignoring nulls, rounded once to two places."""
    return ratio_sql(f"sum({column})", f"count({column})", AMOUNT)


def ratio(dividend: str, divisor: str, decimal_type: str = TOTAL) -> Column:
    """Return ``ratio_sql`` as a column. The operands are column names or SQL expressions."""
    return expr(ratio_sql(dividend, divisor, decimal_type))


def mean(column: str) -> Column:
    """Return ``mean_sql`` as a column."""
    return expr(mean_sql(column))


def list_amount() -> Column:
    """Return quantity times unit price, unrounded."""
    return col("quantity") * col("unit_price")


def amount_difference() -> Column:
    """Return the gross amount minus the list amount; negative for a discount."""
    return col("gross_amount") - list_amount()


def is_amount_mismatch() -> Column:
    """Flag rows whose gross and list amounts differ by more than the rounding tolerance."""
    return F.abs(amount_difference()) > AMOUNT_TOLERANCE


def breaks_amount_rule() -> Column:
    """Flag rows with a non-positive quantity, price or amount, or a markup above ``MAX_MARKUP``."""
    has_non_positive = least("quantity", "unit_price", "gross_amount") <= 0
    return has_non_positive | (col("gross_amount") > list_amount() * MAX_MARKUP)
