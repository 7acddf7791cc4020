"""Parsers for trimmed report strings. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
)

TWO_DIGIT_YEAR_PIVOT = "69"

_DATE_PATTERN = r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})\z"
_MANTISSA_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# A cast expands the exponent digit by digit, so "1e-999999999" would stall its task. Exponents
# of five or more digits are handled by regex: the value is effectively zero or overflows.
_NUMBER_PATTERN = rf"\A[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}|(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++)\z"

_INT_DIGITS = 10


def parse_date(text: Column) -> Column:
    """Parse a month-day-year date such as ``6-5-21``. Years 69 to 99 are 19xx, the rest 20xx."""
    century = when(substring(text, -2, 2) >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    iso_date = concat(century, regexp_replace(text, _DATE_PATTERN, "$3-$1-$2"))
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number with optional commas, sign and exponent, returning null on overflow.

    Extra decimal places are rounded HALF_UP (ties away from zero).
    """
    number = replace(text, lit(","))
    return coalesce(
        when(number.rlike(_NUMBER_PATTERN), number.try_cast(decimal_type)),
        when(number.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(decimal_type)),
    )


def parse_int(text: Column) -> Column:
    """Parse an exact 32-bit integer: ``7.00`` returns 7 and ``2.5`` returns null."""
    value = parse_decimal(text, "decimal(20,10)")
    # Count significant digits to detect small fractions that the cast rounds away.
    significant_digits = length(
        btrim(regexp_replace(text, "[eE].*|[^0-9]", ""), lit("0"))
    )
    is_exact = significant_digits <= when(value == 0, 0).otherwise(_INT_DIGITS)
    return when(is_exact & (value % 1 == 0), value.try_cast("int"))
