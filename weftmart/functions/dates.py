"""The warehouse calendar and keys derived from dates."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit, to_date

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Default date range for daily trends.
TREND_START = date(2021, 6, 1)
TREND_END = date(2022, 4, 30)
MOVING_AVERAGE_DAYS = 7

UNDATED = "none"


def in_calendar_sql(day: str) -> str:
    """Return a SQL predicate that checks whether the date dimension covers the date."""
    return f"{day} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'"


def date_key_sql(day: str) -> str:
    """Return SQL that derives the yyyyMMdd date key without a join; null outside the calendar."""
    key_sql = f"year({day}) * 10000 + month({day}) * 100 + day({day})"
    return f"CASE WHEN {in_calendar_sql(day)} THEN {key_sql} END"


def in_calendar(day: str) -> Column:
    """Return ``in_calendar_sql`` as a column."""
    return expr(in_calendar_sql(day))


def date_key(day: str) -> Column:
    """Return ``date_key_sql`` as a column."""
    return expr(date_key_sql(day))


def month_key(day: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM, or return ``UNDATED`` for null."""
    return coalesce(date_format(to_date(day), "yyyy-MM"), lit(UNDATED))


def month_of(day: date) -> str:
    """Return the ``month_key`` of a Python date."""
    return day.isoformat()[:7]


def date_literal(day: date | None) -> Column:
    """Return a date literal. Plain ``lit`` fails on sentinel dates such as 0001-01-01."""
    return lit(day and day.isoformat()).cast("date")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
