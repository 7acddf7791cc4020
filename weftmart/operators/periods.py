"""Gap-free date series, and validity periods built from daily states.

Operators work on at most one row per key and day, so the date range bounds every window and array.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from weftmart.functions.dates import month_of

GRAIN_INTERVALS = {
    "day": "1 DAY",
    "week": "7 DAY",
    "month": "1 MONTH",
    "quarter": "3 MONTH",
    "year": "1 YEAR",
}


def date_series(start: Column, end: Column, grain: str = "day") -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, in steps of one ``grain``."""
    if grain not in GRAIN_INTERVALS:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(GRAIN_INTERVALS)}"
        )
    return when(
        start <= end, sequence(start, end, expr(f"INTERVAL {GRAIN_INTERVALS[grain]}"))
    )


def date_spine(
    spark: SparkSession, start: date, end: date, grain: str = "day"
) -> DataFrame:
    """Return one row per date of ``date_series``, in the column ``full_date``."""
    series = date_series(lit(start), lit(end), grain)
    return spark.range(1, numPartitions=1).select(explode(series).alias("full_date"))


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect the sorted, distinct non-null dates. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(date_col).dropna().distinct().collect())


def collect_distinct_months(
    df: DataFrame, date_col: str = "transaction_date"
) -> list[str]:
    """Collect the sorted, distinct months of ``date_col``, formatted as yyyy-MM."""
    return sorted(set(map(month_of, collect_distinct_days(df, date_col))))


def on_days(date_col: str, days: Collection[date]) -> Column:
    """Build a predicate for ``date_col`` being in ``days``, using literals to allow file skipping."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(
        f"{date_col} IS NOT NULL AND {date_col} IN ({literals})" if days else "false"
    )


def is_in_days(df: DataFrame, date_col: str) -> Column:
    """Build a predicate for ``date_col`` being one of the dates in ``df``."""
    return on_days(date_col, collect_distinct_days(df, date_col))


def fill_missing_days(
    daily: DataFrame, key: str, date_col: str, start: date, end: date
) -> DataFrame:
    """Return one row per key and day from ``start`` to ``end``, filling missing measures with 0.

    ``daily`` must have only dates in that range, and only measures besides ``key`` and ``date_col``.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    fill_bounds = {
        "_since": when(lag(date_col).over(window).isNull(), lit(start)).otherwise(
            col(date_col)
        ),
        "_until": coalesce(date_sub(lead(date_col).over(window), 1), lit(end)),
    }
    measures = (
        coalesce(when(col("_day") == col(date_col), col(name)), lit(0)).alias(name)
        for name in daily.drop(key, date_col).columns
    )
    return (
        daily.withColumns(fill_bounds)
        .withColumn("_day", explode(date_series(col("_since"), col("_until"))))
        .select(key, col("_day").alias(date_col), *measures)
    )


def build_validity_periods(
    daily: DataFrame, key: str, date_col: str, state_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into periods, ignoring date gaps.

    Each period keeps its first row, with ``date_col`` renamed to ``valid_from``, and adds
    ``valid_to`` (exclusive, null for the current period), ``previous_state`` and ``recorded_days``.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    numbered = daily.withColumns(
        {
            "previous_state": lag(state_col).over(window),
            "_day_no": row_number().over(window),
            "_days": count("*").over(Window.partitionBy(key)),
        }
    )
    is_period_start = (col("_day_no") == 1) | ~col(state_col).eqNullSafe(
        col("previous_state")
    )
    next_start = coalesce(lead("_day_no").over(window), col("_days") + 1)
    return (
        numbered.filter(is_period_start)
        .withColumns(
            {
                "valid_to": lead(date_col).over(window),
                "recorded_days": next_start - col("_day_no"),
            }
        )
        .withColumnRenamed(date_col, "valid_from")
        .drop("_day_no", "_days")
    )
