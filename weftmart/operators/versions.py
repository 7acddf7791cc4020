"""Deduplicate rows by key.

These functions use aggregates rather than windows, so each task reduces a key to one row before
the shuffle, and they work on both streaming and batch DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key. Null keys are treated as equal.

    ``aggregates`` are computed over all rows of the key. Each is added as a column under its
    keyword name, replacing any existing column of that name.
    """
    return _keep_one_per_key(F.min, rows, key, order, aggregates)


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row by ``order`` for each key. See ``keep_first`` for details."""
    return _keep_one_per_key(F.max, rows, key, order, aggregates)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in (*key, *order, *aggregates)
    ]
    deduplicated_df = rows.groupBy(*key).agg(
        agg_func(struct(*order, *other_columns)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated_df.select(*key, "_row.*", *aggregates)
