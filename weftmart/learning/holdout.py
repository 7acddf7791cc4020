"""Time-based train/holdout splits for backtesting models on unseen dates."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, explode, lit


class BacktestResult(NamedTuple):
    """A model's predictions and evaluation metrics for the holdout period."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def with_age(sales: DataFrame, held_out_days: int) -> DataFrame:
    """Add ``age``: days before the cutoff, which is ``held_out_days`` before the latest sale.

    Rows with age >= 0 are available for training; rows with a negative age form the holdout set.
    """
    latest_date = sales.agg(F.max("transaction_date")).scalar()
    return sales.withColumn(
        "age", date_diff(latest_date, "transaction_date") - held_out_days
    )


def expand_by_cutoff(df: DataFrame, cutoff_offsets: Sequence[int]) -> DataFrame:
    """Replicate rows per cutoff offset (``origin``, in days), with ``age`` relative to that cutoff."""
    exploded_df = df.withColumn("origin", explode(lit(list(cutoff_offsets))))
    return exploded_df.withColumn("age", col("age") - col("origin"))
