"""Row numbers, ranks and running totals without a single-partition sort.

An unpartitioned window moves every row to one task. These operators split the sort order into
consecutive ranges, process the ranges in parallel, and add an offset for the preceding ranges.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
)

from weftmart.operators.joins import lookup
from weftmart.sources.scratch import checkpoint, materialize

# A bucket holds under 200,000 distinct values with two decimal places. The bucket count stays
# small: populating k buckets requires values that sum to the order of BUCKET_WIDTH * k * k.
BUCKET_WIDTH = 1000

# ``monotonically_increasing_id`` has the row index in its low 33 bits and the partition id above.
_ROW_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last; Spark puts them first by default."""
    return [asc_nulls_last(name) for name in columns]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order as ``output_col``, starting at ``after + 1``.

    ``order_by`` must uniquely identify each row, which also lets the sort spread a skewed value
    across many range partitions.
    """
    return add_row_numbers_presorted(df.orderBy(*order_by), output_col, after)


def add_row_numbers_presorted(
    sorted_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Like ``add_row_numbers``, for the result of an ``orderBy`` or a projection of it.

    Rows are materialized before counting, so the numbers are stable even if an executor is lost.
    """
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    return _to_global_row_numbers(indexed, output_col, after)


def add_row_numbers_by_range(
    df: DataFrame,
    range_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Like ``add_row_numbers``, for rows that are already range-partitioned in sort order.

    Pass the ``sizes`` of all ranges except the last to skip materializing and counting the rows.
    """
    local_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(*order_by)) - 1
    )
    if sizes is not None:
        return df.withColumn(
            output_col,
            _compute_range_offsets(sizes, after)[col(range_col)] + local_index,
        ).drop(range_col)
    indexed = df.withColumn(
        output_col, shiftleft(col(range_col).cast("bigint"), _ROW_BITS) + local_index
    )
    return _to_global_row_numbers(
        materialize(indexed.drop(range_col), compact=True), output_col, after
    )


def _to_global_row_numbers(indexed: DataFrame, id_col: str, after: int) -> DataFrame:
    """Convert ``id_col`` from a packed range id and local index to a global row number."""
    range_id = shiftright(id_col, _ROW_BITS).cast("int")
    # Collects one row per shuffle partition, regardless of table size.
    sizes = dict(indexed.groupBy(range_id).count().collect())
    preceding_sizes = [sizes.get(i, 0) for i in range(max(sizes, default=0))]
    local_index = col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.withColumn(
        id_col, _compute_range_offsets(preceding_sizes, after)[range_id] + local_index
    )


def _compute_range_offsets(sizes: Sequence[int], after: int) -> Column:
    """Return an array column with the first row number of each range."""
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=after + 1))
    return expr(f"array({offsets})")


def add_running_total(
    df: DataFrame,
    amount_col: str,
    order_col: str,
    output_col: str,
    by: Sequence[str] = (),
    band_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add the inclusive running total of ``amount_col`` within each ``by`` group as ``output_col``.

    ``order_col`` must be numeric and unique within each group. ``df`` is read twice.
    """
    bucket_keys = [*by, "_band"]
    bucketed = df.withColumn("_band", expr(f"`{order_col}` DIV {band_width}"))
    window = Window.partitionBy(*by).orderBy("_band")
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(amount_col).alias("_total"))
        .select(
            *bucket_keys,
            (F.sum("_total").over(window) - col("_total")).alias("_before"),
        )
    )
    local_total = F.sum(amount_col).over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    return (
        lookup(
            bucketed.withColumn(output_col, local_total), bucket_offsets, bucket_keys
        )
        .withColumn(output_col, col(output_col) + col("_before"))
        .drop("_band", "_before")
    )


def build_dense_rank_sql(
    source: str, value_col: str, output_col: str, by: Sequence[str] = ()
) -> str:
    """Build SQL that ranks a decimal column's distinct values in descending order, nulls first.

    The result is a single query with no intermediate materialization, so it can be used in a view.
    """
    group_prefix = "".join(f"{column}, " for column in by)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    join_condition = " AND ".join(
        f"placed.{column} <=> bands.{column}" for column in (*by, "band")
    )
    return f"""
        WITH banded AS (
            SELECT *, {value_col} DIV {BUCKET_WIDTH} AS band
            FROM (SELECT DISTINCT {group_prefix}{value_col} FROM {source})
        ), placed AS (
            SELECT *, row_number() OVER (PARTITION BY {group_prefix}band ORDER BY {value_col} DESC) AS place
            FROM banded
        ), bands AS (
            SELECT {group_prefix}band,
                   sum(count(*)) OVER ({partition_clause} ORDER BY band DESC NULLS FIRST)
                       - count(*) AS ranks_before
            FROM banded
            GROUP BY {group_prefix}band
        )
        SELECT placed.* EXCEPT (band, place), ranks_before + place AS {output_col}
        FROM placed JOIN bands ON {join_condition}
    """


def add_dense_rank(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank from ``build_dense_rank_sql`` as ``output_col``; ties share a rank."""
    ranks = df.sparkSession.sql(
        build_dense_rank_sql("{rows}", value_col, output_col, by), rows=df
    )
    return lookup(df, ranks, [*by, value_col])


def compute_lower_median(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each key's row count (``rows``) and exact median, using the lower of two middle values.

    Unlike ``percentile``, this never holds all of a key's values in one buffer.
    """
    counts = checkpoint(df.groupBy(key, value_col).count())
    totals = counts.groupBy(key).agg(F.sum("count").alias("rows"))
    cumulative = lookup(
        add_running_total(counts, "count", value_col, "reached", by=[key]),
        totals,
        [key],
    )
    medians = cumulative.filter("2 * reached >= rows AND 2 * (reached - count) < rows")
    return medians.select(key, "rows", col(value_col).alias(output_col))
