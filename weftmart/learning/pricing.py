"""Least-squares price models: elasticity per style and a like-for-like monthly price index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    struct,
)

from weftmart.analytics.prices import priced_lines
from weftmart.schemas import create_small_dataframe
from weftmart.sources.scratch import checkpoint

MIN_LINES_FOR_FIT = 10

_INDEX_SCHEMA = {"month_key": "string", "line_count": "bigint", "price_index": "double"}


def price_elasticity(sales: DataFrame) -> DataFrame:
    """Regress ln(quantity) on ln(price) for each style with enough lines and multiple prices."""
    log_price = ln("unit_price")
    log_quantity = ln("quantity")
    return (
        priced_lines(sales, "style")
        .groupBy("style")
        .agg(
            count("*").alias("line_count"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter(col("price_varies") & (col("line_count") >= MIN_LINES_FOR_FIT))
        .drop("price_varies")
    )


def like_for_like_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly price index that controls for changes in the SKU mix.

    The base month (index 100) is the one with the most sales lines. ln(price) is regressed on SKU
    and month fixed effects. Demeaning by SKU eliminates the SKU effects (the Frisch-Waugh-Lovell
    theorem), leaving one normal equation per month. Spark aggregates the equations over all SKUs,
    so no SKU-level data is collected to the driver. The index is null for months that are not
    connected to the base month through a chain of shared SKUs.
    """
    sku_months = checkpoint(
        priced_lines(sales)
        .groupBy("sku", "month_key")
        .agg(count("*").alias("lines"), F.sum(ln("unit_price")).alias("log_sum"))
    )
    counts_by_month = dict(
        sorted(sku_months.groupBy("month_key").agg(F.sum("lines")).collect())
    )
    months = list(counts_by_month)
    line_counts = list(counts_by_month.values())
    index = (
        _solve_price_index(
            *_build_normal_equations(sku_months, months),
            base=int(np.argmax(line_counts)),
        )
        if months
        else []
    )
    rows = list(zip(months, line_counts, index, strict=True))
    return create_small_dataframe(sales.sparkSession, rows, _INDEX_SCHEMA)


def _build_normal_equations(
    sku_months: DataFrame, months: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted month adjacency matrix and monthly sums of SKU-demeaned log prices."""
    num_months = len(months)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_months + 1, num_months))
        for batch in batches:
            sku_idx = batch["cells"].value_parent_indices().to_numpy()
            month_idx, *stats = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            batch_months, col_idx = np.unique(month_idx, return_inverse=True)
            line_counts, log_sums = np.zeros((2, batch.num_rows, len(batch_months)))
            line_counts[sku_idx, col_idx], log_sums[sku_idx, col_idx] = stats
            shares = line_counts / line_counts.sum(axis=1, keepdims=True)
            sums[np.ix_(batch_months, batch_months)] += line_counts.T @ shares
            sums[num_months, batch_months] += (
                log_sums.sum(axis=0) - log_sums.sum(axis=1) @ shares
            )
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": flat_indices, "value": sums.flat[flat_indices]})

    month_stats = struct(
        array_position(lit(months), col("month_key")) - 1, "lines", "log_sum"
    )
    totals = (
        sku_months.groupBy("sku")
        .agg(collect_list(month_stats).alias("cells"))
        .select("cells")
        .mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    equations = np.zeros((num_months + 1, num_months))
    equations.flat[totals["place"].to_numpy()] = totals["value"].to_numpy()
    return equations[:num_months], equations[num_months]


def _solve_price_index(
    adjacency: np.ndarray, rhs: np.ndarray, base: int
) -> list[float | None]:
    connected = np.arange(len(rhs)) == base
    while (frontier := adjacency[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_months = [month for month in np.flatnonzero(connected) if month != base]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(len(rhs))
    effects[free_months] = np.linalg.solve(
        laplacian[np.ix_(free_months, free_months)], rhs[free_months]
    )
    return np.where(connected, 100 * np.exp(effects), None).tolist()
