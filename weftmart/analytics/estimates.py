"""Approximate aggregations using mergeable sketches, whose size doesn't grow with row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from weftmart.analytics.revenue import SUBTOTAL
from weftmart.functions.labels import size_label

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The count error is at most 3.5 / 32,768 of all lines, about 0.011%. A threshold midway between
# 0.05% and 0.1% therefore excludes every SKU below 0.05% and includes every SKU above 0.1%.
MAX_TRACKED_SKUS = 20_000
MIN_FREQUENT_SHARE = 0.00075
_MERGE_GROUPS = 256


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Return the line count and HyperLogLog sketches of customers and SKUs for each month."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), HLL_PRECISION
        )

    return sales.groupBy("month_key").agg(
        count("*").alias("line_count"),
        build_sketch("customer_name").alias("customers"),
        build_sketch("sku").alias("skus"),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and SKUs by month, year and overall from ``monthly_sketches``."""
    periods = array("month_key", substring("month_key", 1, 4), lit(SUBTOTAL))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("customers", "skus")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def line_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the billed amount per size; each is an observed value."""
    quantiles = percentile_approx(
        "gross_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sales.filter(col("gross_amount").isNotNull())
        .groupBy(size_label().alias("size"))
        .agg(
            count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_skus(sales: DataFrame) -> DataFrame:
    """Find SKUs on about 0.1% of lines or more, in a single pass that shuffles only sketches.

    Partial sketches are merged in two stages, so that no single task reads them all.
    """
    top_k = int(2 / MIN_FREQUENT_SHARE)
    merge_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_SKUS})"
    return (
        sales.filter(col("sku").isNotNull())
        .select("sku", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(sku, {MAX_TRACKED_SKUS})").alias("sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches fails.
        .groupBy(lit(SUBTOTAL))
        .agg(
            expr(f"approx_top_k_estimate({merge_sql}, {top_k})").alias("estimates"),
            F.sum("lines").alias("total_lines"),
        )
        .select(inline("estimates").alias("sku", "lines_estimate"), "total_lines")
        .filter(col("lines_estimate") >= col("total_lines") * MIN_FREQUENT_SHARE)
    )
