"""Diff a rebuilt warehouse against the published one to find added, removed and restated rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from weftmart.functions.amounts import total
from weftmart.operators.joins import lookup
from weftmart.operators.sieve import BloomFilter
from weftmart.session import map_concurrently
from weftmart.sources.scratch import materialize, materialized
from weftmart.warehouse import models
from weftmart.warehouse.build import REVENUE_COLUMNS
from weftmart.warehouse.store import Model, View, Warehouse

# The models to compare, each with a key column that is stable across warehouses.
COMPARISON_KEYS = {
    models.FACT_SALES: "transaction_id",
    models.DIM_CUSTOMER: "customer_name",
    models.DIM_PRODUCT: "sku",
    models.MONTHLY_REVENUE: "year_month",
    models.DAILY_SALES_TREND: "sale_date",
    models.SIZE_DISTRIBUTION: "size",
}

# These columns change with every build, even when no metric is restated.
IGNORED_COLUMNS = (
    "sale_id",
    "customer_key",
    "product_key",
    "loaded_at",
    "days_since_last_purchase",
)


def compare_warehouses(old: Warehouse, new: Warehouse) -> DataFrame:
    """Run ``diff_by_key`` on each compared model of two built warehouses, labeled by ``model``."""

    # With a single plan for all models, Spark would replan every model after each completed stage.
    @materialized
    def compare_model(model: Model) -> DataFrame:
        model_dfs = (
            warehouse.read(model).drop(*IGNORED_COLUMNS) for warehouse in (old, new)
        )
        diff_df = diff_by_key(
            *model_dfs, COMPARISON_KEYS[model], summaries=isinstance(model, View)
        )
        return diff_df.select(lit(model.name).alias("model"), "*")

    return reduce(
        DataFrame.union, map_concurrently(old.spark, compare_model, COMPARISON_KEYS)
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, summaries: bool = False
) -> DataFrame:
    """Return each ``added``, ``removed`` or ``changed`` key with its row counts and revenue.

    A key may have several rows. A column has changed if its values for the key differ as multisets.
    Rows common to both sides are first eliminated by comparing 64-bit digests per key hash. Only
    the few remaining keys' rows are shuffled, and only keys on both sides are compared by column.

    This prefilter scans both sides twice. Set ``summaries`` for small inputs that are expensive to
    compute, so that they are computed once and fully materialized instead.
    """
    revenue_column = next(name for name in REVENUE_COLUMNS if name in old_df.columns)
    signed_df = old_df.withColumn("sign", lit(-1)).union(
        new_df.withColumn("sign", lit(1))
    )
    keyed_df = signed_df.withColumn("row_key", col(key).cast("string"))
    candidates_df = (
        materialize(keyed_df, compact=True)
        if summaries
        else _filter_mismatch_candidates(keyed_df, old_df.columns)
    )
    is_old = col("sign") < 0
    is_new = col("sign") > 0
    totals_df = candidates_df.groupBy("row_key").agg(
        count_if(is_old).alias("old_rows"),
        count_if(is_new).alias("new_rows"),
        total(when(is_old, col(revenue_column))).alias("old_revenue"),
        total(when(is_new, col(revenue_column))).alias("new_revenue"),
    )
    totals_df = materialize(totals_df, compact=True)
    overlap_df, _ = BloomFilter(
        totals_df.filter("old_rows > 0 AND new_rows > 0").select("row_key")
    ).split(candidates_df)
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .when(col("columns").isNotNull(), "changed")
    )
    return (
        lookup(
            totals_df, _find_changed_columns(overlap_df, old_df.columns), ["row_key"]
        )
        .select(
            "row_key",
            change_type.alias("change"),
            when(change_type == "changed", col("columns")).alias("changed_columns"),
            *totals_df.drop("row_key").columns,
        )
        .dropna(subset="change")
    )


def _filter_mismatch_candidates(
    signed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows of keys that differ between the sides, plus a few false positive keys."""
    # Spark's hash functions skip nulls, so include a null flag for each column.
    digest = xxhash64(*columns, *map(isnull, columns))
    hashed_df = signed_df.withColumn("key_hash", F.hash("row_key"))
    mismatched_hashes_df = _find_nonzero_net_counts(
        hashed_df, "key_hash", digest
    ).select("key_hash")
    candidates_df, _ = BloomFilter(materialize(mismatched_hashes_df)).split(hashed_df)
    return materialize(candidates_df.drop("key_hash"), compact=True)


def _find_changed_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the keys that differ in any of ``columns``, with the changed column names."""
    # Co-locate each key's rows so that equal values are combined map-side before the next shuffle.
    unpivoted_df = (
        _find_nonzero_net_counts(
            rows.repartitionByRange("row_key", *columns), "row_key", *columns
        )
        .select("row_key", "sign", *(col(name).cast("string") for name in columns))
        .unpivot(["row_key", "sign"], list(columns), "column", "value")
    )
    return (
        _find_nonzero_net_counts(unpivoted_df, "row_key", "column", "value")
        .groupBy("row_key")
        .agg(array_join(sort_array(collect_set("column")), ",").alias("columns"))
    )


def _find_nonzero_net_counts(rows: DataFrame, *by: Column | str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("sign").alias("sign")).filter("sign != 0")
