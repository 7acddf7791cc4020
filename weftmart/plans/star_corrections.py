"""Apply corrected and late-arriving lines to the stored star schema, preserving surrogate keys.

A merge never changes a line's date, customer, SKU or size. Only the delivered customers and SKUs
therefore need re-aggregating, and only the facts for the delivered lines can change, unless a SKU
gained or lost a product. Each table is compared with its expected state, dimensions first, so
corrections are idempotent and can be resumed after an interruption.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, struct

from weftmart.operators.joins import lookup
from weftmart.operators.ordering import nulls_last, add_row_numbers
from weftmart.operators.periods import collect_distinct_days, collect_distinct_months
from weftmart.operators.sieve import BloomFilter
from weftmart.plans.star_updates import refresh_stock_totals, assign_surrogate_keys
from weftmart.session import map_concurrently
from weftmart.sources.scratch import materialize, temporary_storage
from weftmart.warehouse import dimensions, facts
from weftmart.warehouse.models import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    RAW_SALES,
    STG_SALES,
)
from weftmart.warehouse.staging import stage_sales, standardise_columns_sql
from weftmart.warehouse.store import Warehouse

_FACT_KEY = ["raw_id", "product_key"]


class _AffectedKeys(NamedTuple):
    """The distinct customer names or SKUs in a delivery, and a Bloom filter built from them."""

    keys: DataFrame
    sieve: BloomFilter


@temporary_storage()
def correct_star(warehouse: Warehouse, delivered: DataFrame) -> int:
    """Apply lines upserted by ``merge_sales`` to the star schema; return the changed fact count.

    All resulting metrics match a full rebuild. Remaining dimension members and facts keep their
    keys, those without a staged line are deleted, and new ones get keys after the current maximum.
    """
    names = _build_affected_keys(
        delivered.selectExpr(*standardise_columns_sql("customer_name"))
    )
    skus = _build_affected_keys(
        delivered.selectExpr(*standardise_columns_sql("sku")).dropna()
    )
    line_keys = delivered.selectExpr(
        "transaction_date", *standardise_columns_sql("sku", "size")
    )
    corrections = [
        partial(_correct_customers, names=names),
        partial(_correct_products, skus=skus),
    ]
    map_concurrently(warehouse.spark, lambda correct: correct(warehouse), corrections)
    return _correct_facts(warehouse, line_keys, _find_remapped_skus(warehouse, skus))


def _build_affected_keys(df: DataFrame) -> _AffectedKeys:
    keys = materialize(df.distinct())
    return _AffectedKeys(keys, BloomFilter(keys))


def _correct_customers(warehouse: Warehouse, names: _AffectedKeys) -> None:
    existing = warehouse.read(DIM_CUSTOMER, bookkeeping=True)
    grain = dimensions.CUSTOMER_GRAIN
    preserved_cols = ["customer_key", "previous_tier"]
    totals = _recompute_affected_members(
        warehouse, existing, names, dimensions.customer_totals, grain, preserved_cols
    )
    warehouse.replace(DIM_CUSTOMER, dimensions.add_customer_attributes(totals))


def _correct_products(warehouse: Warehouse, skus: _AffectedKeys) -> None:
    existing = warehouse.read(DIM_PRODUCT, bookkeeping=True)
    grain = dimensions.PRODUCT_GRAIN
    totals = _recompute_affected_members(
        warehouse, existing, skus, dimensions.product_totals, grain, ["product_key"]
    )
    enriched = dimensions.add_product_attributes(
        totals, refresh_stock_totals(warehouse)
    )
    warehouse.replace(DIM_PRODUCT, enriched)


def _recompute_affected_members(
    warehouse: Warehouse,
    existing: DataFrame,
    affected: _AffectedKeys,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    grain: Sequence[str],
    preserved_cols: Sequence[str],
) -> DataFrame:
    """Return the dimension with its ``affected`` members re-aggregated.

    The surrogate key must come first in ``preserved_cols``. Min/max values and distinct day counts
    can't be corrected from a delta, so the affected members' staged lines are re-read.
    """
    affected_keys = affected.keys
    key_col = preserved_cols[0]
    candidate_lines, _ = affected.sieve.split(warehouse.read(STG_SALES))
    totals = lookup(
        aggregate_fn(candidate_lines), affected_keys, affected_keys.columns, "inner"
    )
    members = materialize(
        lookup(totals, existing.select(*grain, *preserved_cols), grain)
    )
    recomputed = assign_surrogate_keys(
        members, grain, key_col, existing.agg(F.max(key_col)).first()[0] or 0
    )
    unaffected = lookup(existing, affected_keys, affected_keys.columns, "left_anti")
    return unaffected.select(*recomputed.columns).unionByName(recomputed)


def _find_remapped_skus(warehouse: Warehouse, skus: _AffectedKeys) -> DataFrame:
    """Return delivered SKUs whose product keys differ between the dimension and the fact table."""
    fact_keys = warehouse.read(FACT_SALES).select(
        "sku", "product_key", lit(True).alias("sold")
    )
    dim_keys = warehouse.read(DIM_PRODUCT).select("sku", "product_key", lit(False))
    candidates, _ = skus.sieve.split(fact_keys.union(dim_keys))
    key_presence = candidates.groupBy("sku", "product_key").agg(
        expr("min(sold) = max(sold) AS one_sided")
    )
    remapped_skus = materialize(key_presence.filter("one_sided").select("sku"))
    return lookup(remapped_skus, skus.keys, ["sku"], "left_semi")


def _find_correction_candidates(
    warehouse: Warehouse, line_keys: DataFrame, remapped_skus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the facts and staged lines that may differ, including all facts for each line."""
    table = warehouse.stored(FACT_SALES)
    line_filter = BloomFilter(line_keys)
    sku_filter = BloomFilter(remapped_skus)

    def filter_candidates(df: DataFrame, date_col: str) -> DataFrame:
        flagged = sku_filter.marked(
            line_filter.marked(df, "sold", [date_col, "sku", "size"]), "reshaped"
        )
        return flagged.filter("sold OR reshaped").drop("sold", "reshaped")

    remapped_facts, _ = sku_filter.split(table.read())
    days = sorted(
        {
            *collect_distinct_days(line_keys, "transaction_date"),
            *collect_distinct_days(remapped_facts, "sale_date"),
        }
    )
    lines = stage_sales(warehouse.stored(RAW_SALES).on_days(days), bookkeeping=True)
    # Materialize the lines, as the key lookup scans them repeatedly. It also recomputes hash keys.
    candidate_lines = filter_candidates(lines, "transaction_date").drop(
        "transaction_id", "month_key"
    )
    return filter_candidates(table.on_days(days), "sale_date"), materialize(
        candidate_lines, compact=True
    )


def _correct_facts(
    warehouse: Warehouse, line_keys: DataFrame, remapped_skus: DataFrame
) -> int:
    """Diff candidate facts against their staged lines and rewrite the changed month partitions."""
    table = warehouse.stored(FACT_SALES)
    existing, lines = _find_correction_candidates(warehouse, line_keys, remapped_skus)
    products = warehouse.read(DIM_PRODUCT, bookkeeping=True)
    expected = facts.with_measures(
        facts.keyed_lines(lines, warehouse.read(DIM_CUSTOMER), products)
    )
    values = struct(*(name for name in table.columns if name != "sale_id"))
    join_key = struct(*_FACT_KEY).alias("identity")
    changes = materialize(
        existing.select(join_key, "sale_id", values.alias("old"))
        .join(
            expected.select(join_key, *facts.FACT_ORDER, values.alias("new")),
            "identity",
            "full",
        )
        .filter("NOT old <=> new")
        .withColumn("old_date", col("old.sale_date"))
        .drop("identity", "old")
    )
    updates = changes.dropna(subset=["sale_id", "new"])
    inserts = add_row_numbers(
        changes.filter(isnull("sale_id")),
        nulls_last(*facts.FACT_ORDER),
        "sale_id",
        after=table.marks().last_id,
    )
    stale_ids = changes.select("sale_id").dropna()
    upserts = updates.union(inserts).select("sale_id", "new.*")
    dates = changes.select(
        explode(array("old_date", "new.sale_date")).alias("sale_date")
    )
    affected_months = collect_distinct_months(dates, "sale_date")
    possibly_stale, unchanged = BloomFilter(stale_ids).split(
        table.in_months(affected_months)
    )
    merged = possibly_stale.join(stale_ids, "sale_id", "left_anti").unionByName(upserts)
    corrected = unchanged.unionByName(merged.repartitionByRange("sale_date", "sale_id"))
    warehouse.rewrite_months(FACT_SALES, corrected, affected_months, dealt=True)
    return changes.count()
