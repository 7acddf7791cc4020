"""Exact frequent item pair mining, with support measured in distinct buyers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from weftmart.operators.joins import lookup, salted_lookup
from weftmart.sources.scratch import checkpoint, materialize

TILE_ITEMS = 200

_BASKET_KEY = ["buyer", "day"]


def find_frequent_pairs(
    purchases: DataFrame, min_buyers: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Find pairs ``item_a < item_b`` that at least ``min_buyers`` buyers each bought on one day.

    ``purchases`` has distinct ``(buyer, day, item)`` rows. ``buyers`` is the pair's support, and
    ``buyers_a`` and ``buyers_b`` are each item's support. Three lossless optimizations keep the
    work from growing quadratically with the largest basket:

    * Items below the minimum support can't be in a frequent pair and are pruned first.
    * A frequent pair has at least one buyer outside the ``min_buyers - 1`` with the largest
      baskets. Their baskets are therefore never expanded, only probed for other buyers' pairs.
    * Other large baskets are split across tasks in tiles of about ``tile_items`` squared pairs.
    """
    support = purchases.groupBy("item").agg(count_distinct("buyer").alias("reach"))
    frequent_items = materialize(support.filter(col("reach") >= min_buyers))
    filtered = salted_lookup(
        purchases, frequent_items, ["item"], struct(*_BASKET_KEY), how="inner"
    )
    basket_sizes = filtered.groupBy(*_BASKET_KEY).agg(count("*").alias("items"))
    baskets = checkpoint(basket_sizes.filter("items > 1"))

    costs = baskets.groupBy("buyer").agg(F.sum(F.pow("items", 2)).alias("load"))
    top_buyers = [
        row.buyer for row in costs.orderBy(desc("load"), "buyer").take(min_buyers - 1)
    ]
    other_purchases = filtered.filter(~col("buyer").isin(top_buyers))

    candidates = _count_pairs(
        lookup(other_purchases, baskets, _BASKET_KEY, "inner"), tile_items
    )
    first = least("rare", "popular")
    second = greatest("rare", "popular")
    return (
        _add_buyer_counts(candidates, filtered, top_buyers)
        .filter(col("buyers") >= min_buyers)
        .select(
            first["item"], second["item"], "buyers", first["reach"], second["reach"]
        )
        .toDF("item_a", "item_b", "buyers", "buyers_a", "buyers_b")
    )


def _count_pairs(basket_items: DataFrame, tile_items: int) -> DataFrame:
    """Count distinct buyers per pair. ``rare`` is the item with the lower support (``reach``)."""
    num_blocks = ceil(col("items") / tile_items)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return basket_items.select(
            *_BASKET_KEY,
            struct("item", "reach").alias(side),
            pmod(xxhash64("item"), num_blocks).alias(f"{side}_block"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"{other_side}_block"),
        )

    # Prevent a broadcast join: Spark's size estimate ignores the rows replicated for tiling.
    return (
        build_join_side("rare", "popular")
        .join(
            build_join_side("popular", "rare").hint("merge"),
            [*_BASKET_KEY, "rare_block", "popular_block"],
        )
        .filter("(rare.reach, rare.item) < (popular.reach, popular.item)")
        .groupBy("rare", "popular")
        .agg(count_distinct("buyer").alias("buyers"))
    )


def _add_buyer_counts(
    pairs: DataFrame, purchases: DataFrame, buyers: Sequence
) -> DataFrame:
    """Add to each pair's count those of a few ``buyers`` who bought both items on the same day.

    The lists of purchase days are bounded by the date range. The rare item's lists are joined
    first, so the long lists of popular items are never shuffled with the pairs.
    """
    if not buyers:
        return pairs
    day_lists = (
        collect_list(when(col("buyer") == buyer, col("day"))) for buyer in buyers
    )
    item_days = materialize(
        purchases.filter(col("buyer").isin(buyers))
        .groupBy(struct("item", "reach").alias("item"))
        .agg(array(*day_lists).alias("days"))
    )
    pairs = materialized = materialize(pairs)
    for side, other_side in (("rare", "popular"), ("popular", "rare")):
        pairs = salted_lookup(
            pairs,
            item_days.toDF(side, f"{side}_days"),
            [side],
            other_side,
            materialized,
        )
    overlap_flags = (
        expr(f"if(arrays_overlap(rare_days[{index}], popular_days[{index}]), 1, 0)")
        for index in range(len(buyers))
    )
    return pairs.withColumn("buyers", sum(overlap_flags, col("buyers")))
