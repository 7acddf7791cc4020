"""Item-based recommendations of styles that a customer hasn't purchased yet.

The model has two components. *Affinity* is based on co-occurrence: how many customers order two
styles on consecutive lines. Counting adjacent lines rather than all pairs in an order keeps the
cost linear in the number of lines. *Popularity* (the ``appeal`` column) is a style's
recency-weighted share of all first purchases.

A style's score for a customer is its highest affinity to a purchased style, weighted by that
style's share of the customer's purchases, or its scaled popularity if that is higher. The exact
top k is found without scoring every style: each ranked list is scanned only as long as it could
still change the recommendations.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from weftmart.learning.holdout import BacktestResult, with_age
from weftmart.operators.joins import lookup, salted_lookup
from weftmart.operators.ordering import add_row_numbers
from weftmart.operators.ranges import lookup_in_ranges
from weftmart.session import map_concurrently
from weftmart.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 60
NUM_RECOMMENDATIONS = 5

POPULARITY_WEIGHT = 0.3
_POPULARITY_DECAY_DAYS = 90

# Pseudo-count of co-occurrences used to shrink affinities towards the popularity prior.
_SHRINKAGE = 20

# Initial scan depth of the ranked lists, and the factor by which it grows on each iteration.
_INITIAL_SEARCH_DEPTH = 8

# Adjacent styles are paired within chunks of this many consecutive lines.
_STRETCH_LINES = 4096

_CUSTOMER_STYLE_KEY = ["customer_name", "style"]


class PreferenceModel(NamedTuple):
    """Customer-style weights (``habits``), ranked affinities (``ties``) and ranked ``styles``."""

    habits: DataFrame
    ties: DataFrame
    styles: DataFrame


def recommend_styles(
    sales: DataFrame, k: int = NUM_RECOMMENDATIONS, held_out_days: int = HORIZON_DAYS
) -> BacktestResult:
    """Train on sales up to the cutoff, recommend styles, and evaluate on the holdout period.

    Use ``held_out_days=0`` for production recommendations.
    """
    orders, names = _encode_names(styles_by_order(sales, held_out_days))
    model = learn_tastes(orders.filter("age >= 0"))
    recommendations = top_recommendations(model, k)
    metrics = _evaluate(recommendations, orders, model.styles)
    log.info("style recommendations on the held-out days: %s", metrics)
    return BacktestResult(_decode_names(recommendations, names), metrics)


def styles_by_order(sales: DataFrame, held_out_days: int) -> DataFrame:
    """Deduplicate sales by customer, style and day, keeping the lowest ``raw_id``."""
    return materialize(
        with_age(sales, held_out_days)
        .filter(col("style").isNotNull())
        .groupBy(*_CUSTOMER_STYLE_KEY, "age")
        .agg(F.min("raw_id").alias("raw_id"))
    )


def learn_tastes(orders: DataFrame) -> PreferenceModel:
    """Fit the full preference model, without pruning weak affinities."""
    bought = materialize(
        orders.groupBy(*_CUSTOMER_STYLE_KEY).agg(
            count("*").alias("orders"), F.max("age").alias("first_age")
        )
    )
    inputs = {
        _customer_style_weights: bought,
        _count_cooccurrences: orders,
        _rank_styles_by_popularity: bought,
    }
    results = map_concurrently(
        orders.sparkSession, lambda func: func(inputs[func]), inputs
    )
    weights, cooccurrences, styles = results
    return PreferenceModel(
        weights, _rank_style_affinities(cooccurrences, styles), styles
    )


def top_recommendations(model: PreferenceModel, k: int) -> DataFrame:
    """Rank each customer's top ``k`` unpurchased styles in ``place``, breaking ties by name."""
    weights, affinities, styles = model
    top_k = _popular_candidates(weights, styles, k)
    active = weights
    scanned_depth = 0
    while True:
        depth = max(scanned_depth, 1) * _INITIAL_SEARCH_DEPTH
        affinity_batch = affinities.filter(
            col("rank").between(scanned_depth + 1, depth)
        )
        candidates = salted_lookup(
            active, affinity_batch, ["style"], "customer_name", how="inner"
        )
        scored = candidates.selectExpr(
            "customer_name", "companion", "weight * strength"
        )
        top_k = materialize(
            _top_unpurchased(top_k.drop("place").union(scored), weights, k)
        )

        upper_bounds = affinities.filter(col("rank") == depth + 1).select(
            "style", "strength"
        )
        thresholds = top_k.filter(col("place") == k).select("customer_name", "score")
        remaining = salted_lookup(
            active, upper_bounds, ["style"], "customer_name", how="inner"
        )
        with_thresholds = salted_lookup(
            remaining, thresholds, ["customer_name"], "style", sample_from=active
        )
        next_active = with_thresholds.filter(
            "weight * strength >= nvl(score, 0)"
        ).select(*_CUSTOMER_STYLE_KEY, "weight")
        active = materialize(next_active)
        scanned_depth = depth
        if active.isEmpty():
            return top_k


def _encode_names(orders: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Encode customer and style names as integer ids; return the orders and the lookup tables.

    The ids preserve the sort order of the names and make downstream shuffles much smaller.
    """

    def build_id_mapping(column: str) -> tuple[str, DataFrame]:
        return column, add_row_numbers(
            orders.select(column).distinct(), [column], f"{column}_no"
        )

    names = dict(
        map_concurrently(orders.sparkSession, build_id_mapping, _CUSTOMER_STYLE_KEY)
    )
    lookups = ((mapping, [column]) for column, mapping in names.items())
    with_ids = lookup_in_ranges(orders, [*_CUSTOMER_STYLE_KEY, "age"], *lookups)
    id_exprs = (f"{column}_no AS {column}" for column in _CUSTOMER_STYLE_KEY)
    encoded = with_ids.selectExpr(*id_exprs, "age", "raw_id").sortWithinPartitions(
        *_CUSTOMER_STYLE_KEY
    )
    return materialize(encoded, compact=True), names


def _decode_names(recommendations: DataFrame, names: dict[str, DataFrame]) -> DataFrame:
    encoded = recommendations.withColumnsRenamed(
        {column: f"{column}_no" for column in names}
    )
    with_styles = salted_lookup(
        encoded, names["style"], ["style_no"], "customer_name_no"
    )
    return lookup(with_styles, names["customer_name"], ["customer_name_no"]).select(
        *recommendations.columns
    )


def _customer_style_weights(bought: DataFrame) -> DataFrame:
    totals = bought.groupBy("customer_name").agg(
        count("*").alias("styles"), F.sum("orders").alias("all_orders")
    )
    with_totals = salted_lookup(bought, totals, ["customer_name"], "style")
    return materialize(
        with_totals.selectExpr(
            *_CUSTOMER_STYLE_KEY, "styles", "orders / all_orders AS weight"
        )
    )


def _rank_styles_by_popularity(bought: DataFrame) -> DataFrame:
    weight = F.sum(
        exp(-col("first_age") / _POPULARITY_DECAY_DAYS).cast("decimal(12,9)")
    )
    weighted = bought.groupBy("style").agg(weight.alias("weight"))
    ranked = add_row_numbers(weighted, [desc("weight"), "style"], "appeal_rank")
    smoothed_total = float(ranked.agg(F.sum("weight")).first()[0] or 0) + 1
    return ranked.withColumn(
        "appeal", col("weight").cast("double") / smoothed_total
    ).drop("weight")


def _count_cooccurrences(orders: DataFrame) -> DataFrame:
    """Count distinct customers per pair of adjacent styles. Line ids need not be contiguous."""
    lines = add_row_numbers(orders, ["customer_name", "age", "raw_id"], "position")
    # Chunks overlap by one line so that pairs spanning a boundary are counted.
    chunk_ids = (
        f"sequence((position - 1) DIV {_STRETCH_LINES}, position DIV {_STRETCH_LINES})"
    )
    order_window = Window.partitionBy("stretch", "customer_name", "age").orderBy(
        "position"
    )
    pairs = (("style", "next"), ("next", "style"))
    symmetric_pairs = (
        struct(col(a).alias("style"), col(b).alias("companion")) for a, b in pairs
    )
    return materialize(
        lines.withColumn("stretch", explode(expr(chunk_ids)))
        .repartition("stretch")
        .withColumn("next", lead("style").over(order_window))
        .dropna(subset="next")
        .select("customer_name", inline(array(*symmetric_pairs)))
        .groupBy("style", "companion")
        .agg(count_distinct("customer_name").alias("witnesses"))
    )


def _rank_style_affinities(cooccurrences: DataFrame, styles: DataFrame) -> DataFrame:
    """Compute the affinity ``strength`` and 1-based ``rank`` of each ``companion`` of a style."""
    totals = cooccurrences.groupBy("style").agg(
        F.sum("witnesses").alias("all_witnesses")
    )
    popularity = styles.select(col("style").alias("companion"), "appeal")
    with_totals = salted_lookup(cooccurrences, totals, ["style"], "companion")
    with_popularity = salted_lookup(
        with_totals, popularity, ["companion"], "style", sample_from=cooccurrences
    )
    affinities = with_popularity.selectExpr(
        "style",
        "companion",
        f"(witnesses + {_SHRINKAGE} * appeal) / (all_witnesses + {_SHRINKAGE}) AS strength",
    )
    numbered = add_row_numbers(
        affinities, ["style", desc("strength"), "companion"], "position"
    )
    first_positions = numbered.groupBy("style").agg(F.min("position").alias("first"))
    ranked = salted_lookup(numbered, first_positions, ["style"], "position")
    return materialize(
        ranked.selectExpr(*affinities.columns, "position - first + 1 AS rank")
    )


def _popular_candidates(weights: DataFrame, styles: DataFrame, k: int) -> DataFrame:
    """Return scored candidates that include each customer's ``k`` most popular unpurchased styles.

    Each of those is either in the overall top ``k`` or at most ``k`` ranks below a purchased style.
    """
    rank = col("appeal_rank")
    purchased = salted_lookup(weights, styles, ["style"], "customer_name")
    purchased_ranks = purchased.filter(rank < col("styles") + k).select(
        "customer_name", rank
    )
    start_ranks = (
        weights.select("customer_name").distinct().withColumn("appeal_rank", lit(0))
    )
    next_ranks = explode(sequence(rank + 1, rank + k))
    candidate_ranks = start_ranks.union(purchased_ranks).withColumn(
        "appeal_rank", next_ranks
    )
    candidates = salted_lookup(
        candidate_ranks, styles, ["appeal_rank"], "customer_name", how="inner"
    )
    return candidates.select(
        *_CUSTOMER_STYLE_KEY, (POPULARITY_WEIGHT * col("appeal")).alias("score")
    )


def _top_unpurchased(scored: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    purchased = weights.select(*_CUSTOMER_STYLE_KEY, lit(True).alias("owned"))
    rank_window = Window.partitionBy("customer_name").orderBy(desc("score"), "style")
    return (
        scored.unionByName(purchased, allowMissingColumns=True)
        .groupBy(*_CUSTOMER_STYLE_KEY)
        .agg(F.max("score").alias("score"), count("owned").alias("owned"))
        .filter("owned = 0")
        .select(
            "customer_name",
            row_number().over(rank_window).alias("place"),
            "style",
            "score",
        )
        .filter(col("place") <= k)
    )


def _evaluate(
    recommendations: DataFrame, orders: DataFrame, styles: DataFrame
) -> dict[str, float | None]:
    """Compute the hit rate among known customers who first bought a known style in the holdout."""
    known_customers = recommendations.filter("place = 1").select("customer_name")
    new_purchases = (
        orders.groupBy(*_CUSTOMER_STYLE_KEY)
        .agg(F.max("age").alias("first_age"))
        .filter("first_age < 0")
    )
    new_purchases = lookup(new_purchases, styles, ["style"], "left_semi")
    new_purchases = lookup(
        new_purchases, known_customers, ["customer_name"], "left_semi"
    )
    customer_count = count_distinct("customer_name")
    hits = count_distinct(when(col("place").isNotNull(), col("customer_name")))
    metrics = new_purchases.join(recommendations, _CUSTOMER_STYLE_KEY, "left").agg(
        customer_count.alias("tested_customers"),
        hits.alias("hits"),
        try_divide(hits, customer_count).alias("hit_rate"),
    )
    return metrics.first().asDict()
