"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, shortens paths geometrically, and needs no adjacency lists, so
neither long paths nor high-degree nodes slow it down.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from weftmart.operators.joins import lookup
from weftmart.sources.scratch import checkpoint


def label_components(
    nodes: DataFrame, node_col: str, raw_edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``: the smallest node in each node's component, or the node itself if isolated.

    ``raw_edges`` has two node columns. Edge direction and duplicates are ignored.
    """
    edge_cols = raw_edges.columns
    edges = raw_edges.select(
        greatest(*edge_cols).alias("high"), least(*edge_cols).alias("low")
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    roots = edges.select(col("high").alias(node_col), col("low").alias(label_col))
    return lookup(nodes, roots, [node_col]).withColumn(
        label_col, coalesce(label_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min_neighbour = lookup(edges, _find_min_neighbours(edges), ["high"])
    return with_min_neighbour.select(new_high.alias("high"), col("least").alias("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the high endpoint of every edge has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
