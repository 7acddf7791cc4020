"""Exact comparison of the shingle sets in a neighbourhood, in tiles that each fit one task.

``members`` has one row per ``home`` and ``node``, with the node's ``component`` and ``n_shingles``.
Nodes in the home component are already connected and are not compared with each other, so a huge
cluster of duplicates with a few external nodes (those in other components) takes linear time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from weftmart.operators.joins import salted_lookup
from weftmart.session import get_shuffle_partitions
from weftmart.sources.scratch import materialize

# Approximate limits on the number of shingles and nodes per block.
BLOCK_SHINGLES = 1 << 19
BLOCK_NODES = 512

_PRUNING_THRESHOLD_BLOCKS = 4
_SHINGLE_BATCH_SIZE = 4096


def find_oversized_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return each ``home`` with enough external nodes to prune, and its ``smallest`` set size."""
    oversized = _count_blocks(members).filter(
        col("stray_blocks") > _PRUNING_THRESHOLD_BLOCKS
    )
    return oversized.select("home", "smallest")


def prune_isolated_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members of oversized neighbourhoods that provably have no edge within them.

    Shingles unique to a node can't be in any intersection, and its remaining shingles may be too
    few to reach the threshold even against the smallest possible match. This removes heavily edited
    copies, and pages that share only a template, with a single shingle frequency count.
    """
    oversized = materialize(find_oversized_neighbourhoods(members))
    if oversized.isEmpty():
        return members
    size = F.size("set").cast("bigint")
    # A matching node has at least ``threshold_pct`` percent of this node's shingle count.
    min_match_size = greatest("smallest", floor(size * threshold_pct / 100))
    shingles = (
        salted_lookup(members, oversized, ["home"], "node", how="inner")
        .join(shingle_sets, "node")
        .withColumn("slack", 100 * size - threshold_pct * min_match_size)
        .select("home", "node", "slack", explode("set").alias("shingle"))
    )
    isolated_nodes = (
        shingles.groupBy("home", "shingle")
        .agg(
            count("*").alias("users"),
            *(F.min(name).alias(name) for name in ("node", "slack"))
        )
        .filter("users = 1")
        .groupBy("home", "node", "slack")
        .count()
        .filter((100 + threshold_pct) * col("count") > col("slack"))
    )
    return materialize(members.join(isolated_nodes, ["home", "node"], "left_anti"))


def find_tiled_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return enough component edges to connect all members that meet the Jaccard threshold."""
    is_home = col("component") == col("home")
    external_blocks = col("stray_blocks")
    total_blocks = col("stray_blocks") + col("home_blocks")
    node_hash = xxhash64("node")
    block = when(is_home, external_blocks + pmod(node_hash, "home_blocks")).otherwise(
        pmod(node_hash, external_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_home, external_blocks).otherwise(total_blocks) - 1
    )
    tile_key = ["home", "low", "high"]
    block_counts = _count_blocks(members).filter(external_blocks > 0)
    return (
        salted_lookup(members, block_counts, ["home"], "node", how="inner")
        .join(shingle_sets, "node")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*tile_key, "block", col("component").cast("bigint"), "set")
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold_pct),
            "one bigint, other bigint",
        )
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    is_home = col("component") == col("home")
    block_fraction = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_NODES))
    return members.groupBy("home").agg(
        ceil(F.sum(when(is_home, 0).otherwise(block_fraction))).alias("stray_blocks"),
        ceil(F.sum(when(is_home, block_fraction).otherwise(0))).alias("home_blocks"),
        F.min("n_shingles").alias("smallest"),
    )


def _find_spanning_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Compare the tile's two blocks and return a spanning forest over its components."""
    block = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingle_sets = tile["set"].combine_chunks()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    overlap = _count_shared_shingles(shingle_sets, left, right)
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
        sizes[left, None] + sizes[right]
    )
    is_similar &= labels[left, None] != labels[right]
    edges = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        label, matched_labels = labels[left[row]], np.unique(
            labels[right[is_similar[row]]]
        )
        edges += [(label, other) for other in matched_labels if other != label]
        labels[np.isin(labels, matched_labels)] = label
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})


def _count_shared_shingles(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each left set shares with each other right set, using matrix products."""
    set_idx = pc.list_parent_indices(shingle_sets).to_numpy()
    hashes = shingle_sets.flatten().to_numpy()
    _, shingle_idx, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_idx] > 1
    set_idx = set_idx[is_shared]
    column = np.cumsum(frequencies > 1)[shingle_idx[is_shared]] - 1
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, np.count_nonzero(frequencies > 1), _SHINGLE_BATCH_SIZE):
        in_batch = (column >= start) & (column < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(shingle_sets), column[in_batch].max() - start + 1), np.float32
        )
        incidence[set_idx[in_batch], column[in_batch] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
