"""Near-duplicate document clustering that avoids generating all pairs in an LSH bucket.

Documents with identical shingle sets collapse into one node. Nodes that share a band of their
min-max signature are candidates, and every candidate pair is either connected or compared on its
full shingle sets:

1. Each node is compared with one leader from its buckets. This connects most duplicates in linear
   time, regardless of cluster size.
2. Buckets that still span multiple components are unresolved. Those with the same largest
   component (``home``) form one neighbourhood, where a node appears once rather than once per band.
3. Nodes outside ``home`` are compared with the whole neighbourhood, in tiles of bounded size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from weftmart.llm.frames import expand_struct, filter_by_ids, stored_steps
from weftmart.llm.hashing import SHINGLE_WORDS
from weftmart.llm.minmax import MinMaxBands
from weftmart.llm.tiles import (
    find_oversized_neighbourhoods,
    find_tiled_edges,
    prune_isolated_members,
)
from weftmart.operators.components import label_components
from weftmart.operators.joins import salted_lookup
from weftmart.sources.scratch import checkpoint, materialize

SIMILARITY_PERCENT = 80

# A leader may be an outlier in its bucket, so retry with new leaders while any neighbourhood would
# need too many tiles.
_LEADER_ATTEMPTS = 4


def near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. The false negative rate is one in a million at that threshold, and lower
    above it. ``component_id`` is the minimum id in the connected component, and that document is
    kept.

    Documents with no words or a null id are never matched and always kept. Rows with the same id
    form one node, so duplicate rows are all returned with the same ``kept`` flag. Null text is
    treated as empty, long texts are not truncated, and other columns are ignored. Empty input
    produces an empty result.
    """
    bands = MinMaxBands(percent, width)
    texts = docs.select("doc_id", "text")
    with stored_steps(docs.sparkSession):
        sketches = materialize(expand_struct(texts, bands.sketch("text")).drop("text"))
        nodes = materialize(
            sketches.dropna(subset=["doc_id", "set_hash"])
            .groupBy("set_hash")
            .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
        )
        memberships = _shared_buckets(
            nodes.select("node", explode("buckets").alias("bucket"))
        )
        sets = _shingle_sets(
            texts, materialize(memberships.select("node").distinct()), bands
        )
        labels = _connect(memberships, sets, percent).select("node", "component")
        labels_by_set = materialize(nodes.drop("buckets").join(labels, "node", "left"))
        labelled_docs = salted_lookup(
            sketches.drop("buckets"), labels_by_set, ["set_hash"], "doc_id"
        )
        component = when(isnotnull("doc_id"), coalesce("component", "node", "doc_id"))
        is_kept = component.eqNullSafe(col("doc_id"))
        columns = (
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            is_kept.alias("kept"),
        )
        return checkpoint(labelled_docs.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows whose id ``near_duplicate_groups`` marks as kept, preserving all columns."""
    grouped_by_id = near_duplicate_groups(docs, percent, width).groupBy("doc_id")
    duplicate_ids = (
        grouped_by_id.agg(bool_or("kept").alias("kept"))
        .filter("NOT kept")
        .select("doc_id")
    )
    return filter_by_ids(docs, materialize(duplicate_ids), keep=False)


def _shared_buckets(seats: DataFrame) -> DataFrame:
    """Keep (``node``, ``bucket``) rows in multi-node buckets, adding the bucket size as ``count``."""
    bucket_sizes = materialize(seats.groupBy("bucket").count().filter("count > 1"))
    return materialize(
        salted_lookup(seats, bucket_sizes, ["bucket"], "node", how="inner")
    )


def _shingle_sets(texts: DataFrame, nodes: DataFrame, bands: MinMaxBands) -> DataFrame:
    """Return each ``node`` with its full shingle ``set``, without duplicate rows.

    Duplicates would fan out in every comparison. The sets are expensive to shuffle, so
    deduplication runs only if there are more rows than nodes.
    """
    candidates = filter_by_ids(texts, nodes, keep=True)
    sets = materialize(
        candidates.select(
            col("doc_id").alias("node"), bands.shingles("text").alias("set")
        )
    )
    return materialize(sets.distinct()) if sets.count() > nodes.count() else sets


def _connect(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Label each candidate ``node`` with its connected ``component``."""
    set_sizes = sets.groupBy("node").agg(F.min(size("set")).alias("n_shingles"))
    labels = materialize(set_sizes.withColumn("component", col("node")))
    # Pick initial leaders by bucket collisions: the original of many edited copies has the most.
    collision_counts = seats.groupBy("node").agg(F.sum("count").alias("claim"))
    memberships = seats.join(collision_counts, "node").withColumn(
        "component", col("node")
    )
    for attempt in range(_LEADER_ATTEMPTS):
        labels = _merge(labels, _edges_to_leaders(memberships, sets, percent))
        memberships = _unresolved_buckets(memberships.select("bucket", "node"), labels)
        members = prune_isolated_members(
            materialize(memberships.drop("bucket").distinct()), sets, percent
        )
        if find_oversized_neighbourhoods(members).isEmpty():
            break
        memberships = memberships.withColumn("claim", xxhash64("node", lit(attempt)))
    return _merge(labels, find_tiled_edges(members, sets, percent))


def _edges_to_leaders(
    memberships: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Find edges between components by comparing each node with one leader in another component.

    A bucket's leader is the node with the highest priority (``claim``).
    """
    candidate = struct(
        "claim", col("node").alias("leader"), col("component").alias("other")
    )
    leaders = memberships.groupBy("bucket").agg(F.max(candidate).alias("best"))
    pairs = materialize(
        salted_lookup(memberships, leaders, ["bucket"], "node")
        .filter("component != best.other")
        .groupBy("node", "component")
        .agg(F.max("best").alias("best"))
        .select("node", "component", "best.leader", "best.other")
    )
    paired_sets = salted_lookup(
        pairs.join(sets, "node"),
        sets.toDF("leader", "leader_set"),
        ["leader"],
        "node",
        pairs,
    )
    # Jaccard test 100 * overlap >= percent * (total_size - overlap), rearranged so the expensive
    # intersection is evaluated only once.
    overlap = size(array_intersect("set", "leader_set")).cast("bigint")
    total_size = size("set").cast("bigint") + size("leader_set")
    return paired_sets.filter((100 + percent) * overlap >= percent * total_size).select(
        "component", "other"
    )


def _unresolved_buckets(seats: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled rows of multi-component buckets, with the largest component as ``home``."""
    component_sizes = labels.groupBy("component").count()
    memberships = materialize(
        seats.join(
            salted_lookup(labels, component_sizes, ["component"], "node"), "node"
        )
    )
    largest_components = (
        memberships.groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("home"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        .filter("open")
    )
    unresolved = salted_lookup(
        memberships, largest_components, ["bucket"], "node", how="inner"
    )
    return materialize(unresolved.drop("count", "open"))


def _merge(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges``, labelling each group with its minimum id."""
    components = labels.filter("node = component").select("component")
    label_mapping = materialize(
        label_components(components, "component", edges, "merged")
    )
    merged = salted_lookup(labels, label_mapping, ["component"], "node")
    return materialize(merged.withColumn("component", col("merged")).drop("merged"))
