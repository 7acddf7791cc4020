"""Join wide rows to several large tables while shuffling the rows only once.

Normally each join and sort would shuffle the rows again. Here they are range-partitioned by a sort
order, and each partition receives only the lookup rows that match its keys. A skewed key's lookup
rows are copied once per range, and row numbers can be assigned without another shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from weftmart.operators.joins import can_broadcast, lookup
from weftmart.operators.sieve import BloomFilter
from weftmart.sources.scratch import materialize, temporary_storage

RANGE_COLUMN = "_range"

# A lookup table and its join keys: either column names shared with the left side, or a mapping from
# key name to an expression over the left side. Computed keys are not shuffled with the rows.
Lookup = tuple[DataFrame, Sequence[str] | Mapping[str, Column]]

# Rows that a task can sort in memory. Smaller ranges are used only to give every core a partition.
MAX_RANGE_ROWS = 1_000_000
_MIN_RANGE_ROWS = 20_000

_SAMPLES_PER_RANGE = 100

# The ranges that contain a key are shuffled as a bitmask, with this many ranges per row.
_MASK_BITS = 64


class RangePartitioning(NamedTuple):
    """A range partitioning: partition count ``number``, sort key ``place``, and ``bounds``."""

    number: int
    place: Column
    bounds: Column | None = None

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add each row's range id as ``RANGE_COLUMN``, using binary search over the bounds."""
        ranged_df = rows.withColumns({RANGE_COLUMN: lit(0), "_place": self.place})
        for bit in reversed(range((self.number - 1).bit_length())):
            candidate_id = col(RANGE_COLUMN) + (1 << bit)
            meets_bound = get(self.bounds, candidate_id - 1) <= col("_place")
            ranged_df = ranged_df.withColumn(
                RANGE_COLUMN,
                when(meets_bound, candidate_id).otherwise(col(RANGE_COLUMN)),
            )
        return ranged_df.drop("_place")


def compute_range_partitioning(
    rows: DataFrame, order: Sequence[Column | str], *tables: Lookup
) -> RangePartitioning:
    """Compute ranges over ``order``, nulls last, sized so a task can sort one with its lookup rows.

    The bounds are sampled, which affects partition balance but never ordering.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    estimated_rows = row_count * (
        1 + sum(not can_broadcast(lookup_df) for lookup_df, _ in tables)
    )
    target_ranges = max(
        math.ceil(estimated_rows / MAX_RANGE_ROWS),
        min(parallelism, row_count // _MIN_RANGE_ROWS),
    )
    sort_columns = (
        col(column) if isinstance(column, str) else column for column in order
    )
    sort_fields = (
        field for column in sort_columns for field in (column.isNull(), column)
    )
    sort_key = struct(*(field.alias(f"_{i}") for i, field in enumerate(sort_fields)))
    if target_ranges <= 1:
        return RangePartitioning(1, sort_key)
    fraction = min(1.0, _SAMPLES_PER_RANGE * target_ranges / row_count)
    sample_df = rows.select(sort_key.alias("_place")).sample(fraction, seed=1)
    sorted_json = transform(sort_array(collect_list("_place")), lambda x: to_json(x))
    sampled_keys = sample_df.agg(sorted_json).first()[0]
    num_ranges = max(1, min(target_ranges, len(sampled_keys)))
    bounds_json = ",".join(
        sampled_keys[len(sampled_keys) * i // num_ranges] for i in range(1, num_ranges)
    )
    bounds = from_json(
        lit(f"[{bounds_json}]"), ArrayType(sample_df.schema["_place"].dataType)
    )
    return RangePartitioning(num_ranges, sort_key, bounds)


def lookup_in_ranges(
    rows: DataFrame, order: Sequence[str] | RangePartitioning, *tables: Lookup
) -> DataFrame:
    """Left-join ``rows`` to each of ``tables``, given as pairs of lookup table and join keys.

    The result is partitioned by an added ``RANGE_COLUMN``, which ascends with ``order``, nulls
    last. ``order`` should uniquely identify rows, and may come from ``compute_range_partitioning``.
    ``rows`` is scanned several times.
    """
    partitioning = (
        order
        if isinstance(order, RangePartitioning)
        else compute_range_partitioning(rows, order, *tables)
    )
    ranged_df = partitioning.marked(rows)
    broadcastable = [can_broadcast(lookup_df) for lookup_df, _ in tables]
    large_tables = {
        f"_entry{i}": table for i, table in enumerate(tables) if not broadcastable[i]
    }
    combined_df = ranged_df.withColumn("_is_row", lit(True))
    for name, (lookup_df, keys) in large_tables.items():
        packed_df = lookup_df.select(
            *keys, struct(*lookup_df.drop(*keys).columns).alias(name)
        )
        replicated_df = _replicate_lookup_to_ranges(
            ranged_df.withColumns(_resolve_key_columns(keys)),
            partitioning.number,
            packed_df,
            list(keys),
        )
        combined_df = combined_df.unionByName(replicated_df, allowMissingColumns=True)

    joined_df = combined_df.repartitionById(partitioning.number, RANGE_COLUMN)
    for name, (_, keys) in large_tables.items():
        join_keys = (
            when(col("_is_row"), expr).otherwise(col(key))
            for key, expr in _resolve_key_columns(keys).items()
        )
        joined_df = joined_df.withColumn(
            name, collect_list(name).over(Window.partitionBy(RANGE_COLUMN, *join_keys))
        )
    joined_df = joined_df.filter("_is_row").drop("_is_row")
    for name in large_tables:
        joined_df = joined_df.select("*", inline_outer(name)).drop(name)
    for (lookup_df, keys), is_broadcastable in zip(tables, broadcastable, strict=True):
        if is_broadcastable:
            key_exprs = {
                f"_key_{key}": expr for key, expr in _resolve_key_columns(keys).items()
            }
            renamed_df = lookup_df.withColumnsRenamed(
                dict(zip(keys, key_exprs, strict=True))
            )
            joined_df = lookup(
                joined_df.withColumns(key_exprs), renamed_df, list(key_exprs)
            )
    lookup_columns = (
        name for lookup_df, keys in tables for name in lookup_df.drop(*keys).columns
    )
    return joined_df.select(*rows.columns, *lookup_columns, RANGE_COLUMN)


@temporary_storage()
def leading_sizes(
    rows: DataFrame, ranges: RangePartitioning, *tables: Lookup
) -> list[int]:
    """Return the exact output row count of ``lookup_in_ranges`` for each range except the last.

    Only duplicate lookup keys change the row count. Rows for which a Bloom filter rules out such a
    key are counted map-side.
    """
    if ranges.number == 1:
        return []
    ranged_df = ranges.marked(rows)
    duplicate_keys = {}
    for i, (lookup_df, keys) in enumerate(tables):
        name = f"_key{i}"
        key_counts_df = lookup_df.groupBy(struct(*keys).alias(name)).agg(
            count("*").alias("_entries")
        )
        duplicates_df = materialize(key_counts_df.filter("_entries > 1"))
        if not duplicates_df.isEmpty():
            duplicate_keys[name] = duplicates_df
            join_key = struct(*_resolve_key_columns(keys).values()).cast(
                dict(duplicates_df.dtypes)[name]
            )
            flagged_df = BloomFilter(duplicates_df.select(name)).marked(
                ranged_df.withColumn(name, join_key), "_passes"
            )
            ranged_df = flagged_df.withColumn(
                name, when(col("_passes"), col(name))
            ).drop("_passes")
    counts_df = ranged_df.groupBy(RANGE_COLUMN, *duplicate_keys).count()
    for name, duplicates_df in duplicate_keys.items():
        joined_df = counts_df.join(duplicates_df, name, "left")
        counts_df = joined_df.withColumn(
            "count", F.expr("count * nvl(_entries, 1)")
        ).drop("_entries")
    sizes = dict(counts_df.groupBy(RANGE_COLUMN).sum("count").collect())
    return [sizes.get(range_id, 0) for range_id in range(ranges.number - 1)]


def _resolve_key_columns(
    keys: Sequence[str] | Mapping[str, Column],
) -> dict[str, Column]:
    return dict(keys) if isinstance(keys, Mapping) else {key: col(key) for key in keys}


def _replicate_lookup_to_ranges(
    ranged_df: DataFrame, ranges: int, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each lookup row once for every range that contains its join key."""
    base_range_id = (col(RANGE_COLUMN) - col(RANGE_COLUMN) % _MASK_BITS).alias("_first")
    mask = F.expr(f"bit_or(shiftleft(1L, {RANGE_COLUMN} % {_MASK_BITS}))").alias(
        "_mask"
    )
    return (
        lookup(
            ranged_df.groupBy(*keys, base_range_id).agg(mask), lookup_df, keys, "inner"
        )
        .withColumn(
            "_bit", F.expr(f"explode(sequence(0, {min(ranges, _MASK_BITS) - 1}))")
        )
        .filter("getbit(_mask, _bit) = 1")
        .select(*lookup_df.columns, (col("_first") + col("_bit")).alias(RANGE_COLUMN))
    )
