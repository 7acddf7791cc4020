"""Skew-resistant joins that keep a hot key from overloading a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from weftmart.session import get_shuffle_partitions
from weftmart.sources.scratch import materialize

# After salting this many of the most frequent keys, no other key has much over 1% of the rows.
MAX_HOT_KEYS = 100

# Sample this fraction of a table's rows, but no less than roughly this many bytes.
_SAMPLE_FRACTION = 0.01
_SAMPLE_BYTES = 1 << 18

_SALTS_PER_PARTITION = 16
_ROWS_PER_BLOCK = 32


def lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries`` on ``keys``, using null-safe equality.

    No broadcast is forced. Spark broadcasts ``entries`` if it is under the size threshold;
    otherwise adaptive query execution (AQE) splits skewed partitions of ``rows`` as needed. AQE
    requires both sides to come directly from a shuffle, which a plain equi-join skips for a side
    already aggregated on the join keys. The null-safe comparison forces that shuffle.
    """
    entry_keys = {key: f"_entry_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(entry_key)) for key, entry_key in entry_keys.items()
    ]
    joined = rows.join(entries.withColumnsRenamed(entry_keys), conditions, how)
    return joined.drop(*entry_keys.values())


def salted_lookup(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    row_id: Column | str,
    sample_from: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Run a ``lookup`` on very large tables, salting hot keys instead of relying on AQE.

    If ``entries`` is too large to broadcast, hot keys are detected by sampling. Their rows are
    salted by ``row_id``, and only their entries are replicated. The sample affects performance,
    never the result. If ``rows`` is expensive to compute, sample its keys from ``sample_from``.
    """
    if can_broadcast(entries):
        return lookup(rows, entries, keys, how)
    num_salts = _compute_salt_counts(rows if sample_from is None else sample_from, keys)
    return lookup(
        rows.withColumn("_salt", pmod(xxhash64(row_id), num_salts).cast("int")),
        entries.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join two DataFrames, spreading keys that are hot on both sides across all tasks.

    AQE detects skew from a task's input bytes, not its output rows. Each key's rows are therefore
    split into blocks on both sides, and each pair of blocks becomes a separate join key.
    """
    all_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    num_partitions = get_shuffle_partitions(left.sparkSession)
    max_blocks = lit(_SALTS_PER_PARTITION * num_partitions)
    counts = (count_if(col("_left") == is_left) for is_left in (True, False))
    num_blocks = array(
        *(least(ceil(count / _ROWS_PER_BLOCK), max_blocks) for count in counts)
    )
    hot_keys = (
        all_keys.groupBy(*keys)
        .agg(num_blocks.alias("_blocks"))
        .filter("_blocks[0] * _blocks[1] > 1")
    )
    hot_keys = materialize(hot_keys)
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    tile_keys = [*keys, "_block0", "_block1"]

    def assign_tiles(rows: DataFrame, row_id: str, side: int) -> DataFrame:
        own_blocks, other_blocks = (
            coalesce(col("_blocks")[i], lit(1)) for i in (side, 1 - side)
        )
        return (
            salted_lookup(rows, hot_keys, keys, row_id)
            .withColumn(f"_block{side}", pmod(xxhash64(row_id), own_blocks))
            .withColumn(
                f"_block{1 - side}", explode(sequence(lit(0), other_blocks - 1))
            )
            .drop("_blocks")
            .repartition(num_partitions, *tile_keys)
        )

    joined = assign_tiles(left, left_id, 0).join(
        assign_tiles(right, right_id, 1).hint("merge"), tile_keys
    )
    return joined.drop("_block0", "_block1")


def as_of_join(
    rows: DataFrame, states: DataFrame, key: str, date_col: str, row_id: str
) -> DataFrame:
    """Join each row to its key's latest state on or before its date, or nulls if there is none.

    ``states`` has at most one row per key and day. States are forward-filled over each key's
    distinct dates rather than its rows, so window size is bounded by the date range.
    """
    value_cols = [name for name in states.columns if name not in (key, date_col)]
    lookup_dates = (
        rows.select(key, date_col).distinct().withColumn("_wanted", lit(True))
    )
    state_history = states.select(key, date_col, struct(*value_cols).alias("_state"))
    window = Window.partitionBy(key).orderBy(date_col)
    forward_filled = (
        state_history.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_state", last("_state", ignorenulls=True).over(window))
        .filter("_wanted")
        .select(key, date_col, "_state.*")
    )
    return salted_lookup(rows, forward_filled, [key, date_col], row_id)


def _compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count, sized so one salt holds a fraction of an average partition."""
    fraction = max(
        _SAMPLE_FRACTION, _SAMPLE_BYTES / max(_estimate_size_bytes(rows), _SAMPLE_BYTES)
    )
    sample = rows.sample(fraction, seed=1).select(xxhash64(*keys).alias("key"))
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(MAX_HOT_KEYS + 1)
    )
    sample_size = counts.pop(None, 0)
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    cases = " ".join(
        f"WHEN {key_hash}L THEN {math.ceil(total_salts * count / sample_size)}"
        for key_hash, count in counts.items()
        if count > 1 and total_salts * count > sample_size
    )
    # Hashes depend on the data type, so cast the keys to get the same hash on both join sides.
    dtypes = dict(rows.dtypes)
    cast_keys = ", ".join(f"try_cast(`{key}` AS {dtypes[key]})" for key in keys)
    return expr(f"CASE xxhash64({cast_keys}) {cases} ELSE 1 END" if cases else "1")


def can_broadcast(entries: DataFrame) -> bool:
    """Check the estimated size against the auto-broadcast threshold, as Spark's planner does."""
    return (
        _estimate_size_bytes(entries)
        <= entries.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
