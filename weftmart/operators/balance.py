"""Rebalancing of skewed scan partitions before expensive per-row processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# With this many tasks per core, scheduling evens out differences in partition size.
_SUFFICIENT_TASKS_PER_CORE = 4

# A task with fewer rows finishes faster than a shuffle would.
_MIN_ROWS_TO_REPARTITION = 20_000


def repartition_if_skewed(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``id_cols`` if one partition has over twice the average rows per core.

    This happens when a few large files are mixed with many small ones, or a file has few row
    groups. Large tables already have enough partitions and are neither measured nor shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= _SUFFICIENT_TASKS_PER_CORE * cores:
        return df
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    if max(sizes, default=0) <= max(_MIN_ROWS_TO_REPARTITION, 2 * sum(sizes) / cores):
        return df
    return df.repartition(max(cores, len(sizes)), *id_cols)
