"""Helpers for document DataFrames that preserve unrelated columns."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from weftmart.session import changed_settings
from weftmart.sources.scratch import temporary_storage

# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 4_000_000


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that doesn't collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unused_column_name(df)
    with_struct = df.withColumn(temp_name, struct_column)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or drop them if ``keep`` is false.

    ``ids`` should be a materialized, single-column DataFrame. Up to ``MAX_BROADCAST_IDS`` ids are
    broadcast to avoid shuffling the document text. Larger inputs use a shuffle join.
    """
    join_key = unused_column_name(docs)
    lookup = ids.toDF(join_key)
    if ids.count() <= MAX_BROADCAST_IDS:
        lookup = broadcast(lookup)
    return docs.join(
        lookup, col("doc_id") == col(join_key), "left_semi" if keep else "left_anti"
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Scope a series of materialized steps, freeing disk space as early as is safe.

    Shuffle files are deleted after each step, and ``materialize`` output is deleted when the block
    exits. Any result needed after the block must therefore be saved with ``checkpoint``.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(spark, cleanup_conf), temporary_storage():
        yield
