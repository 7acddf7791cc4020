"""Bin packing of document chunks into training sequences, with a bound on the optimality gap.

Chunks are distributed round-robin by length across partitions of bounded size, and each partition
is packed with best-fit decreasing. A partition that meets its lower bound is provably optimal.
Underfilled sequences from the other partitions are redistributed and repacked, along with the most
underfilled sequence of every partition.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weftmart.llm.bins import best_fit, bin_count_lower_bound
from weftmart.llm.workers import ship_library
from weftmart.operators.ordering import add_row_numbers
from weftmart.session import get_shuffle_partitions
from weftmart.sources.scratch import materialize

CHUNKS_PER_PARTITION = 20_000
EXCHANGE_ROUNDS = 3

# A sequence id holds the partition id in its high bits and a local index in this many low bits.
_SEQUENCE_BITS = 32
_PACKING_COLUMNS = ["sequence_id", "offset", "gap"]


@dataclass(frozen=True)
class PackingStats:
    """The number of ``sequences`` in a packing and the ``lower_bound`` for any packing."""

    sequences: int
    lower_bound: int


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    partition_size: int = CHUNKS_PER_PARTITION,
    exchanges: int = EXCHANGE_ROUNDS,
) -> DataFrame:
    """Pack chunks contiguously into sequences, adding ``sequence_id``, ``offset`` and ``gap``.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    are passed through. ``gap`` is the number of sequences above the lower bound in the partition
    that last packed the chunk. Every row is assigned exactly once, even with a null or duplicate
    id. Ties in length are broken by id, so the result doesn't depend on input order or partitioning.
    Existing columns with the added names are replaced. Empty input produces an empty result.
    """
    ship_library(chunks.sparkSession.sparkContext)
    is_valid_length = col("length").between(1, capacity)
    length_error = raise_error(lit(f"a piece must be 1 to {capacity} tokens long"))
    length = when(is_valid_length, col("length").cast("bigint")).otherwise(length_error)
    rows = chunks.drop(*_PACKING_COLUMNS).select(
        struct("*").alias("row"), length.alias("length")
    )
    ranked = add_row_numbers(
        materialize(rows), [desc("length"), "row.doc_id", "row.piece"], "rank"
    )
    total_partitions = max(1, math.ceil(ranked.count() / partition_size))
    # Start with each chunk in its own sequence.
    initial_assignment = {"sequence_id": -col("rank"), "offset": lit(0).cast("bigint")}
    packed = _repack(
        ranked.withColumns(
            {**initial_assignment, "partition": col("rank") % total_partitions}
        ),
        capacity,
    )

    finalized, n_partitions = [], total_partitions
    for round_index in range(exchanges):
        to_repack = packed.filter("offered")
        if n_partitions == 1 or not (n_chunks := to_repack.count()):
            break
        finalized.append(packed.filter("NOT offered"))
        n_partitions = math.ceil(n_chunks / partition_size)
        partition_id = total_partitions + pmod(
            xxhash64("sequence_id", lit(round_index)), lit(n_partitions)
        )
        packed = _repack(to_repack.withColumn("partition", partition_id), capacity)
        total_partitions += n_partitions
    return reduce(DataFrame.union, finalized, packed).select("row.*", *_PACKING_COLUMNS)


def compute_packing_stats(packed: DataFrame, capacity: int) -> PackingStats:
    """Count a full packing's sequences and compute its lower bound from a chunk length histogram."""
    by_length = packed.groupBy("length").agg(count("*"), count_if(col("offset") == 0))
    histogram = np.zeros(capacity + 1, np.int64)
    n_sequences = 0
    for length, n_chunks, n_sequence_starts in by_length.collect():
        histogram[length], n_sequences = n_chunks, n_sequences + n_sequence_starts
    return PackingStats(n_sequences, bin_count_lower_bound(histogram))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``tokens`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "tokens"))
    ).alias("parts")
    tokens = aggregate("parts.tokens", lit(b""), lambda acc, chunk: concat(acc, chunk))
    metadata_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", tokens.alias("tokens"), *metadata_columns)
    )


def _repack(chunks: DataFrame, capacity: int) -> DataFrame:
    chunks = chunks.drop("gap", "offered")
    schema = chunks.withColumns(
        {"gap": lit(0).cast("bigint"), "offered": lit(False)}
    ).schema
    return materialize(
        chunks.repartition(get_shuffle_partitions(chunks.sparkSession), "partition")
        .groupBy("partition")
        .applyInArrow(
            lambda table: _repack_partition(table, capacity), schema.toNullable()
        )
    )


def _repack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences unless that increases their count, and flag those to redistribute."""
    chunks = chunks.sort_by("rank")
    lengths, sequence_ids, offsets = (
        chunks[name].to_numpy() for name in ("length", *_PACKING_COLUMNS[:2])
    )
    bin_ids, new_offsets = best_fit(lengths.tolist(), capacity)
    if bin_ids.max() < len(np.unique(sequence_ids)):
        sequence_ids = (chunks["partition"].to_numpy() << _SEQUENCE_BITS) + bin_ids
        offsets = new_offsets
    _, sequence_index = np.unique(sequence_ids, return_inverse=True)
    token_counts = np.bincount(sequence_index, lengths)
    gap = len(token_counts) - bin_count_lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    )
    needs_repack = (token_counts[sequence_index] < capacity) & (
        (gap > 0) | (sequence_index == token_counts.argmin())
    )
    assignment = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "gap": np.full(len(sequence_ids), gap),
    }
    columns = dict(zip(chunks.column_names, chunks.columns, strict=True))
    return pa.table({**columns, **assignment, "offered": needs_repack})
