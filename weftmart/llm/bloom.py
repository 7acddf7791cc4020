"""A blocked Bloom filter for detecting duplicate hashes, built in shards by Spark.

Each hash sets eight bits of one 64-bit word, one per byte. Two bit planes form a counter for each
bit that saturates at two, and planes can be merged in any order. A duplicate hash has all its bits
set in the second plane, so there are no false negatives. The false positive rate is about 0.1%.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from weftmart.llm.workers import ship_library
from weftmart.sources.scratch import materialize

HASHES_PER_WORD = 2

# The filter is folded to at most this many words for broadcast, about 130 MB as a hash table.
MAX_BROADCAST_WORDS = 1 << 22

_WORDS_PER_SHARD = 1 << 12
_BIT_PLANES_SCHEMA = (
    "shard bigint, words array<smallint>, once array<bigint>, twice array<bigint>"
)


def flag_possible_duplicates(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` that is false only if the row's ``key`` is unique.

    The first pass builds the filter and keeps the words that could contain a duplicate hash. The
    second probes them with a broadcast join, so ``rows`` is not shuffled. Above roughly ten million
    distinct duplicate keys, folding raises the false positive rate, which slows the caller down but
    doesn't affect correctness.
    """
    ship_library(rows.sparkSession.sparkContext)
    num_words = 1 << (rows.count() // HASHES_PER_WORD).bit_length()
    num_broadcast_words = min(num_words, MAX_BROADCAST_WORDS)
    bloom_filter = materialize(
        rows.select(
            pmod(xxhash64(key), lit(num_words)).alias("word"), _bits(key).alias("bits")
        )
        .mapInArrow(_build_bit_planes, _BIT_PLANES_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_merge_shard_planes, "word bigint, twice bigint")
        .groupBy((col("word") % num_broadcast_words).alias("_word"))
        .agg(bit_or("twice").alias("_twice"))
    )
    join_condition = pmod(xxhash64(key), lit(num_broadcast_words)) == col("_word")
    return (
        rows.join(broadcast(bloom_filter), join_condition, "left")
        .withColumn(name, col("_twice").bitwiseAND(_bits(key)).eqNullSafe(_bits(key)))
        .drop("_word", "_twice")
    )


def _bits(key: str) -> Column:
    positions = (
        shiftright(F.hash(key), 3 * byte).bitwiseAND(7) + 8 * byte for byte in range(8)
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _build_bit_planes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the populated word indices and both bit planes for each batch and shard."""
    for batch in batches:
        sorted_batch = batch.sort_by("word")
        words, word_starts = np.unique(
            sorted_batch["word"].to_numpy(), return_index=True
        )
        bits = np.unpackbits(sorted_batch["bits"].to_numpy().view(np.uint8)).reshape(
            -1, 64
        )
        counts = np.add.reduceat(bits, word_starts, dtype=np.int32)
        once, twice = (
            np.packbits(counts >= min_count).view(np.int64) for min_count in (1, 2)
        )
        shards, shard_starts = np.unique(words // _WORDS_PER_SHARD, return_index=True)
        offsets = np.append(shard_starts, len(words)).astype(np.int32)
        values = ((words % _WORDS_PER_SHARD).astype(np.int16), once, twice)
        list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in values]
        yield pa.record_batch(
            [shards, *list_arrays], names=["shard", "words", "once", "twice"]
        )


def _merge_shard_planes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's bit planes and keep the words in which every byte has a bit set twice."""
    once, twice = np.zeros((2, _WORDS_PER_SHARD), np.int64)
    for batch in batches:
        for row in zip(batch["words"], batch["once"], batch["twice"], strict=True):
            words, partial_once, partial_twice = (
                field.values.to_numpy() for field in row
            )
            twice[words] |= partial_twice | (once[words] & partial_once)
            once[words] |= partial_once
    words = np.flatnonzero(twice.view(np.uint8).reshape(-1, 8).all(axis=1))
    shard_offset = key[0].as_py() * _WORDS_PER_SHARD
    yield pa.record_batch({"word": shard_offset + words, "twice": twice[words]})
