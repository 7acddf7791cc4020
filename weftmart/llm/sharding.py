"""Shuffle rows into shards reproducibly, using a Feistel permutation of the row numbers.

A Feistel network permutes the integers below a power of four. Reapplying it until the result is
below the row count ("cycle walking"; Black and Rogaway, 2002) permutes the rows. The permutation
and its inverse can both be computed for a single row, without a lookup table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from weftmart.llm.frames import unused_column_name
from weftmart.llm.hashing import mix, random_keys
from weftmart.llm.workers import ship_library
from weftmart.operators.ordering import add_row_numbers

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def place_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(
            row_numbers, self._network(random_keys(_FEISTEL_ROUNDS, self.seed))
        )

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each position; reversing the round keys inverts the network."""
        return self._walk(
            positions, self._network(random_keys(_FEISTEL_ROUNDS, self.seed)[::-1])
        )

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = (max(self.size - 1, 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1

        def permute(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in round_keys:
                left, right = right, left ^ (mix(right ^ key) & mask)
            return (right << half_bits) | left

        return permute

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within each shard.

    Shard sizes differ by at most one row. Rows are numbered by ``order``, nulls first, so the
    result doesn't depend on the physical layout. Tied rows, including duplicates, each get their
    own slot but may swap slots between runs. The row number for a given slot is
    ``Permutation(count, seed).number_at(slot * n_shards + shard)``. Existing ``shard`` and ``slot``
    columns are overwritten, any other columns pass through, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(df.sparkSession.sparkContext)
    index_col = unused_column_name(df)
    numbered = add_row_numbers(df, order, index_col, after=-1)
    permutation = Permutation(numbered.count(), seed)

    @arrow_udf("bigint")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.place_of(row_numbers.to_numpy()))

    shard_columns = {
        "shard": (col(index_col) % n_shards).cast("int"),
        "slot": expr(f"{index_col} DIV {n_shards}"),
    }
    return (
        numbered.withColumn(index_col, permute_udf(index_col))
        .withColumns(shard_columns)
        .drop(index_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order.

    A large shard is written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
