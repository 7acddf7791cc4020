"""A Bloom filter that separates join candidates from non-matching rows without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from weftmart.sources.scratch import materialize

# Maximum rows in the broadcast. Beyond roughly ten million keys, the false positive rate rises.
MAX_WORDS = 1 << 20

_KEYS_PER_WORD = 4


class BloomFilter:
    """A null-safe Bloom filter built from the rows of ``keys_df``.

    There are no false negatives, but all rows of a few other keys pass as false positives. The
    filter is therefore only an optimization; an exact join or comparison must follow.
    """

    def __init__(self, keys_df: DataFrame):
        self._types = dict(keys_df.dtypes)
        self._size = min(MAX_WORDS, keys_df.count() // _KEYS_PER_WORD + 1)
        word_index, mask = self._place(keys_df.columns)
        words_df = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = materialize(words_df)

    def marked(self, rows: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
        """Flag possible matches in column ``name``. Pass ``keys`` if the key names differ."""
        word_index, mask = self._place(keys or list(self._types))
        probed_df = rows.join(
            broadcast(self._words), word_index == col("_word"), "left"
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.select(*rows.columns, might_contain.alias(name))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        flagged_df = self.marked(rows, "_passes")
        return tuple(
            flagged_df.filter(condition).drop("_passes")
            for condition in ("_passes", "NOT _passes")
        )

    def _place(self, keys: Sequence[str]) -> tuple[Column, Column]:
        """Return a key's word index and three-bit mask. Keys are cast as hashes depend on type."""
        key_types = zip(keys, self._types.values(), strict=True)
        cast_sql = ", ".join(
            f"try_cast(`{key}` AS {dtype})" for key, dtype in key_types
        )
        hash_sql = f"xxhash64({cast_sql})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return expr(f"pmod(shiftright({hash_sql}, 18), {self._size})"), expr(
            " | ".join(bit_exprs)
        )
