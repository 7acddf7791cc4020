"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

One-permutation hashing assigns each shingle to a bin and keeps the minimum hash per bin (Li, Owen
and Zhang, 2012). Densification fills each empty bin from the first non-empty bin in its own probe
sequence (Shrivastava, 2017). As in b-bit MinHash, only the lowest bits of each bin are stored, and
the estimate corrects for the resulting random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    greatest,
    lit,
    lower,
    lpad,
    shiftright,
    transform,
    try_add,
    zip_with,
)

from weftmart.llm.hashing import SHINGLE_WORDS, mix, random_keys, shingle_set
from weftmart.llm.workers import map_texts

_WORD_BITS = 64


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values, ``bits`` bits each, from ``width``-word shingles."""

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64"
            )

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint as an array of 64-bit integers, all zero for text with no words."""
        return map_texts(text, lambda texts: map(self._packed, texts), "array<bigint>")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity in [0, 1] from two fingerprints; identical ones score 1."""
        mismatches = aggregate(
            zip_with(left, right, self._unequal_bins), lit(0), try_add
        )
        collision_prob = 0.5**self.bits
        return greatest(
            (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob),
            lit(0.0),
        )

    def bin_values(self, hashes: np.ndarray) -> np.ndarray:
        """Return the densified minimum hash per bin. ``hashes`` must be sorted and non-empty."""
        bin_ids = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.intp)
        bin_starts = np.flatnonzero(np.diff(bin_ids, prepend=-1))
        min_hashes = np.zeros(self.bins, np.uint64)
        min_hashes[bin_ids[bin_starts]] = hashes[bin_starts]
        return min_hashes[
            probe_order(self.bins)[bin_ids[bin_starts]].min(axis=0) % self.bins
        ]

    def _packed(self, text: bytes) -> np.ndarray:
        hashes = shingle_set(text, self.width)
        if not len(hashes):
            return np.zeros(self.bins * self.bits // _WORD_BITS, np.int64)
        # Rehash with the bin index so bins filled from the same source collide independently.
        values = mix(self.bin_values(hashes) + np.arange(self.bins, dtype=np.uint64))
        shifts = np.arange(0, _WORD_BITS, self.bits, dtype=np.uint64)
        low_bits = (values & ((1 << self.bits) - 1)).reshape(-1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=1).view(np.int64)

    def _unequal_bins(self, left: Column, right: Column) -> Column:
        shifted = (shiftright(left.bitwiseXOR(right), bit) for bit in range(self.bits))
        lowest_bits = np.uint64(
            sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))
        )
        mask = lit(int(lowest_bits.view(np.int64)))
        return bit_count(reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask))


def add_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace ``fingerprint``, computed from the full text. Null text is treated as empty.

    Rows are processed independently, regardless of id, so no shuffle is needed. Empty input
    produces an empty result.
    """
    return docs.withColumn("fingerprint", fingerprinter.of("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = transform(
        fingerprint, lambda word: lpad(F.hex(word), _WORD_BITS // 4, "0")
    )
    return lower(array_join(hex_words, ""))


@cache
def probe_order(bins: int) -> np.ndarray:
    """Build the probe order lookup table used for densification.

    Entry ``[source, bin]`` is ``attempt * bins + source``, where ``attempt`` is the position of
    ``source`` in the bin's probe sequence. Each bin probes itself first, then all others in its own
    random order. The minimum entry over non-empty sources therefore identifies the bin to copy
    from, without a probing loop.
    """
    priority = random_keys(bins * bins, seed=bins).reshape(bins, bins)
    np.fill_diagonal(priority, 0)
    attempt = priority.argsort(axis=0).argsort(axis=0)
    return (attempt * bins + np.arange(bins)[:, None]).astype(
        np.min_scalar_type(bins * bins)
    )
