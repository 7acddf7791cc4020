"""Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) with LSH banding.

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both halves the number of
permutations per signature. The two events are negatively correlated, which also lowers the variance.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from weftmart.llm.hashing import SHINGLE_WORDS, mix, random_keys, shingle_set
from weftmart.llm.workers import map_texts

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinMaxBands:
    """LSH bands sized for a Jaccard threshold ``percent`` and false negative rate ``miss_rate``.

    Minima and maxima go in separate bands, so the values within a band are independent.
    """

    percent: int
    width: int = SHINGLE_WORDS
    values_per_band: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def permutations(self) -> int:
        """The number of hash evaluations per shingle: half the length of a signature."""
        band_miss_prob = max(
            1 - (self.percent / 100) ** self.values_per_band, self.miss_rate
        )
        n_bands = math.log(self.miss_rate) / math.log(band_miss_prob)
        return math.ceil(n_bands / 2) * self.values_per_band

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima, then the maxima, of a non-empty shingle set."""
        multipliers, offsets = self._coefficients
        extrema = []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += offsets
            extrema += [permuted.min(axis=1), permuted.max(axis=1)]
        return np.concatenate([np.min(extrema, axis=0), np.max(extrema, axis=0)])

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, ``set_hash`` (over all shingles) and LSH ``buckets``."""
        schema = "n_shingles bigint, set_hash binary, buckets array<bigint>"
        return map_texts(text, lambda texts: map(self._sketch, texts), schema)

    def shingles(self, text: Column | str) -> Column:
        """Return the text's full set of shingle hashes."""
        return map_texts(
            text,
            lambda texts: (
                shingle_set(text, self.width).view(np.int64) for text in texts
            ),
            "array<bigint>",
        )

    def _sketch(self, text: bytes) -> tuple:
        shingles = shingle_set(text, self.width)
        if not len(shingles):
            return 0, None, []
        signature = self.signature(shingles)
        positional_hashes = mix(
            signature + (np.arange(len(signature), dtype=np.uint64) << 32)
        )
        buckets = positional_hashes.reshape(-1, self.values_per_band).sum(axis=1)
        return len(shingles), xxh3_128_digest(shingles), buckets.view(np.int64)

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Multipliers (always odd) and offsets defining affine permutations of 32-bit integers."""
        keys = random_keys(self.permutations, seed=0)[:, None]
        return (keys | 1).astype(np.uint32), (keys >> 32).astype(np.uint32)
