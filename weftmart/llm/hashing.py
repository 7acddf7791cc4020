"""Deterministic, platform-independent hashing of integers and word shingles."""

import numpy as np
from xxhash import xxh3_64_digest

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def random_keys(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudorandom uint64 values determined only by ``seed``."""
    return mix(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % (1 << 64))
    )


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    digests = b"".join(map(xxh3_64_digest, text.lower().split()))
    word_hashes = np.frombuffer(digests, "<u8")
    n_shingles = max(len(word_hashes) - width + 1, min(len(word_hashes), 1))
    hashes = word_hashes[:n_shingles]
    for shift in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + word_hashes[
            shift : shift + n_shingles
        ]
    hashes = np.sort(hashes)
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
