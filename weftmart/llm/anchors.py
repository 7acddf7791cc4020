"""Minimizer-based text segmentation that gives identical byte windows the same key.

A window's *anchor* is the minimum hash of its substrings of a given length (the "minimizer" of
Roberts et al., 2004), so it depends only on the window's content. Consecutive windows that share
the same occurrence of an anchor form a *segment*. Every window therefore belongs to exactly one
segment, and no segment contains duplicate windows.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column

from weftmart.llm.hashing import GOLDEN_GAMMA, random_keys
from weftmart.llm.workers import map_texts

_BYTE_HASHES = random_keys(256, seed=0)


def anchor_segments(text: Column | str, window_size: int, anchor_length: int) -> Column:
    """Return parallel arrays of each segment's ``anchor``, ``start`` and number of ``windows``."""
    schema = "anchor array<bigint>, start array<int>, windows array<int>"
    return map_texts(
        text, lambda texts: _compute_segments(texts, window_size, anchor_length), schema
    )


def segment_context(
    segment: Column | str, anchor_length: int, backwards: bool
) -> Column:
    """Return a segment's suffix starting at its anchor, or the reversed prefix if ``backwards``."""

    def extract_contexts(texts: list[bytes]) -> Iterator[tuple]:
        hashes = _substring_hashes(
            np.frombuffer(b"".join(texts), np.uint8), anchor_length
        )
        offset = 0
        for text in texts:
            anchor_pos = hashes[
                offset : offset + len(text) - anchor_length + 1
            ].argmin()
            yield (text[:anchor_pos][::-1] if backwards else text[anchor_pos:],)
            offset += len(text)

    return map_texts(segment, extract_contexts, "context binary")["context"]


def _compute_segments(
    texts: list[bytes], window_size: int, anchor_length: int
) -> Iterator[tuple]:
    """Segment the texts, hashing them as one buffer. Each must be at least one window long."""
    hashes = _substring_hashes(np.frombuffer(b"".join(texts), np.uint8), anchor_length)
    anchors = hashes
    for shift in _doubling_shifts(window_size - anchor_length + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
    # A segment ends when its anchor leaves the sliding window or a smaller hash enters it.
    is_start = np.append(
        True,
        (hashes[: len(anchors) - 1] == anchors[:-1]) | (anchors[1:] < anchors[:-1]),
    )
    offset = 0
    for text in texts:
        num_windows = len(text) - window_size + 1
        is_start[offset] = True
        starts = np.flatnonzero(is_start[offset : offset + num_windows]).astype(
            np.int32
        )
        counts = np.diff(starts, append=np.int32(num_windows))
        yield anchors[offset + starts].view(np.int64), starts, counts
        offset += len(text)


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _BYTE_HASHES[data]
    for shift in _doubling_shifts(length):
        combined = hashes[:-shift] >> 32
        combined ^= hashes[:-shift]
        combined *= GOLDEN_GAMMA
        combined += hashes[shift:]
        hashes = combined
    return hashes


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a span from one item to ``width`` items by repeated doubling."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2
