"""A run-length Burrows-Wheeler transform (BWT) index with suffix samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018), queried for matching statistics as Bannai,
Gagie and I (2020) describe. One index holds many independent collections of texts, so that suffix
sorting and pattern matching can be vectorized across all of them with NumPy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Alphabet: the collection terminator, the text terminator, then the 256 byte values.
_COLLECTION_END, _TEXT_END, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9

_COMPARISON_BATCH_SIZE = 16


class RunLengthIndex:
    """An index of ``texts``, grouped by the ids in ``collections``, which must be sorted ascending.

    It stores four integers per run of equal symbols in the BWT, plus the text for comparisons.
    The suffix array is discarded once the runs are sampled.
    """

    def __init__(self, texts: pa.BinaryArray, collections: np.ndarray):
        symbols, ends = _encode_symbols(texts)
        is_last = np.diff(collections, append=-1) != 0
        symbols[ends[is_last]] = _COLLECTION_END
        collection_ids = np.repeat(
            collections.astype(np.int64), np.diff(ends, prepend=-1)
        )
        suffixes = _build_suffix_array(symbols, collection_ids)

        # Suffixes sort by collection first, so row i and text position i share a collection id.
        bwt = (collection_ids << _SYMBOL_BITS) | symbols[suffixes - 1]
        run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        run_lengths = np.diff(run_starts, append=len(symbols))
        self._row_bits = len(symbols).bit_length()
        keys = (bwt[run_starts] << self._row_bits) | run_starts
        order = np.argsort(keys)
        run_starts = run_starts[order]
        run_lengths = run_lengths[order]

        # Runs are sorted by symbol and row, so the LF mapping sends them to consecutive rows.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = np.append(0, np.cumsum(run_lengths))
        self._heads = suffixes[run_starts]
        self._tails = suffixes[run_starts + run_lengths - 1]
        self._text = sliding_window_view(
            np.pad(symbols, (0, _COMPARISON_BATCH_SIZE)), _COMPARISON_BATCH_SIZE
        )
        self._collections = collections[is_last]
        self._ends = ends[is_last]

    @property
    def runs(self) -> int:
        """The number of BWT runs, which is far below the text length for repetitive texts."""
        return len(self._heads)

    def matching_statistics(
        self, patterns: pa.BinaryArray, collections: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each offset of each pattern.

        Entry ``[p, i]`` is the length of the longest prefix of ``patterns[p][i:]`` that occurs in
        that pattern's collection. All patterns are scanned right to left in lockstep.
        """
        symbols, ends = _encode_symbols(patterns)
        sizes = np.diff(ends, prepend=-1) - 1
        order = np.argsort(-sizes)
        sizes = sizes[order]
        ends = ends[order]
        collections = collections[order].astype(np.int64)
        collection_idx = np.searchsorted(self._collections, collections)
        row = np.append(0, self._ends + 1)[collection_idx]
        position = self._ends[collection_idx]
        length = np.zeros(len(order), np.int64)
        statistics = np.zeros((len(order), sizes.max(initial=0)), np.int32)
        for step in range(1, statistics.shape[1] + 1):
            active = slice(np.count_nonzero(sizes >= step))
            symbol = (collections[active] << _SYMBOL_BITS) | symbols[
                ends[active] - step
            ]
            self._prepend(symbol, row[active], position[active], length[active])
            statistics[order[active], sizes[active] - step] = length[active]
        return statistics

    def _prepend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> None:
        """Prepend ``symbol`` to each match at text ``position`` and BWT ``row``, in place."""
        key = (symbol << self._row_bits) | row
        above = np.searchsorted(self._keys, key, side="right") - 1
        has_above = self._keys[above] >> self._row_bits == symbol
        target = self._targets[above] + (key - self._keys[above])
        in_run = has_above & (target < self._targets[above + 1])
        np.copyto(row, target, where=in_run)
        position -= in_run
        length += in_run

        # On a mismatch, the best match resumes from the boundary of the nearest run above or below.
        mismatched = np.flatnonzero(~in_run)
        above, below, has_above = (
            above[mismatched],
            above[mismatched] + 1,
            has_above[mismatched],
        )
        has_below = self._keys[below] >> self._row_bits == symbol[mismatched]
        tail = self._tails[above]
        head = self._heads.take(below, mode="clip")
        lcp_above = self._common(
            position[mismatched], tail, np.where(has_above, length[mismatched], -1)
        )
        lcp_below = self._common(
            position[mismatched], head, np.where(has_below, length[mismatched], -1)
        )
        length[mismatched] = np.maximum(lcp_above, lcp_below) + 1
        found = has_above | has_below
        use_above = lcp_above >= lcp_below
        row[mismatched[found]] = (self._targets[below] - use_above)[found]
        position[mismatched[found]] = np.where(use_above, tail, head)[found] - 1

    def _common(
        self, first: np.ndarray, second: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of two suffixes, capped at ``limit``."""
        lcp = np.zeros(len(first), np.int64)
        active = np.flatnonzero(limit > 0)
        while len(active):
            offset = lcp[active]
            differs = (
                self._text[first[active] + offset]
                != self._text[second[active] + offset]
            )
            differs[:, -1] = True
            n_matched = differs.argmax(axis=1)
            lcp[active] = offset + n_matched
            active = active[
                (n_matched == _COMPARISON_BATCH_SIZE - 1)
                & (offset + n_matched < limit[active])
            ]
        return np.minimum(lcp, limit)


def _encode_symbols(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' symbols with a terminator after each text, and the terminator positions."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) - 1
    joined = b"\0".join([*texts.to_pylist(), b""])
    symbols = np.frombuffer(joined, np.uint8).astype(np.int16) + _FIRST_BYTE
    symbols[ends] = _TEXT_END
    return symbols, ends


def _build_suffix_array(symbols: np.ndarray, collection_ids: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    prefix_length = (63 - int(collection_ids[-1]).bit_length()) // _SYMBOL_BITS
    padded = np.pad(symbols, (0, prefix_length))
    keys = collection_ids
    for shift in range(prefix_length):
        keys = (keys << _SYMBOL_BITS) | padded[shift : shift + size]
    rows = starts = np.arange(size)
    suffixes, rank = np.empty((2, size), np.int64)
    while len(rows):
        order = np.argsort(keys)
        starts = starts[order]
        is_first = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffixes[rows] = starts
        rank[starts] = np.maximum.accumulate(rows * is_first[:-1])
        tied = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return suffixes
