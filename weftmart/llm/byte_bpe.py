"""Byte-level BPE tokenization using a lazily determinised finite-state transducer.

The token ids match those produced by greedy merging by rank. Each text's ids are stored as one
binary value of little-endian unsigned 32-bit integers, the layout that training code memory-maps.
"""

import sys
from base64 import b64decode
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise, repeat
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from weftmart.llm.frames import expand_struct
from weftmart.llm.utf8_stream import Utf8StreamDecoder
from weftmart.llm.workers import BoundedCache, broadcast_vocabulary, map_texts, resident

ID_BYTES = 4

# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = [bytes([value]) for value in range(256)]
_IDS_PER_CHUNK = 4096


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text``, adding the ``tokens`` and ``n_tokens`` columns.

    Each line of the file at ``ranks_path`` contains a base64-encoded token and its rank. Each match
    of ``pattern`` is encoded separately, and there are no special tokens; null or empty text has no
    tokens. Rows are encoded independently and in full, regardless of id, so there is no shuffle and
    empty input produces empty output. Existing columns with the same names are overwritten.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    tokens = map_texts(
        "text", lambda texts: _encode(texts, ranks.value, pattern), "binary"
    )
    return _with_token_count(docs.withColumn("tokens", tokens))


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` column. Unknown ids and invalid UTF-8 become U+FFFD."""
    ranks = broadcast_vocabulary(encoded.sparkSession, ranks_path)
    decoded = map_texts("tokens", lambda rows: _decode(rows, ranks.value), "string")
    return encoded.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` so each task uses one Python worker, not two."""
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def round_trip(texts: list[bytes]) -> Iterator[tuple[bytes, str]]:
        tokens = list(_encode(texts, ranks.value, pattern))
        return zip(tokens, _decode(tokens, ranks.value), strict=True)

    return _with_token_count(
        expand_struct(
            docs, map_texts("text", round_trip, "tokens binary, decoded string")
        )
    )


def decode_stream(
    chunks: Iterable[Iterable[int]], tokens_by_id: dict[int, bytes]
) -> Iterator[str]:
    """Decode chunks of ids incrementally, yielding complete characters and flushing at the end."""
    decoder = Utf8StreamDecoder()
    replacement = "�".encode()
    for ids in chunks:
        yield decoder.feed(b"".join(map(tokens_by_id.get, ids, repeat(replacement))))
    yield decoder.close()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a token-to-rank mapping. All 256 bytes need a rank so that any text can be encoded."""
    lines = (line.split() for line in content.splitlines() if line)
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if not all(byte in ranks for byte in _BYTES):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class BpeTransducer:
    """A streaming BPE encoder that emits each token as soon as no later byte can change it.

    A nondeterministic transducer would guess where the current token starts, and merge the bytes
    before that split point as if the text ended there. Each deterministic state represents all
    remaining candidate split points and is identified by the bytes not yet emitted. Tokens common
    to all candidates are emitted. The lookahead is bounded by the vocabulary, not by the text
    (Berglund and van der Merwe, 2023). Transitions are compiled from the merges on first use, and
    evicted when their cache exceeds ``megabytes``.
    """

    def __init__(self, ranks: dict[bytes, int], megabytes: float = 60):
        self._ranks = ranks
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._merged = BoundedCache(self._merge, megabytes / 4)
        self._finals = BoundedCache(
            lambda state: self._packed(self._merged[state]), megabytes / 4
        )
        self._arcs = BoundedCache(self._compile_arc, megabytes)

    def step(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Consume ``byte`` and return the emitted ids and next state. The start state is empty."""
        return self._arcs[state + _BYTES[byte]]

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece of text as packed ids. A piece in the vocabulary maps to its own id."""
        if piece in self._ranks:
            return self._packed([piece])
        state, output, arcs = b"", bytearray(), self._arcs
        for byte in piece:
            emitted, state = arcs[state + _BYTES[byte]]
            output += emitted
        return bytes(output + self._finals[state])

    def _compile_arc(self, pending: bytes) -> tuple[bytes, bytes]:
        if pending in self._unfinished:
            return b"", pending
        split_points = (
            pos for pos in range(len(pending) + 1) if pending[pos:] in self._unfinished
        )
        common_tokens = commonprefix(
            [self._merged[pending[:pos]] for pos in split_points]
        )
        return self._packed(common_tokens), pending[sum(map(len, common_tokens)) :]

    def _merge(self, pending: bytes) -> tuple[bytes, ...]:
        parts = [_BYTES[byte] for byte in pending]
        while ranks := [
            self._ranks.get(left + right, inf) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(ranks)) == inf:
                break
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        return tuple(parts)

    def _packed(self, tokens: Iterable[bytes]) -> bytes:
        return b"".join(
            self._ranks[token].to_bytes(ID_BYTES, "little") for token in tokens
        )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", expr(f"length(tokens) DIV {ID_BYTES}"))


def _encode(texts: list[bytes], ranks_file: bytes, pattern: str) -> Iterator[bytes]:
    encode_piece = resident(_build_piece_encoder, ranks_file).__getitem__
    split_regex = regex.compile(pattern)
    for text in texts:
        yield b"".join(
            map(encode_piece, _pretokenize(text.decode(errors="replace"), split_regex))
        )


def _decode(rows: list[bytes], ranks_file: bytes) -> Iterator[str]:
    tokens_by_id = _tokens_by_id(ranks_file)
    for tokens in rows:
        ids = np.frombuffer(tokens, "<u4")
        starts = range(0, len(ids), _IDS_PER_CHUNK)
        chunks = (ids[start : start + _IDS_PER_CHUNK].tolist() for start in starts)
        yield "".join(decode_stream(chunks, tokens_by_id))


def _pretokenize(text: str, pattern: regex.Pattern) -> list[str]:
    if text.isascii() or not (
        newer_chars := _newer_unicode_characters().intersection(text)
    ):
        return pattern.findall(text)
    masked = text.translate(dict.fromkeys(map(ord, newer_chars), "\uffff"))
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


@cache
def _newer_unicode_characters() -> frozenset[str]:
    """Return the letters and digits that ``regex`` supports but Arrow's Unicode version lacks.

    Native tokenizers also use that older version, and treat these as unassigned code points.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    return frozenset(
        alnum_chars.filter(pc.invert(pc.utf8_is_printable(alnum_chars))).to_pylist()
    )


def _build_piece_encoder(content: bytes) -> BoundedCache:
    transducer = BpeTransducer(parse_ranks(content))
    return BoundedCache(lambda piece: transducer.encode(piece.encode()), megabytes=70)


@lru_cache(maxsize=1)
def _tokens_by_id(content: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(content).items()}
