"""Cached per-word tokenization for tokenizers that treat whitespace only as a word separator."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_BYTES = 24 << 20

# If per-word and whole-text encoding agree on this text, they are assumed to agree on any text.
_PROBE_TEXT = b" Two  words,\tit's\n\n1 2\r\n. . \x0b\x0cend., a.b (c). "

_WORDS_AT_ONCE = 128


class WordEncoder:
    """Encodes texts to packed ids with a ``tokenizers`` file, treating special tokens as plain text.

    Token ids of recent words are cached. Whitespace-sensitive tokenizers encode whole texts instead.
    """

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._known = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )
        self._is_wordwise = self._by_word([_PROBE_TEXT]) == [self._whole(_PROBE_TEXT)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        return (
            self._by_word(texts) if self._is_wordwise else list(map(self._whole, texts))
        )

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached = words.take(miss_indices).to_numpy(zero_copy_only=False)
        decoded = np.array([word.decode(errors="replace") for word in uncached], object)
        order = np.argsort(list(map(str.isalpha, decoded)), kind="stable")
        chunks = self._known["ids"].filter(indices.is_valid()).chunks
        for start in range(0, len(order), _WORDS_AT_ONCE):
            chunks.append(
                self._of_new(decoded[order[start : start + _WORDS_AT_ONCE]].tolist())
            )
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices[order]]))
        ids = pa.chunked_array(chunks, pa.binary()).combine_chunks().take(input_order)

        recent = pa.table({"word": words, "ids": ids})
        self._known = self._known.filter(indices.is_null())
        cache = pa.concat_tables([recent, self._known]).combine_chunks()
        self._known = cache[
            : len(cache) * REMEMBERED_BYTES // max(cache.nbytes, REMEMBERED_BYTES)
        ]
        return ids

    def _of_new(self, words: list[str]) -> pa.Array:
        """Tokenize uncached words.

        Alphabetic words are faster to encode as one text, provided that the result has exactly one
        end-of-word token per word to split on.
        """
        if all(map(str.isalpha, words)):
            joined = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(joined[0].ids, "<u4")
            if len(ends := np.flatnonzero(self._ends_word[ids]) + 1) == len(words):
                return _split_at_offsets(ids, ends)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), side="right")
        return _split_at_offsets(np.array(encoding.ids, "<u4"), ends)


def _split_at_offsets(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Split ``values`` at the given end offsets into an Arrow binary array."""
    offsets = (values.itemsize * np.append(0, ends)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def _separate_punctuation(texts: list[bytes]) -> pa.Array:
    """Insert a space before each period or comma that follows a-z, to reduce distinct words."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum(list(map(len, texts)))
    preceding = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    indices = (
        preceding[(data[preceding] >= ord("a")) & (data[preceding] <= ord("z"))] + 1
    )
    return _split_at_offsets(
        np.insert(data, indices, ord(" ")), ends + np.searchsorted(indices, ends)
    )
