"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed UTF-8 (Unicode Standard, table 3-7): lead bytes and their continuation byte ranges.
_VALID_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for leads, expected in _VALID_SEQUENCES for lead in leads
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """A state machine that buffers an incomplete character until its last byte arrives.

    The state is the continuation byte ranges still expected. Malformed bytes decode to U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete sequence."""
        data = self._held + chunk
        expected, num_pending = (), 0
        # A lead byte resets the state, so only the last few bytes determine the final state.
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        num_ready = len(data) - num_pending if expected else len(data)
        self._held = data[num_ready:]
        return data[:num_ready].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer: return U+FFFD if the stream ends mid-character, else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
