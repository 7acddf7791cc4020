"""Test the BPE transducer against tiktoken and streaming UTF-8 against Python's decoder."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_texts_by_id
from tests.support import sorted_rows
from weftmart.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeTransducer,
    decode_stream,
    decode_tokens,
    encode_texts,
    parse_ranks,
)
from weftmart.llm.queries import BYTE_RANKS_FILE, token_round_trip
from weftmart.llm.utf8_stream import Utf8StreamDecoder


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return parse_ranks((tokenizer_dir / BYTE_RANKS_FILE).read_bytes())


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "greedy", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_token_ids_match_tiktoken_and_round_trip(spark, small_data, ranks):
    encode = make_reference_encoder(ranks)
    assert sorted_rows(token_round_trip(spark, small_data)) == [
        (
            n,
            len(encode(text)) // 4,
            *(sha256(x).hexdigest() for x in (encode(text), text.encode())),
        )
        for n, text in sorted(read_texts_by_id(small_data).items())
    ]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_and_unicode_round_trip(spark, tokenizer_dir, name):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 7)]
    unicode_text = "".join(
        f"{chr(code_point)}'s  {chr(code_point)}" for code_point in code_points
    )
    rows = [*EDGE_CASE_ROWS, (20, unicode_text), (21, "-" * 3000 + " " * 500)]
    path = tokenizer_dir / name
    encode = make_reference_encoder(parse_ranks(path.read_bytes()))
    result = decode_tokens(
        encode_texts(documents(spark, rows), str(path)), str(path)
    ).collect()
    assert len(result) == len(rows)
    mismatches = [
        x.doc_id
        for x in result
        if (x.tokens, x.decoded) != (encode(x.text), x.text or "")
    ]
    assert not mismatches
    assert encode_texts(documents(spark, []), str(path)).count() == 0


def test_random_ranks_match_tiktoken_under_cache_eviction():
    rng = random.Random(2)
    for _ in range(60):
        tokens = sorted(
            {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
        )
        rng.shuffle(tokens)
        ranks = {
            token: n
            for n, token in enumerate([*(bytes([n]) for n in range(256)), *tokens])
        }
        transducer = BpeTransducer(ranks, megabytes=0.02)
        encode = make_reference_encoder(ranks)
        for _ in range(30):
            text = "".join(rng.choices("abc", k=rng.randint(1, 60)))
            assert transducer.encode(text.encode()) == encode(text)


@pytest.mark.parametrize("unit", [b"a", b"-", b"internationalisation", b"0123"])
def test_lookahead_is_bounded(ranks, unit):
    transducer, state = BpeTransducer(ranks), b""
    for byte in unit * 2000:
        _, state = transducer.step(state, byte)
        assert len(state) <= 2 * max(64, len(unit))


def test_decode_stream_buffers_incomplete_characters():
    token_bytes = {0: b"a\xf0\x9f", 1: b"\x98", 2: b"\x80"}
    chunks = [[0], [1], [2, 99], [0]]
    assert list(decode_stream(chunks, token_bytes)) == ["a", "", "😀�", "a", "�"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_streaming_decode_matches_builtin_decode(chunks):
    decoder = Utf8StreamDecoder()
    decoded = "".join(decoder.feed(bytes(chunk)) for chunk in chunks) + decoder.close()
    assert decoded == b"".join(map(bytes, chunks)).decode(errors="replace")
