"""Test chunking, bin packing and lower bounds against ``tokenizers`` and exhaustive search."""

import random
import zlib
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_texts_by_id
from tests.support import sorted_rows
from weftmart.llm import word_encoder
from weftmart.llm.bins import best_fit, bin_count_lower_bound
from weftmart.llm.packing import (
    PackingStats,
    assemble_sequences,
    compute_packing_stats,
    pack_chunks,
)
from weftmart.llm.pieces import cut_pieces
from weftmart.llm.queries import WORD_TOKENIZER_FILE, packed_pieces


@cache
def library_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenize_and_chunk(path, texts, capacity):
    tokenizer = library_tokenizer(path)
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, ids[start : start + capacity]


def validate_and_count_sequences(packed, capacity):
    rows = sorted_rows(packed, "sequence_id", "offset", "length")
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*group, strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len({row[0] for row in rows})


def optimal_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = {(*free_space, capacity - first)} | {
        (*free_space[:n], free - first, *free_space[n + 1 :])
        for n, free in enumerate(free_space)
        if free >= first
    }
    return min(optimal_bin_count(rest, capacity, choice) for choice in choices)


def make_chunks_df(spark, lengths):
    rows = [(n, 0, length, "x", "x") for n, length in enumerate(lengths)]
    return spark.createDataFrame(
        rows, "doc_id int, piece int, length int, rank string, gap string"
    )


def test_chunks_match_reference_and_packing_is_near_optimal(
    spark, medium_data, tokenizer_dir
):
    packed = packed_pieces(spark, medium_data).toArrow()
    texts = sorted(read_texts_by_id(medium_data).items())
    expected = list(
        tokenize_and_chunk(tokenizer_dir / WORD_TOKENIZER_FILE, texts, 4096)
    )
    assert sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == [
        (*chunk_key, len(ids), zlib.crc32(ids)) for *chunk_key, ids in expected
    ]
    assert (
        validate_and_count_sequences(packed, 4096)
        <= sum(len(row[-1]) for row in expected) / 4096 + 2
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer_dir, name):
    chunks_df = cut_pieces(
        documents(spark, EDGE_CASE_ROWS), str(tokenizer_dir / name), 512, end_id=1
    )
    actual = [
        (doc_id, row.tokens[4 * start : 4 * end])
        for row in assemble_sequences(
            pack_chunks(chunks_df, 512, partition_size=100)
        ).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, 512]), strict=True
        )
    ]
    expected = [
        (row[0], row[-1].tobytes())
        for row in tokenize_and_chunk(tokenizer_dir / name, EDGE_CASE_ROWS, 512)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_word_encoder_matches_reference_under_cache_eviction(
    tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 3000)
    monkeypatch.setattr(word_encoder, "_WORDS_AT_ONCE", 3)
    path = tokenizer_dir / WORD_TOKENIZER_FILE
    rng = random.Random(5)
    encoder = word_encoder.WordEncoder(path.read_bytes())
    parts = [*"aZ.,'s)1 \n\x1c\x85\xa0\u0301éİΣ漢😀", "  ", "the", "</w>", "'re"]
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(20)]
        expected = [
            row[-1][:-1].tobytes()
            for row in tokenize_and_chunk(path, enumerate(texts), 4096)
        ]
        assert encoder.encode([text.encode() for text in texts]) == expected


def test_lower_bound_never_exceeds_optimum_and_is_usually_tight():
    rng, tight_count = random.Random(3), 0
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = sorted(
            (rng.randint(1, capacity) for _ in range(rng.randint(1, 8))), reverse=True
        )
        bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
        optimum = optimal_bin_count(lengths, capacity)
        assert bound <= optimum <= best_fit(lengths, capacity)[0].max() + 1
        tight_count += bound == optimum
    assert tight_count > 390


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.bincount([34] * 10, minlength=101)) == 5


def test_best_fit_selects_fullest_bin_with_enough_space():
    bins, offsets = best_fit([7, 4, 4, 2], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 4, 8])


def test_repacking_reduces_sequence_count_regardless_of_input_partitioning(
    spark, as_if_large
):
    rng = random.Random(4)
    chunks_df = make_chunks_df(spark, [rng.randint(5, 70) for _ in range(1200)])
    baseline_df = pack_chunks(chunks_df, 100, partition_size=100, exchanges=0)
    repacked_df = pack_chunks(chunks_df, 100, partition_size=100)
    stats = compute_packing_stats(repacked_df, 100)
    assert stats.sequences == validate_and_count_sequences(repacked_df, 100)
    assert (
        stats.lower_bound
        <= stats.sequences
        < validate_and_count_sequences(baseline_df, 100)
    )
    assert sorted_rows(repacked_df, "doc_id", "length", "rank") == sorted_rows(
        chunks_df.drop("piece", "gap")
    )
    assert sorted_rows(pack_chunks(chunks_df.repartition(5), 100, 100)) == sorted_rows(
        repacked_df
    )


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert compute_packing_stats(
        pack_chunks(make_chunks_df(spark, []), 10), 10
    ) == PackingStats(0, 0)
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_chunks(make_chunks_df(spark, [11]), 10)
