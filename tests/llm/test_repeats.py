"""Test substring deduplication and the run-length index against brute-force search."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    read_texts_by_id,
)
from tests.support import sorted_rows
from weftmart.llm import repeats
from weftmart.llm.queries import repeated_passages
from weftmart.llm.repeats import remove_duplicate_substrings
from weftmart.llm.run_index import RunLengthIndex


def brute_force_repeats(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        deduped = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduped)
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window):
    result = remove_duplicate_substrings(documents(spark, rows), window).collect()
    actual = [
        (x.doc_id, x.n_bytes, list(map(tuple, x.removed)), x.kept) for x in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, window), key=repr
    )


def test_corpus_matches_brute_force(spark, medium_data):
    expected = brute_force_repeats(sorted(read_texts_by_id(medium_data).items()), 100)
    assert sorted_rows(repeated_passages(spark, medium_data)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in expected
    ]


def test_handles_edge_cases_and_window_size_boundary(spark):
    passage = random_text(7, 60).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{passage[:100]}>{passage[150:249]}>"),
        (21, f"[{passage[:100]}]{passage[150:249]}]"),
        (22, "é" + passage[::-1]),
        (23, "©" + passage[::-1]),
        (24, random_text(3, 40_000)[59_000:61_000]),
    ]
    assert_matches_brute_force(spark, rows, 100)
    assert_matches_brute_force(spark, [], 100)


def test_splitting_skewed_groups_preserves_all_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_GROUP_SEGMENTS", 5)
    monkeypatch.setattr(repeats, "STRETCH_WINDOWS", 150)
    boilerplate = random_text(1, 16)
    base = random_text(2, 120)
    rows = [
        (n, f"{random_text(100 + n, 25)} {boilerplate} {random_text(-n, 25)}")
        for n in range(3, 150)
    ]
    assert_matches_brute_force(
        spark,
        rows + [(200 + n, replace_random_words(base, n, n % 4)) for n in range(90)],
        100,
    )


def test_splitting_boilerplate_does_not_inflate_anchor_join(spark, monkeypatch):
    join_row_counts = []
    original_lookup = repeats.salted_lookup

    def lookup_spy(*args, how="left"):
        joined_df = original_lookup(*args, how=how)
        if how == "inner":
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(repeats, "salted_lookup", lookup_spy)
    rows = [
        (
            n,
            f"{random_text(1000 + n, 8)} {random_text(1, 30)} {random_text(2000 + n, 8)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 100)
    segment_rows = (
        documents(spark, rows)
        .select(repeats.anchor_segments("text", 100, 34))
        .collect()
    )
    assert len(join_row_counts) == 1 and join_row_counts[0] <= sum(
        len(segments.anchor) for (segments,) in segment_rows
    )


def test_boilerplate_boundaries_are_not_segmented_in_every_document(spark, monkeypatch):
    segment_counts = []
    original_all_segments = repeats._all_segments

    def all_segments_spy(*args):
        segments_df = original_all_segments(*args)
        segment_counts.append(segments_df.count())
        return segments_df

    monkeypatch.setattr(repeats, "_all_segments", all_segments_spy)
    rows = [
        (
            n,
            f"{random_text(1000 + n, 12)} {random_text(1, 30)} {random_text(3000 + n, 12)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows, 100)
    assert sum(segment_counts) < 2 * len(rows)


def test_anchors_skewed_on_both_sides_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_GROUP_SEGMENTS", 6)
    rng = random.Random(9)
    rows = [
        (n, "".join(rng.choices("aaé\0", k=rng.randint(0, 90)))) for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, 16)


@pytest.mark.parametrize("window", [1, 12])
def test_binary_alphabet_matches_brute_force(spark, window):
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 80)))) for n in range(40)]
    assert_matches_brute_force(spark, rows, window)


def test_matching_statistics_returns_longest_matches_per_collection():
    rng = random.Random(6)
    for alphabet in (b"ab", b"\x00\x01\xff", b"aaaaaaaaaaaab", b"abcdefgh"):
        texts = [bytes(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(30)]
        collection_ids = sorted(rng.choices([0, 3, 4, 90], k=30))
        query_alphabet = alphabet * 9 + b"z"
        patterns = [
            bytes(rng.choices(query_alphabet, k=rng.randint(0, 60))) for _ in range(40)
        ]
        query_collections = rng.choices(collection_ids, k=40)
        index = RunLengthIndex(pa.array(texts), np.array(collection_ids))
        actual = index.matching_statistics(
            pa.array(patterns), np.array(query_collections)
        )
        for pattern, collection, lengths in zip(
            patterns, query_collections, actual.tolist(), strict=True
        ):
            corpus = b"|".join(
                x for x, n in zip(texts, collection_ids, strict=True) if n == collection
            )
            assert lengths[: len(pattern)] == [
                max(
                    n
                    for n in range(len(pattern) - i + 1)
                    if pattern[i : i + n] in corpus
                )
                for i in range(len(pattern))
            ]


def test_duplicate_texts_add_few_index_runs():
    text = random_text(8, 100).encode()
    baseline_runs, duplicated_runs = (
        RunLengthIndex(pa.array([text] * n), np.zeros(n, int)).runs for n in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 3
