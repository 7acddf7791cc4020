"""Test near-duplicate clustering against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_result, sorted_rows
from weftmart.llm import near_dedup, tiles
from weftmart.llm.minmax import MinMaxBands
from weftmart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from weftmart.llm.queries import near_copies


def brute_force_duplicate_groups(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


def test_matches_reference_sql(spark, medium_data):
    assert_same_result(
        near_copies(spark, medium_data), run_reference_sql("near_copies", medium_data)
    )


def test_handles_threshold_boundary_transitive_matches_case_and_short_texts(spark):
    words = random_text(1, 104).split()
    chain = random_text(2, 300).split()
    texts = [
        *(" ".join(part) for part in (words, words[:89], words[16:])),
        *(" ".join(chain[start : start + 150]) for start in range(140, -1, -10)),
        *("A b\tC", "a  B\nc ", "a b", "É", "é", "a\u00a0b"),
    ]
    rows = list(enumerate(texts))
    result = sorted_rows(near_duplicate_groups(documents(spark, rows), 85))
    assert result == brute_force_duplicate_groups(rows, 85)
    assert [row[2] for row in result] == [0, 0, 2, *[3] * 15, 18, 18, 20, 21, 22, 23]


def test_large_borderline_groups_and_templates_match_brute_force_with_small_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 12)
    base = random_text(3, 150)
    template = random_text(4, 80)
    texts = [
        *(replace_random_words(base, n, 1 + n % 4) for n in range(240)),
        *(f"{template} {random_text(1000 + n, 5 + n % 30)}" for n in range(120)),
        *[random_text(5, 30)] * 200,
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert sorted_rows(groups_df) == brute_force_duplicate_groups(rows, 80)


def test_handles_edge_cases(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, replace_random_words(random_text(3, 40_000), 1, 50)),
            (21, random_text(2, 40)),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [n for (n,) in sorted_rows(deduped_df, "doc_id")] == [
        -7,
        1,
        2,
        3,
        4,
        4,
        9,
        10,
        20,
        21,
        None,
        None,
    ]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    set_counts = []
    original_connect = near_dedup._connect

    def connect_spy(assignments_df, shingles_df, threshold_pct):
        set_counts.append(shingles_df.count())
        return original_connect(assignments_df, shingles_df, threshold_pct)

    monkeypatch.setattr(near_dedup, "_connect", connect_spy)
    rows = [
        (1, random_text(6, 200)),
        (2, replace_random_words(random_text(6, 200), 1, 1)),
    ] * 1000
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert (
        sorted_rows(groups_df, "doc_id", "component_id")
        == [(1, 1)] * 1000 + [(2, 1)] * 1000
    )
    assert set_counts == [2]


def test_minmax_signatures_are_unbiased_with_lower_variance_than_minhash():
    bands = MinMaxBands(80)
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(2000):
        shingles = rng.integers(2**64, size=4, dtype=np.uint64)
        estimates.append(
            np.mean(bands.signature(shingles[:3]) == bands.signature(shingles[1:]))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.25 / (2 * bands.permutations)
