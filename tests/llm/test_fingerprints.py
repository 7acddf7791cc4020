"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import sorted_rows
from weftmart.llm.fingerprints import (
    Fingerprinter,
    add_fingerprints,
    as_hex,
    probe_order,
)
from weftmart.llm.hashing import shingle_set


def estimates(spark, fingerprinter, num_shingles, shift):
    """Estimate similarity for text pairs with ``num_shingles`` each, sharing all but ``shift``."""
    texts = (random_text(n, num_shingles + 4 + shift).split() for n in range(300))
    pairs = [
        (" ".join(words[: num_shingles + 4]), " ".join(words[shift:]))
        for words in texts
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    df = df.select(
        fingerprinter.of("one").alias("a"), fingerprinter.of("other").alias("b")
    )
    return np.array(sorted_rows(df.select(fingerprinter.likeness("a", "b"))))


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=512, bits=1)]
)
@pytest.mark.parametrize(("shingles", "shift"), [(3, 1), (40, 20), (900, 100)])
def test_fingerprints_approximate_jaccard_similarity(
    spark, fingerprinter, shingles, shift
):
    similarities = estimates(spark, fingerprinter, shingles, shift)
    assert similarities.mean() == pytest.approx(
        (shingles - shift) / (shingles + shift), abs=0.012
    )
    assert similarities.std() < 0.06


def test_similarity_is_low_for_unrelated_short_texts_and_one_for_identical_texts(spark):
    unrelated = estimates(spark, Fingerprinter(), 1, 5)
    assert unrelated.min() == 0 and unrelated.max() < 0.08
    assert (estimates(spark, Fingerprinter(), 10, 0) == 1).all()


def test_densification_uses_first_non_empty_bin_in_probe_order():
    hashes = shingle_set(random_text(1, 30).encode())
    min_by_bin = {}
    for value in sorted(hashes.tolist(), reverse=True):
        min_by_bin[value * 64 >> 64] = value
    probes = probe_order(64).argsort(axis=0).T.tolist()
    assert [order[0] for order in probes] == list(range(64))
    expected = [
        next(min_by_bin[i] for i in order if i in min_by_bin) for order in probes
    ]
    assert Fingerprinter(bins=64).bin_values(hashes).tolist() == expected


def test_handles_edge_cases(spark):
    result = add_fingerprints(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "hex", as_hex("fingerprint")
    )
    rows = sorted_rows(result, "text", "hex")
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert all(
        (digits == "0" * 256) == (not (text or "").split()) for text, digits in rows
    )
    assert add_fingerprints(documents(spark, [])).count() == 0
