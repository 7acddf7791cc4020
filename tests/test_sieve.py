"""Test that the Bloom filter keeps every row a join would match and rejects most others."""

import pytest

from tests.support import sorted_rows
from weftmart.operators import sieve
from weftmart.operators.sieve import BloomFilter


@pytest.mark.parametrize(("words", "most_passing"), [(1000, 400), (1, 3000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(3000).selectExpr("int(nullif(id, 0)) AS key", "id")
    keys_df = spark.range(0, 3000, 10).selectExpr("nullif(id, 0) AS key")

    candidates, rejected = (
        sorted_rows(split_df, "id") for split_df in BloomFilter(keys_df).split(df)
    )

    assert sorted(candidates + rejected) == list(zip(range(3000)))
    assert (
        set(zip(range(0, 3000, 10))) <= set(candidates)
        and len(candidates) <= most_passing
    )
