"""Test exact deduplication and its Bloom filter."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, documents, run_reference_sql, write_corpus
from tests.support import assert_same_result, get_final_plan, sorted_rows
from weftmart.llm import bloom
from weftmart.llm.exact_dedup import drop_exact_duplicates
from weftmart.llm.queries import exact_copies


def test_matches_reference_sql(spark, medium_data):
    assert_same_result(
        exact_copies(spark, medium_data), run_reference_sql("exact_copies", medium_data)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, tmp_path, rows):
    data_dir = write_corpus(tmp_path, rows)
    assert_same_result(
        exact_copies(spark, data_dir), run_reference_sql("exact_copies", data_dir)
    )


def test_handles_hot_key_with_folded_bloom_filter(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", 64)
    data_dir = write_corpus(
        tmp_path, [(n, str(n % 5000) if n % 3 else "hot") for n in range(9000)]
    )
    assert_same_result(
        exact_copies(spark, data_dir), run_reference_sql("exact_copies", data_dir)
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(0, 101_000, 1, 5).select(
        (col("id") % 100_000).cast("string").alias("key")
    )
    candidates_df = bloom.flag_possible_duplicates(df, "key", "suspect").filter(
        "suspect"
    )
    keys = [int(key) for (key,) in sorted_rows(candidates_df, "key")]
    assert sum(key < 1000 for key in keys) == 2000 and len(keys) < 2100
    assert "hashpartitioning" not in get_final_plan(candidates_df)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (-7, 2, 3, 5, 9, 10, 2**63 - 1, None)
    ]
