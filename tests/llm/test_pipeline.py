"""Test the corpus pipeline end to end. The insult and password are synthetic test data."""

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    write_corpus,
)
from tests.support import sorted_rows
from weftmart.sources.scratch import materialize

INJECTED_ROWS = [
    (20, f"{random_text(20, 30)}. You are a worthless idiot."),
    (21, random_text(21, 200)),
    (22, replace_random_words(random_text(21, 200), 1, 4)),
    (23, replace_random_words(random_text(21, 200), 2, 30)),
    (24, "é password=hunter2abc end"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = EDGE_CASE_ROWS + INJECTED_ROWS
    data_dir, docs = write_corpus(tmp_path, rows), documents(spark, rows)
    docs = docs.withColumn("n_chars", docs.doc_id)
    expected_dtypes = docs.dtypes
    expected_ids = sorted_rows(docs, "doc_id")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, ([20], [1, 4, 4, None], [22], []), strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        assert (
            docs.dtypes == expected_dtypes
            and sorted_rows(docs, "doc_id") == expected_ids
        )
    masked_rows = [
        row for row in sorted_rows(docs, "n_chars", "text") if row not in rows
    ]
    # The long run of "a" characters is masked because it matches as a single hex string.
    assert masked_rows == [(10, "[REDACTED]"), (25, "é password=[REDACTED] end")]
    assert (
        sorted_rows(pack(spark, docs, data_dir).filter("piece = 0"), "doc_id")
        == expected_ids
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
