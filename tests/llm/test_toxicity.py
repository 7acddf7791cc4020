"""Tests for the clause grammar and toxicity model training. All abusive sentences are synthetic."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, write_corpus
from tests.support import sorted_rows
from weftmart.llm.clause_grammar import CASCADE, Symbol, clause_weights
from weftmart.llm.lexicon import symbol_reader
from weftmart.llm.queries import toxicity_scores
from weftmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

SENTENCES = {
    "What a clown": [1],
    "You are a total idiot!": [3.5],
    "You are not an idiot.": [0.02],
    "You aren’t stupid": [0.02],
    "Nobody is not stupid": [1],
    "She said he is an idiot": [0.1],
    'The word "moron" is rude': [0.1],
    '"Fine" you moron': [3],
    "I will kill you": [5],
    "I will never hurt you": [0.02],
    "He wrote I will hurt you": [0.1],
    "This will kill the process": [],
    "Deadlines kill you": [],
    "It is not late. You loser": [3],
    "Not\nyou loser": [3],
    "Not one two three four idiot": [1],
    "Thank you. The trash goes out; idiot": [1, 1],
}


@pytest.mark.parametrize(("sentence", "weights"), SENTENCES.items())
def test_clause_weights_depend_on_context(sentence, weights):
    assert clause_weights(symbol_reader(())(sentence.encode())) == pytest.approx(
        weights
    )


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(1)
    alphabet = [
        symbol for symbol in Symbol if symbol not in (Symbol.END, Symbol.THREAT)
    ]
    for _ in range(3000):
        clause = input_tape = rng.choices(alphabet[1:], k=4) + rng.choices(
            alphabet, k=3
        )
        total_weight = 0
        for transducer in CASCADE:
            state, output_tape = transducer.start, []
            for symbol in input_tape:
                state, output, weight = transducer.arc(state, symbol)
                output_tape.append(output)
                total_weight += weight
            input_tape = output_tape
        assert sum(clause_weights(bytes(clause))) == pytest.approx(total_weight)


def test_default_model_drops_only_direct_abuse(spark):
    rows = list(
        enumerate(
            ["You idiot", "I will kill you", "You are no idiot", "She said idiot"]
        )
    )
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted_rows(
        filtered_df, "doc_id"
    ) == [(2,), (3,)]


def test_edge_case_rows_get_same_low_score(spark):
    scores = sorted_rows(score_toxicity(documents(spark, EDGE_CASE_ROWS)), "score")
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == 1
        and 0 < scores[0][0] < 0.1
    )
    assert score_toxicity(documents(spark, [])).count() == 0


def test_fit_returns_default_model_for_single_class_labels(spark):
    label_rows = [(4, 0), (5, None), (None, 1), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert fit_toxicity(documents(spark, EDGE_CASE_ROWS), labels_df) == ToxicityModel()


def test_learns_out_of_vocabulary_insults_without_label_leakage(spark, tmp_path):
    rows = [
        (
            n,
            random_text(n, 60)
            + (
                f" zqorv{random_text(n, 1)}, zqorv{random_text(-n, 1)}x"
                if n % 6 == 0
                else ""
            ),
        )
        for n in range(180)
    ]
    held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 5 == 0}
    results = []
    for flipped_ids in (set(), held_out_ids):
        (corpus_dir := tmp_path / str(len(flipped_ids))).mkdir()
        labels = [(n, int((n % 6 == 0) != (n in flipped_ids))) for n, _ in rows]
        scores_df = toxicity_scores(spark, write_corpus(corpus_dir, rows, labels))
        results.append(
            sorted_rows(scores_df, "doc_id", "held_out", "predicted", "score")
        )
    assert results[0] == results[1]
    assert [row[:3] for row in results[0]] == [
        (n, n in held_out_ids, n % 6 == 0) for n, _ in rows
    ]


def test_learns_co_occurring_insult_and_ignores_bare_stem(spark):
    def make_text(n):
        insults = [f"zqorv{random_text(n, 1)}", f"wyx{random_text(-n, 1)}"][
            : (n % 4 == 0) + (n % 8 == 0)
        ]
        return " ".join([random_text(n, 40), *(insults or ["zqorv"])])

    labels_df = spark.range(240).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = fit_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(240)]), labels_df
    )
    assert model.insult_stems == ("wyx", "zqorv")
    unseen_df = documents(spark, list(enumerate(["You wyxling", "You zqorv"])))
    assert sorted_rows(drop_toxic(unseen_df, model), "doc_id") == [(1,)]


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_data):
    labels = dict(
        sorted_rows(pq.read_table(f"{large_data}/labels.parquet"), "doc_id", "toxic")
    )
    scores_df = toxicity_scores(spark, large_data).filter("held_out")
    pairs = [
        (labels[n], predicted)
        for n, predicted in sorted_rows(scores_df, "doc_id", "predicted")
        if n in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
