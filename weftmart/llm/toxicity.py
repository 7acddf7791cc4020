"""Toxicity scoring for documents, based on abusive clauses matched by a weighted grammar.

The grammar needs no labels. When labels are available, training learns insult stems missing from
its word lists, in any language, and a logistic regression from clause weights to a probability.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    length,
    when,
    xxhash64,
)

from weftmart.llm.clause_grammar import INSULT_WEIGHT, clause_weights, count_words
from weftmart.llm.frames import expand_struct, stored_steps
from weftmart.llm.hashing import shingle_set
from weftmart.llm.lexicon import symbol_reader, extract_words
from weftmart.llm.workers import map_texts, resident
from weftmart.sources.scratch import materialize

THRESHOLD = 0.5
EXAMPLES_PER_CLASS = 4000
CANDIDATE_STEMS = 2000

_STEM_LENGTHS = range(3, 10)

# A document matches a stem if the stem is a proper prefix of at least one in this many words.
_MAX_WORDS_PER_OCCURRENCE = 400

# Minimum log-likelihood gain to select a stem. The threshold rises with the candidate count.
_MIN_GAIN = 4.0

# The toxic fraction of a stem's matching examples must exceed this. A stem whose examples are
# already covered by other stems adds little recall, so it is allowed fewer false positives.
_MIN_PRECISION = 0.5
_MIN_COOCCURRING_PRECISION = 0.9

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Additional ``insult_stems`` and the logistic ``coefficients`` for ``_build_features``."""

    insult_stems: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-4.0, 5.0, 1.0, -0.5)

    def judge(self, text: Column | str) -> Column:
        """Score a text as a struct of ``score``, ``n_clauses``, clause ``weight`` and ``n_words``."""
        schema = "score double, n_clauses bigint, weight double, n_words bigint"
        return map_texts(text, self._judge, schema)

    def _judge(self, texts: list[bytes]) -> Iterator[tuple]:
        symbols = list(map(resident(symbol_reader, self.insult_stems), texts))
        clauses = list(map(clause_weights, symbols))
        word_counts = list(map(count_words, symbols))
        weights = list(map(math.fsum, clauses))
        scores = _sigmoid(
            (_build_features(weights, word_counts) * self.coefficients).sum(axis=1)
        )
        return zip(
            scores.tolist(), map(len, clauses), weights, word_counts, strict=True
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the fields of ``ToxicityModel.judge`` as columns; ``score`` ranges from 0 to 1.

    Scores depend only on each row's full text, so ids may be null or duplicated. All texts with no
    abusive clause, including null and empty ones, get the same low score. Existing columns with the
    same names are overwritten. Empty input gives empty output, and no shuffle is needed.
    """
    return expand_struct(docs, model.judge("text"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.judge("text")["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    candidate_stems: int = CANDIDATE_STEMS,
) -> ToxicityModel:
    """Fit a model on ``labels``, which map each ``doc_id`` to a ``toxic`` label of 0 or 1.

    Up to ``examples_per_class`` documents per class are sampled by hash, and stems are selected
    from the ``candidate_stems`` most discriminative. Null labels and ids are ignored, and
    conflicting labels resolve to 1. Returns the default model if either class has no examples.
    """
    with stored_steps(docs.sparkSession):
        valid_labels = materialize(
            labels.select("doc_id", col("toxic").cast("int"))
            .filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
        if len(class_sizes) < 2:
            return ToxicityModel()
        examples = materialize(_sample_examples(docs, valid_labels, examples_per_class))
        stems = _learn_stems(examples, candidate_stems)
        scored = score_toxicity(examples, ToxicityModel(stems)).select(
            "toxic", "weight", "n_words"
        )
        targets, weights, word_counts = (
            column.to_numpy() for column in scored.toArrow().columns
        )
    # Reweight the sample to match the class distribution of the full label set.
    sample_weights = (
        np.array([class_sizes[0], class_sizes[1]]) / np.bincount(targets)
    )[targets]
    coefficients = _fit_logistic_regression(
        _build_features(weights, word_counts),
        targets,
        sample_weights / sample_weights.mean(),
    )
    return ToxicityModel(stems, coefficients)


def _sample_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample each class, dropping most near-duplicates so their rare words don't look predictive."""
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    min_shingle = map_texts(
        "text",
        lambda texts: (shingle_set(text)[:1].tobytes() for text in texts),
        "binary",
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .select("toxic", "text", min_shingle.alias("example"))
        .groupBy("toxic", xxhash64("example").alias("example"))
        .agg(F.min("text").alias("text"))
    )


def _learn_stems(examples: DataFrame, candidate_stems: int) -> tuple[str, ...]:
    """Learn stems that separate the grammar's false negatives from the clean examples."""
    is_clean_or_missed = (col("toxic") == 0) | (col("weight") < INSULT_WEIGHT)
    stems = map_texts(
        "text", lambda texts: map(_extract_frequent_stems, texts), "array<string>"
    )
    # Scoring and stemming in one stage would start two long-lived Python workers per task.
    training_examples = materialize(score_toxicity(examples).filter(is_clean_or_missed))
    stemmed = materialize(
        training_examples.select("toxic", "example", stems.alias("stems"))
    )
    class_sizes = Counter(dict(stemmed.groupBy("toxic").count().collect()))
    toxic_margin = F.size("toxic") - col("clean")
    candidates = (
        stemmed.select("toxic", "example", explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(
            collect_list(when(col("toxic") == 1, col("example"))).alias("toxic"),
            count_if(col("toxic") == 0).alias("clean"),
        )
        .filter(toxic_margin > 1)
        .orderBy(toxic_margin.desc(), length("stem").desc(), "stem")
        .take(candidate_stems)
    )
    return _select_stems(candidates, class_sizes[1] / class_sizes.total())


def _select_stems(candidates: list[Row], base_rate: float) -> tuple[str, ...]:
    """Run set cover on the toxic examples repeatedly, skipping stems that overlap selected ones.

    Insults tend to co-occur, so a single pass would miss those that never appear alone.
    """
    min_gain = max(_MIN_GAIN, 2 * math.log1p(len(candidates)) - _MIN_GAIN)
    selected, min_precision = [], _MIN_PRECISION
    while cover := _greedy_set_cover(candidates, base_rate, min_gain, min_precision):
        selected += cover
        candidates = [
            row
            for row in candidates
            if not any(_is_either_prefix(row.stem, x) for x in cover)
        ]
        min_precision = _MIN_COOCCURRING_PRECISION
    return tuple(sorted(selected))


def _greedy_set_cover(
    candidates: list[Row], base_rate: float, min_gain: float, min_precision: float
) -> list[str]:
    """Repeatedly select the best stem for the uncovered examples until none reaches ``min_gain``."""
    uncovered = {row.stem: set(row.toxic) for row in candidates}
    clean_counts = {row.stem: row.clean for row in candidates}

    def compute_gain(stem: str) -> float:
        hits = len(uncovered[stem])
        precision = hits / (hits + clean_counts[stem] + 1)
        return (
            hits * math.log(precision / base_rate) if precision > min_precision else 0.0
        )

    selected = []
    while (
        uncovered and compute_gain(best := max(uncovered, key=compute_gain)) >= min_gain
    ):
        selected.append(best)
        covered = uncovered.pop(best)
        for remaining in uncovered.values():
            remaining -= covered
    return selected


def _is_either_prefix(stem: str, other: str) -> bool:
    return stem.startswith(other) or other.startswith(stem)


def _extract_frequent_stems(text: bytes) -> list[str]:
    words = extract_words(text)
    counts = Counter(
        word[:size] for size in _STEM_LENGTHS for word in words if len(word) > size
    )
    return [
        stem
        for stem, count in counts.items()
        if count * _MAX_WORDS_PER_OCCURRENCE >= len(words)
    ]


def _build_features(
    weights: list | np.ndarray, word_counts: list | np.ndarray
) -> np.ndarray:
    """Build the features: intercept, log clause weight, abuse indicator, indicator * log length."""
    abusive = np.minimum(weights, 1.0)
    columns = (
        np.ones(len(abusive)),
        np.log1p(weights),
        abusive,
        abusive * np.log1p(word_counts),
    )
    return np.column_stack(columns)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple:
    """Fit coefficients by damped Newton steps, with weak L2 regularization towards the defaults."""
    prior = np.array(ToxicityModel().coefficients)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (scores - targets))
        hessian = (features.T * (sample_weights * scores * (1 - scores))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)),
            gradient + _PRIOR_STRENGTH * (coefficients - prior),
        )
        coefficients -= step / max(1.0, np.abs(features @ step).max() / 2)
    return tuple(coefficients.round(6).tolist())
