"""Rank documents by quality with a Bradley-Terry model and reject those below a quantile.

The probability that one document is preferred to another is modelled as the logistic function of
their score difference, where scores are linear in features of the text alone. Fitting the weights
is therefore logistic regression, with no intercept, on the feature differences of preference pairs.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from jobtally.errors import UsageError
from jobtally.llm.batches import (
    lengths_to_offsets,
    values_of,
    with_batch_udf,
    with_scalar_udf,
)
from jobtally.llm.corpus import sample_distinct_rows, packed, unpack_row, sanitize_text
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.sources.scratch import staging_folder

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|\t",
    b"#$%&*+/<=>@[\\]^_`{}~",
)
_IN_CLASS = np.array(
    [[code in members for members in _BYTE_CLASSES] for code in range(256)], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 6

_KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
_RIDGE_PENALTY = 1.0
_MAX_NEWTON_STEPS = 50
_REFITS = 2
_HARD_EXAMPLES = 32

# Rounding to this step bounds the number of distinct scores, so their quantiles can be exact.
_SCORE_STEP = 1 / 256
_SCORE_LIMIT = 128


class Ranker(NamedTuple):
    """A scoring model, piecewise linear in each text feature, with breakpoints at ``knots``."""

    knots: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each row of ``features``; higher is better."""
        unrounded = np.clip(
            _compute_ramp_features(features, self.knots) @ self.weights,
            -_SCORE_LIMIT,
            _SCORE_LIMIT,
        )
        return np.round(unrounded / _SCORE_STEP) * _SCORE_STEP


class QualityModel(NamedTuple):
    """A ranker and a minimum score that rejects ``reject_share`` of the training corpus."""

    ranker: Ranker
    threshold: float
    reject_share: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a model to rank documents with ``quality`` 1 in ``labels`` above those with 0.

    The ranker is fitted on pairs from at most ``max_examples`` documents per class, sampled by
    hash. The threshold is the ``reject_share`` quantile of the scores of all ``docs``; documents
    tied at that quantile are kept. By default, the quantile that misclassifies the fewest labelled
    documents is used, with ties broken by the widest gap between scores.

    Null labels, labels without an id and ids with conflicting labels are ignored. If either class
    is empty, there are no preference pairs and nothing is rejected.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise UsageError("reject_share must be from 0 to 1")
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
    )
    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    features = with_scalar_udf(
        texts, "measures", "array<double>", text_measures, "text"
    )
    with staging_folder(docs.sparkSession) as folder:
        features = store(features.drop("text"), folder)
        counts = count_by_key(features, "doc_id")
        examples = store(
            salted_join(features, doc_labels, "doc_id", "left", counts=counts), folder
        )
        ranker = fit_ranker_from_labels(
            *[_sample_examples(examples, label, max_examples) for label in (1, 0)]
        )
        scores, reject_shares, errors = _compute_candidate_thresholds(examples, ranker)
    if reject_share is None:
        best_index = np.lexsort((-np.diff(scores), errors))[0]
        reject_share = reject_shares[best_index] if ranker.weights.any() else 0.0
    index = np.searchsorted(reject_shares, reject_share, "right") - 1
    return QualityModel(
        ranker, float(scores[index : index + 2].mean()), float(reject_shares[index])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_margin`` (score minus threshold) and an ``accepted`` flag to ``docs``.

    The margin is the log-odds of being preferred to a document at the threshold. Each row is scored
    independently on its full text, without a shuffle. Null text is treated as empty.
    """

    def compute_margins(texts: pa.Array) -> pa.Array:
        features = np.reshape(
            list(map(text_measures, values_of(texts))), (-1, _NUM_FEATURES)
        )
        return pa.array(model.ranker.scores(features) - model.threshold)

    packed_docs = packed(docs, sanitize_text().cast("binary").alias("text"))
    scored = with_batch_udf(packed_docs, "margin", "double", compute_margins, "text")
    return unpack_row(scored, quality_margin=col("margin"), accepted=col("margin") >= 0)


def text_measures(text: bytes) -> list[float]:
    """Extract language-agnostic features: byte class ratios, length and repetition statistics."""
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    n_words = max(1, len(words))
    return [
        *(histogram @ _IN_CLASS / max(1, len(text))).tolist(),
        math.log(n_words),
        math.log1p(len(text) / n_words),
        math.log1p(len(word_counts)) / math.log1p(n_words),
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
    ]


def fit_ranker(preferred: np.ndarray, rejected: np.ndarray) -> Ranker:
    """Fit ridge logistic regression on pairs of :func:`text_measures` using Newton's method."""
    features = (
        np.vstack([preferred, rejected])
        if len(preferred)
        else np.zeros((1, _NUM_FEATURES))
    )
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    differences = _compute_ramp_features(preferred, knots) - _compute_ramp_features(
        rejected, knots
    )
    weights = np.zeros(differences.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = differences.T @ error_prob - _RIDGE_PENALTY * weights
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Ranker(knots, weights)


def fit_ranker_from_labels(positives: np.ndarray, negatives: np.ndarray) -> Ranker:
    """Fit a ranker on positive-negative pairs, then refine it with hard example mining.

    Random pairs are mostly easy and say little about the decision boundary. Hard pairs can mislead
    when labels are noisy, so a refit that increases the number of inversions is discarded.
    """

    def count_inversions(ranker: Ranker) -> int:
        return np.searchsorted(
            np.sort(ranker.scores(positives)), ranker.scores(negatives), "right"
        ).sum()

    n_pairs = (
        max(len(positives), len(negatives)) if len(positives) and len(negatives) else 0
    )
    preferred, rejected = (
        np.resize(examples, (n_pairs, _NUM_FEATURES))
        for examples in (positives, negatives)
    )
    best = fit_ranker(preferred, rejected)
    for _ in range(_REFITS):
        hard_positives = positives[np.argsort(best.scores(positives))[:_HARD_EXAMPLES]]
        hard_negatives = negatives[np.argsort(-best.scores(negatives))[:_HARD_EXAMPLES]]
        preferred = np.vstack(
            [preferred, np.repeat(hard_positives, len(hard_negatives), axis=0)]
        )
        rejected = np.vstack(
            [rejected, np.tile(hard_negatives, (len(hard_positives), 1))]
        )
        refitted = fit_ranker(preferred, rejected)
        if count_inversions(refitted) > count_inversions(best):
            break
        best = refitted
    return best


def _compute_ramp_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
    scaled = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-2
    )
    return np.clip(scaled, 0, 1).reshape(len(features), knots[1:].size)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return values_of(features.flatten()).reshape(-1, _NUM_FEATURES)


def _sample_examples(examples: DataFrame, label: int, max_examples: int) -> np.ndarray:
    labelled = examples.filter(col("quality") == label).select("measures")
    return _to_feature_matrix(
        sample_distinct_rows(labelled, max_examples)["measures"].combine_chunks()
    )


def _compute_candidate_thresholds(
    examples: DataFrame, ranker: Ranker
) -> tuple[np.ndarray, ...]:
    """Evaluate a candidate threshold between each pair of adjacent scores.

    Return the distinct scores, padded with a sentinel at each end, followed by the fraction of rows
    rejected and the number of labelled rows misclassified at each threshold.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(ranker.scores(_to_feature_matrix(features)))

    histogram = (
        with_batch_udf(examples, "score", "double", score_batch, "measures")
        .groupBy("score")
        .agg(count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0))
        .toArrow()
        .sort_by("score")
    )
    cum_rows, cum_pos, cum_neg = (
        lengths_to_offsets(column.to_numpy()) for column in histogram.columns[1:]
    )
    scores = histogram["score"].to_numpy()
    padded = np.r_[scores.min(initial=0) - 2, scores, scores.max(initial=0) + 2]
    return padded, cum_rows / max(1, cum_rows[-1]), cum_pos + cum_neg[-1] - cum_neg
