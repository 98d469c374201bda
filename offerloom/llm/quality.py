"""Classify document quality with a support vector machine over naive Bayes-weighted n-grams (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams" (2012), and the solver follows Hsieh
et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008). The model is trained on a
bounded sample and applied to every document in one pass, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from offerloom.llm.arrays import distinct, fit_logistic, mix64, sigmoid
from offerloom.llm.examples import collect_labelled_sample, with_scores
from offerloom.llm.words import (
    WORD_BYTE_CLASSES,
    WORD_AND_PUNCT_BYTE_CLASSES,
    Words,
    chunk_texts,
)

FEATURE_BITS = 21
SHAPE_GRAM = 4
CALIBRATION_FOLDS = 3
DEFAULT_THRESHOLD = 0.3
# Added to each feature vector's squared L2 norm so that a single word cannot dominate a very short text's score.
LENGTH_PADDING = 100.0

# Character class of a token's first or last byte: punctuation (0), digit (1), uppercase (2) or other letter (3).
_BYTE_SHAPES = np.array(
    [
        WORD_BYTE_CLASSES[byte]
        and (1 if bytes([byte]).isdigit() else 2 if bytes([byte]).isupper() else 3)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights indexed by hashed n-gram. The weights and bias give the log-odds of good quality."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        text_indices, features = extract_ngram_features(texts)
        ratios = self.ratios[features]
        norms = np.sqrt(
            np.bincount(text_indices, ratios**2, len(texts)) + LENGTH_PADDING
        )
        return sigmoid(
            np.bincount(text_indices, ratios * self.weights[features], len(texts))
            / norms
            + self.bias
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_class: int = 3_000,
    bytes_per_class: int = 12 * 2**20,
    cost: float = 10.0,
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id`` and a ``label`` column, 1 for good).

    Collects at most ``rows_per_class`` texts and ``bytes_per_class`` bytes per class.
    ``cost`` is the penalty on margin violations. Margins are calibrated to probabilities by Platt
    scaling on out-of-fold predictions. With no negative examples, including empty input,
    every text scores 1; with only negative examples, every text scores 0.
    """
    return fit_classifier(
        *collect_labelled_sample(docs, labels, label, rows_per_class, bytes_per_class),
        cost,
    )


def fit_classifier(texts: list[bytes], labels: np.ndarray, cost: float) -> QualityModel:
    """Train on texts labelled 1 for good and 0 for bad. Training is deterministic."""
    if labels.all() or not labels.any():
        zeros = np.zeros(2**FEATURE_BITS, np.float32)
        return QualityModel(zeros, zeros, np.inf if labels.all() else -np.inf)

    rows = []
    for chunk in chunk_texts(texts):
        text_indices, features = extract_ngram_features(chunk)
        rows += np.split(
            features.astype(np.int32),
            np.searchsorted(text_indices, np.arange(1, len(chunk))),
        )

    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(CALIBRATION_FOLDS):
        train_indices, holdout_indices = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        ratios, weights, bias = _fit_nbsvm(
            [rows[i] for i in train_indices], labels[train_indices], cost
        )
        margins[holdout_indices] = [
            weights[rows[i]] @ _scale_features(rows[i], ratios) + bias
            for i in holdout_indices
        ]
    slope, intercept = fit_logistic(
        np.column_stack([margins, np.ones(len(rows))]),
        labels,
        np.array([4.0, 0.0]),
        pull=0.1,
    )

    ratios, weights, bias = _fit_nbsvm(rows, labels, cost)
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted``, which is 1 (good) when the score is at least ``threshold``.

    The score depends only on the full ``text``. Null and empty texts are scored by the bias alone.
    """
    return with_scores(docs, model.score, threshold)


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts to be good, preserving the input columns."""
    scored = score_quality(
        docs.select(struct("*").alias("doc"), "text"), model, threshold
    )
    return scored.where(col("predicted") == 1).select("doc.*")


def extract_ngram_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, hashed n-gram) pairs as parallel arrays, sorted by text index.

    Tokens are words and runs of punctuation. Features are token unigrams and bigrams plus word-shape
    n-grams, which capture all-caps text, symbol noise and repetition even in out-of-vocabulary words.
    """
    words = Words(texts, WORD_AND_PUNCT_BYTE_CLASSES)
    shapes = (
        1
        + 4 * _BYTE_SHAPES[words.data[words.starts]]
        + _BYTE_SHAPES[words.data[words.ends - 1]]
    )
    for lag in (1, 2):
        shapes[lag:] += 16 * lag * (words.hashes[lag:] == words.hashes[:-lag])

    keys, text_keys = [], words.owners << FEATURE_BITS
    for length, hashes in (
        *words.gram_hashes(2),
        *words.gram_hashes(SHAPE_GRAM, mix64(shapes.astype(np.uint64))),
    ):
        start_keys = text_keys[: len(hashes)]
        keys.append(
            (start_keys | (hashes >> 64 - FEATURE_BITS).view(np.int64))[
                start_keys == text_keys[length - 1 :]
            ]
        )
    keys = distinct(np.concatenate(keys))
    return keys >> FEATURE_BITS, keys & 2**FEATURE_BITS - 1


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio between good and bad texts. Unseen n-grams get 0."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.float32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True).clip(1)
    counts /= totals
    counts += 2 / totals.sum()
    log_negative, log_positive = np.log(counts, out=counts)
    return log_positive - log_negative


def fit_hinge(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise regularised hinge loss on sparse rows, using dual coordinate descent."""
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    bias = 0.0
    duals, signs = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    for _ in range(200):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (float(weights.take(rows[i]) @ values[i]) + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
        if max_violation < tolerance:
            break
    return weights, bias


def _fit_nbsvm(
    rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ratios = log_count_ratios(rows, labels)
    return ratios, *fit_hinge(
        rows,
        [_scale_features(features, ratios) for features in rows],
        2 * labels - 1,
        cost,
    )


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weight binary features by their ratios and roughly L2-normalise them to offset differences in text length."""
    values = ratios[features]
    return values / np.sqrt(values @ values + LENGTH_PADDING)
