"""A toxicity classifier: a recurrent network scores overlapping windows of a text, and the scores are max-pooled.

Each word is represented by its word embedding and the mean embedding of its character 4-grams and stems,
so the model generalises to unseen inflections and spellings. Labels are per document while abuse is local,
so training backpropagates only through the highest-scoring window of each document. The model is
fitted on a bounded sample and applied to every document in one pass, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from offerloom.llm import recurrent
from offerloom.llm.arrays import (
    expand_group_indices,
    find_sorted_indices,
    mix64,
    sigmoid,
)
from offerloom.llm.examples import collect_labelled_sample, with_scores
from offerloom.llm.words import Words

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
GRAM_BITS = 18
SHORTEST_STEM, LONGEST_STEM = 4, 8  # in bytes
EMBEDDING_SIZE = 7
STATE_SIZE = 12

BATCH_SIZE = 12  # per class
NETWORK_RATE, EMBEDDING_RATE = 0.01, 0.1
# Regularisation (input noise, weight decay, label smoothing) to avoid overfitting a small sample with noisy labels.
INPUT_NOISE = 0.1
WEIGHT_DECAY = 0.005
LABEL_DOUBT = 0.02

_SMOOTHING = 10
_UNLABELLED = 2


@dataclass(frozen=True)
class Embedding:
    """Learned vectors for words or character n-grams, plus a count-based toxicity log-ratio for each.

    ``leanings`` holds the log-ratios, with one row each for clean training texts, toxic training texts and
    unlabelled texts. The training rows use leave-one-out counts to prevent target leakage.
    """

    vectors: np.ndarray
    leanings: np.ndarray

    @classmethod
    def counted(cls, doc_freqs: np.ndarray, toxic_prior: float) -> Embedding:
        """Initialise an embedding from each entry's document frequency in clean and toxic texts."""
        pseudocounts = _SMOOTHING * np.array([[1 - toxic_prior], [toxic_prior]])
        lifts = [
            (doc_freqs - held_out).clip(0) / pseudocounts + 1
            for held_out in ([[1], [0]], [[0], [1]], 0)
        ]
        log_ratios = np.array(
            [np.log(toxic / clean).clip(0) for clean, toxic in lifts], np.float32
        )
        return cls(
            np.zeros((doc_freqs.shape[1], EMBEDDING_SIZE), np.float32), log_ratios
        )

    def look_up(self, indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return one row per index: the embedding vector followed by its toxicity log-ratio."""
        return np.column_stack(
            [self.vectors.take(indices, axis=0), self.leanings[labels, indices]]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary hashes, word and n-gram embeddings, and network weights. Out-of-vocabulary words share one entry."""

    vocabulary: np.ndarray
    words: Embedding
    grams: Embedding
    network: recurrent.Weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        forward = _ForwardPass(self, texts, np.full(len(texts), _UNLABELLED))
        max_logits = np.maximum.reduceat(forward.logits, forward.first_windows)
        return np.where(forward.has_words, sigmoid(max_logits.astype(float)), 0.0)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_class: int = 3_000,
    bytes_per_class: int = 12 * 2**20,
    steps: int = 200,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, and 1 in ``label`` for toxic).

    Collects at most ``rows_per_class`` texts and ``bytes_per_class`` bytes per class, then trains
    for ``steps`` mini-batches. Without toxic examples, as with empty tables, every text
    scores 0; with only toxic examples, every text that contains words scores 1.
    """
    return fit_network(
        *collect_labelled_sample(docs, labels, label, rows_per_class, bytes_per_class),
        steps,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 (toxic) at or above ``threshold``.

    The score depends only on the row's full ``text``. Null texts and texts without words score 0.
    """
    return with_scores(docs, model.score, threshold)


def fit_network(texts: list[bytes], labels: np.ndarray, steps: int) -> ToxicityModel:
    """Train on texts labelled 1 for toxic and 0 for clean. Training is deterministic."""
    rng = np.random.default_rng(0)
    texts, labels = _dedup_by_minhash(texts, labels)
    model = _init_model(texts, labels, rng)
    if labels.all() or not labels.any():
        model.network["bias"][:] = np.inf if labels.any() else -np.inf
        return model

    optimiser = recurrent.Adam(model.network)
    class_indices = [
        rng.permutation(np.flatnonzero(labels == label)) for label in (0, 1)
    ]
    for step, batch in enumerate(
        np.hstack(
            [np.resize(indices, (steps, BATCH_SIZE)) for indices in class_indices]
        )
    ):
        forward = _ForwardPass(model, [texts[i] for i in batch], labels[batch])
        top_windows = forward.first_windows + [
            x.argmax() for x in np.split(forward.logits, forward.first_windows[1:])
        ]
        tokens, windows = np.unique(
            forward.windows[:, top_windows], return_inverse=True
        )
        tokens = np.union1d(tokens, len(forward.inputs) - 1)
        inputs = rng.normal(forward.inputs[tokens], INPUT_NOISE).astype(np.float32)
        targets = np.clip(labels[batch], LABEL_DOUBT, 1 - LABEL_DOUBT)
        weight_grads, input_grads = recurrent.compute_gradients(
            model.network, inputs, windows, targets
        )

        lr_scale = 1 - step / steps
        optimiser.step(weight_grads, lr_scale * NETWORK_RATE)
        for name in ("input", "state"):
            model.network[name] *= 1 - lr_scale * WEIGHT_DECAY
        forward.move_embeddings(
            tokens[:-1], -lr_scale * EMBEDDING_RATE * input_grads[:-1]
        )
    return model


class _ForwardPass:
    """The network inputs, sliding windows and per-window logits for a batch of texts."""

    def __init__(self, model: ToxicityModel, texts: list[bytes], labels: np.ndarray):
        words = Words(texts)
        word_labels = labels[words.owners]
        # Each distinct word is embedded once, or once per label in training.
        keys, tokens = np.unique(
            words.hashes + word_labels.astype(np.uint64), return_inverse=True
        )
        word_indices = np.zeros(len(keys), np.int64)
        word_indices[tokens] = np.arange(len(tokens))

        self._model = model
        self._entries = find_sorted_indices(
            model.vocabulary, words.hashes[word_indices]
        )
        self._spellers, self._grams = _extract_char_ngrams(words, word_indices)
        self._gram_counts = np.bincount(self._spellers, minlength=len(keys))
        ngram_features = model.grams.look_up(
            self._grams, word_labels[word_indices][self._spellers]
        )
        ngram_sums = np.column_stack(
            [
                np.bincount(self._spellers, column, len(keys))
                for column in ngram_features.T
            ]
        )
        word_features = model.words.look_up(self._entries, word_labels[word_indices])
        inputs = np.hstack([word_features, ngram_sums / self._gram_counts[:, None]])
        self.inputs = np.pad(inputs.astype(np.float32), ((0, 1), (0, 0)))

        window_counts = -(-(words.counts - WINDOW_WORDS).clip(0) // WINDOW_STRIDE) + 1
        text_ids, window_indices = expand_group_indices(window_counts)
        # Shift the last window of each text back so that it is full.
        starts = np.minimum(
            window_indices * WINDOW_STRIDE,
            (words.counts[text_ids] - WINDOW_WORDS).clip(0),
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        positions = np.where(
            positions < words.counts[text_ids],
            positions + words.firsts[text_ids],
            len(tokens),
        )
        self.windows = np.append(tokens, len(keys))[positions]
        self.first_windows = np.cumsum(window_counts) - window_counts
        self.has_words = words.counts > 0
        self.logits = recurrent.window_logits(model.network, self.inputs, self.windows)

    def move_embeddings(self, tokens: np.ndarray, updates: np.ndarray) -> None:
        """Propagate updates for the input rows ``tokens``, which must be sorted, to their word and n-gram vectors."""
        word_updates, subword_updates = (
            half[:, :EMBEDDING_SIZE] for half in np.hsplit(updates, 2)
        )
        np.add.at(self._model.words.vectors, self._entries[tokens], word_updates)
        rows = find_sorted_indices(tokens, self._spellers)
        ngram_updates = subword_updates / self._gram_counts[tokens, None]
        np.add.at(
            self._model.grams.vectors,
            self._grams[rows < len(tokens)],
            ngram_updates[rows[rows < len(tokens)]],
        )


def _extract_char_ngrams(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's source word, as a position in ``word_indices``, and its hash bucket.

    A word's n-grams are its four-byte sequences, including word boundaries, and the stems its inflections share.
    """
    starts = words.starts[word_indices]
    lengths = (words.ends - words.starts)[word_indices]
    word_ids, ngram_indices = expand_group_indices((lengths - 1).clip(1))
    is_first = ngram_indices == 0
    offsets = ngram_indices - 1 + is_first
    ngrams = words.lowered_bytes(
        starts[word_ids] + offsets,
        np.minimum(lengths[word_ids] - offsets, 4 - is_first),
    )
    ngrams[is_first] <<= 8
    stem_word_ids, extra_bytes = expand_group_indices(
        (np.minimum(lengths, LONGEST_STEM) - SHORTEST_STEM + 1).clip(0)
    )
    stems = ~words.lowered_bytes(starts[stem_word_ids], SHORTEST_STEM + extra_bytes)
    return np.append(word_ids, stem_word_ids), (
        mix64(np.append(ngrams, stems)) >> 64 - GRAM_BITS
    ).view(np.int64)


def _dedup_by_minhash(
    texts: list[bytes], labels: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Deduplicate by label and MinHash. Duplicates of a toxic text would make its harmless rare words look toxic."""
    first_indices = {}
    for i, text in enumerate(texts):
        *_, (_, shingles) = Words([text]).gram_hashes(5)
        first_indices.setdefault(
            (labels[i], shingles.min() if len(shingles) else text), i
        )
    return [texts[i] for i in first_indices.values()], labels[
        list(first_indices.values())
    ]


def _init_model(
    texts: list[bytes], labels: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    word_hashes = [[np.zeros(0, np.uint64)] for _ in range(2)]
    ngram_counts = np.zeros((2, 2**GRAM_BITS))
    for text, label in zip(texts, labels):
        words = Words([text])
        hashes, word_indices = np.unique(words.hashes, return_index=True)
        word_hashes[label].append(hashes)
        ngram_counts[label, _extract_char_ngrams(words, word_indices)[1]] += 1

    hashes_by_class = [np.sort(np.concatenate(hashes)) for hashes in word_hashes]
    unique_hashes, doc_freqs = np.unique(
        np.concatenate(hashes_by_class), return_counts=True
    )
    vocabulary = unique_hashes[doc_freqs > 1]
    vocab_indices = (
        find_sorted_indices(vocabulary, hashes) for hashes in hashes_by_class
    )
    word_counts = np.array(
        [
            np.bincount(indices, minlength=len(vocabulary) + 1)
            for indices in vocab_indices
        ]
    )
    word_counts[:, -1] = 0
    toxic_prior = (labels.sum() + 1) / (len(labels) + 2)
    words, ngrams = (
        Embedding.counted(counts, toxic_prior) for counts in (word_counts, ngram_counts)
    )

    input_size = 2 * (EMBEDDING_SIZE + 1)
    network = recurrent.init_weights(
        input_size, STATE_SIZE, rng, telling=[EMBEDDING_SIZE, input_size - 1]
    )
    return ToxicityModel(vocabulary, words, ngrams, network)
