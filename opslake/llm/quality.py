"""Score document quality with k-nearest neighbours in a latent semantic space.

A text's terms are its words and their *shapes*. A shape encodes a word's leading and trailing
character classes, and whether its bigram occurred earlier in the text. Terms are hashed, weighted
by TF-IDF and projected onto the leading singular vectors of the labelled examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opslake.llm.batches import map_texts
from opslake.llm.examples import sample_training_examples
from opslake.llm.words import (
    Words,
    distinct,
    mix64,
    pack,
    hash_ngrams,
    hash_spans,
    unpack,
)

_WORD_SLOTS, _SHAPE_SLOTS = 512, 512
_NUM_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS

# Character class per byte: uppercase, digit, or lowercase/non-ASCII. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")

# Number of documents compared against all training examples at a time.
_BLOCK_SIZE = 128


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: a term ``projection`` plus the examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return the cosine-weighted fraction of each text's neighbours that have label 1."""
        term_weights = compute_term_weights(texts)
        embeddings = _normalize_rows(term_weights @ self.projection)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(embeddings) if k else 0, _BLOCK_SIZE):
            similarities = embeddings[start : start + _BLOCK_SIZE] @ self.vectors.T
            cutoffs = np.partition(similarities, -k, axis=1)[:, [-k]].clip(1e-6)
            row_indices, example_indices = np.divmod(
                np.flatnonzero(similarities >= cutoffs), len(self.labels)
            )
            weights = similarities[row_indices, example_indices]
            total_weights = np.bincount(row_indices, weights, len(similarities))
            positive_weights = np.bincount(
                row_indices, weights * self.labels[example_indices], len(similarities)
            )
            np.divide(
                positive_weights,
                total_weights,
                scores[start : start + _BLOCK_SIZE],
                where=total_weights > 0,
            )
        return scores * term_weights.any(axis=1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8000,
    dimensions: int = 32,
    neighbours: int = 5,
) -> QualityModel:
    """Fit a model on ``docs`` using the ``quality`` (0 or 1) of each ``doc_id`` in ``labels``.

    The model stores ``dimensions`` values for each of at most ``max_examples`` documents, which
    bounds the data collected and broadcast. See :func:`sample_training_examples` for row selection.
    """

    def extract_features(texts: pa.StringArray) -> list:
        return [
            pack(
                compute_term_weights(texts).astype(np.float16),
                _NUM_FEATURES * np.arange(len(texts) + 1),
            )
        ]

    examples = sample_training_examples(docs, labels, "quality", max_examples)
    table = map_texts(examples, extract_features, "terms binary", ["label"]).toArrow()
    table = table.sort_by([("terms", "ascending"), ("label", "ascending")])
    term_weights = (
        unpack(table["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, _NUM_FEATURES)
    )
    idf = (
        1 + np.log((1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, 0)))
    ).astype(np.float32)
    tfidf = _normalize_rows(term_weights * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
    vectors = _normalize_rows(tfidf @ components)
    return QualityModel(
        idf[:, None] * components, vectors, table["label"].to_numpy(), neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a ``score`` from 0 to 1 for each row, without a shuffle.

    Every text is compared with every example, and all examples tied for the k-th neighbour vote.
    Null texts and texts without words score 0. A text with no similar examples gets the mean
    training label, or 0.5 if the model has no examples. Scores depend only on the text, so
    duplicate rows get the same score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, lambda texts: [broadcast_model.value.scores(texts)], "score double", keep
    )


def compute_term_weights(texts: pa.StringArray) -> np.ndarray:
    """Return a hashed document-term matrix of square-rooted relative term frequencies."""
    words = Words.split(texts)
    text_indices = words.owners()
    hashes = hash_spans(unpack(pc.ascii_lower(texts))[0], words.starts, words.ends)
    shapes = _flag_repeated_bigrams(words, hashes, text_indices).astype(np.uint64)
    last_positions = words.ends - 1
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES.take(words.data.take(positions))
    feature_indices = (hashes % _WORD_SLOTS, _WORD_SLOTS + mix64(shapes) % _SHAPE_SLOTS)
    flat_indices = np.concatenate(
        [
            text_indices * _NUM_FEATURES + indices.view(np.int64)
            for indices in feature_indices
        ]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_FEATURES).reshape(
        -1, _NUM_FEATURES
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _flag_repeated_bigrams(
    words: Words, hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag each word that starts a bigram seen earlier in the same text."""
    bigrams = hash_ngrams(hashes, 2)
    last_word_indices = words.bounds[1:][words.counts > 0] - 1
    bigrams[last_word_indices] = hashes[last_word_indices]
    _, bigram_ids = distinct(bigrams + text_indices.view(np.uint64))
    return np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) == 0


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
