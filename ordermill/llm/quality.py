"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction" (KDD 2013). N-grams are built from both
words and word shapes (case, trailing punctuation, repetition of the previous word). Shape features
help the model generalise to words and languages that are missing from the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.training import labelled_shards, sigmoid, get_training_order
from ordermill.llm.words import (
    Ragged,
    EncodedWords,
    hash_strings,
    mix64,
    hash_ngrams,
    split_words,
)

_INTERCEPT_INDEX = 0
_REPEAT_WORD_SHAPE = 1
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader with per-feature learning rates ``alpha / (beta + sqrt(n))``.

    The state has one column per feature and two rows: the adjusted gradient sum ``z`` and the sum
    of squared gradients ``n``. Features with ``|z| <= l1`` have zero weight.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. Its feature indices must be unique."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, over n-grams of up to ``max_ngram`` words."""

    weights: np.ndarray
    max_ngram: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using a sparse dot product."""
        features, values = extract_ngram_features(
            texts, len(self.weights), self.max_ngram
        )
        return sigmoid(features.totals(self.weights[features.values] * values.values))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 16_000,
    n_features: int = 1 << 18,
    max_ngram: int = 2,
    rounds: int = 2,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model to the 0/1 labels of a sample of at most ``max_examples`` labelled documents.

    The result does not depend on row order or partitioning. Null ids and labels are ignored, labels
    for duplicate ids are averaged, and null text is treated as empty. With no training examples, the
    model scores every text 0.5.
    """

    def train_shard(
        initial_state: np.ndarray, texts: pa.Array, targets: np.ndarray
    ) -> np.ndarray:
        examples = [
            example
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
            for example in zip(
                *extract_ngram_features(
                    texts[start : start + _TEXT_BATCH_SIZE], n_features, max_ngram
                )
            )
        ]
        shard_state = initial_state.copy()
        for index in get_training_order(len(examples)):
            optimizer.update(shard_state, *examples[index], targets[index])
        return shard_state

    state = np.zeros((2, n_features), np.float32)
    with labelled_shards(
        documents, labels, label_col, max_examples, id_col, text_col
    ) as shards:
        for _ in range(rounds):
            state = np.mean(shards.improve(state, train_shard) or [state], axis=0)
    return QualityModel(optimizer.weights(state), max_ngram)


def score_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on the row's full text. Does not shuffle.

    Null and empty texts get the intercept-only score; duplicate rows get identical scores.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        documents,
        text_or_empty(text_col),
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
    )


def extract_ngram_features(
    texts: pa.Array, n_features: int, max_ngram: int
) -> tuple[Ragged, Ragged]:
    """Return the unique feature indices and their values for each text.

    Each value is ``sqrt(feature count / word count)``, which normalises for text length.
    Feature 0 is the intercept and always has the value 1.
    """
    words = split_words(texts)
    keys = [np.arange(len(texts)) * n_features + _INTERCEPT_INDEX]
    for token_hashes in (
        words.spread(hash_strings(pc.utf8_lower(words.vocabulary))),
        _compute_word_shapes(words),
    ):
        for ngram_size in range(1, max_ngram + 1):
            ngrams = hash_ngrams(token_hashes, ngram_size)
            buckets = ((ngrams.values >> 32) * (n_features - 1) >> 32).astype(np.int64)
            keys.append(ngrams.rows * n_features + 1 + buckets)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, features = np.divmod(keys, n_features)
    values = np.where(
        features == _INTERCEPT_INDEX,
        1,
        np.sqrt(counts / np.maximum(words.codes.sizes, 1)[rows]),
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return Ragged(features, offsets), Ragged(values, offsets)


def _compute_word_shapes(words: EncodedWords) -> Ragged:
    last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
    trailing_punctuation = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    vocab_shapes = hash_strings(trailing_punctuation.dictionary)[
        trailing_punctuation.indices.to_numpy()
    ]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        vocab_shapes = vocab_shapes * 2 + predicate(words.vocabulary).to_numpy(
            zero_copy_only=False
        )
    shapes = words.spread(mix64(vocab_shapes))
    is_repeat = (np.diff(words.codes.values) == 0) & (np.diff(words.codes.rows) == 0)
    shapes.values[1:][is_repeat] = _REPEAT_WORD_SHAPE
    return shapes
