"""A convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, in numpy."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.training import sigmoid, get_training_order
from ordermill.llm.words import hash_strings, mix64, split_terms

Parameters = dict[str, np.ndarray]

# A word's embedding combines the full word and its stem, a prefix shared by its inflections. Each
# sums several rows of the embedding table, so a single hash collision cannot conflate two words.
_STEM_LENGTH = 5
_PROBE_SALTS = np.arange(3, dtype=np.uint64)


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and learning rates (AdaGrad for the layers, plain SGD for the embeddings)."""

    n_buckets: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    layer_rate: float = 0.05
    embedding_rate: float = 0.002


@dataclass(frozen=True)
class Update:
    """The result of training on one shard: all layer parameters, plus deltas for the modified embedding rows."""

    layers: Parameters
    rows: np.ndarray
    changes: np.ndarray


@dataclass(frozen=True)
class TextCnn:
    """A CNN with embeddings, filters of several widths, global max pooling and a logistic output.

    All filters are stored in one ``kernel`` of the maximum width; ``mask`` limits each to its own width.
    """

    settings: CnnConfig
    embeddings: np.ndarray
    mask: np.ndarray
    layers: Parameters

    @classmethod
    def seeded(
        cls, settings: CnnConfig, keys: np.ndarray, evidence: np.ndarray
    ) -> "TextCnn":
        """Initialise a network, seeding the first embedding dimension with each word key's evidence for label 1.

        Max pooling passes gradients to only a few words of a long text, so with random initialisation
        the network would overfit before it found the rare, predictive words.
        """
        rng = np.random.default_rng(0)
        embeddings = 0.01 * rng.standard_normal(
            (settings.n_buckets, settings.dimensions), np.float32
        )
        np.maximum.at(
            embeddings[:, 0],
            _hash_to_buckets(keys, settings.n_buckets),
            evidence[:, None] / len(_PROBE_SALTS),
        )
        widths = np.repeat(settings.widths, settings.filters_per_width)
        mask = (np.arange(widths.max())[:, None, None] < widths).astype(np.float32)
        kernel = 0.3 * rng.standard_normal(
            (widths.max(), settings.dimensions, len(widths))
        )
        kernel[0, 0] = 1
        layers = {
            "kernel": kernel * mask,
            "offsets": -np.resize(
                np.linspace(0, 0.5, settings.filters_per_width), len(widths)
            ),
            "output": np.full(len(widths), 8 / len(widths)),
            "intercept": np.array([-3.0]),
        }
        return cls(
            settings,
            embeddings,
            mask,
            {name: layer.astype(np.float32) for name, layer in layers.items()},
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        words = split_terms(texts)
        vectors = self._embed(self._rows(words.vocabulary))
        pooled = [
            self._pool(self._convolve(vectors.take(codes, axis=0)))
            for codes in words.codes
        ]
        logit_terms = np.reshape(pooled, (len(texts), -1)) * self.layers[
            "output"
        ].astype(np.float64)
        return sigmoid(logit_terms.sum(axis=1) + self.layers["intercept"])

    def learn(self, texts: pa.Array, labels: np.ndarray) -> Update:
        """Train a copy of the network on one shard, one example at a time."""
        layers = {name: layer.copy() for name, layer in self.layers.items()}
        local_model = replace(self, embeddings=self.embeddings.copy(), layers=layers)
        squared_grad_sums = {
            name: np.full_like(layer, 0.01) for name, layer in layers.items()
        }
        words = split_terms(texts)
        rows_by_word = self._rows(words.vocabulary)
        for index in get_training_order(len(texts)):
            rows = rows_by_word[:, words.codes[index]]
            layer_grads, positions, word_grads = local_model.gradients(
                local_model._embed(rows), labels[index]
            )
            for name, gradient in layer_grads.items():
                squared_grad_sums[name] += gradient**2
                layers[name] -= (
                    self.settings.layer_rate
                    * gradient
                    / np.sqrt(squared_grad_sums[name])
                )
            np.subtract.at(
                local_model.embeddings,
                rows[:, positions],
                self.settings.embedding_rate * word_grads[None],
            )
        deltas = local_model.embeddings - self.embeddings
        updated_rows = np.flatnonzero(deltas.any(axis=1))
        return Update(layers, updated_rows, deltas[updated_rows])

    def mixed(self, updates: list[Update]) -> "TextCnn":
        """Return the network obtained by averaging the per-shard updates."""
        if not updates:
            return self
        embeddings = self.embeddings.copy()
        for update in updates:
            embeddings[update.rows] += update.changes / len(updates)
        layers = {
            name: np.mean([update.layers[name] for update in updates], axis=0)
            for name in self.layers
        }
        return replace(self, embeddings=embeddings, layers=layers)

    def gradients(
        self, vectors: np.ndarray, label: float
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Return one text's log-loss gradients as (layer gradients, affected word positions, word vector gradients)."""
        activations = self._convolve(vectors)
        pooled = self._pool(activations)
        error = sigmoid(
            pooled @ self.layers["output"] + self.layers["intercept"]
        ) - np.float32(label)
        filter_grads = error * self.layers["output"] * (pooled > 0)
        positions = activations.argmax(axis=1) + np.arange(len(self.mask))[:, None]
        layer_grads = {
            "kernel": self._padded(vectors)[positions].transpose(0, 2, 1)
            * filter_grads
            * self.mask,
            "offsets": filter_grads,
            "output": error * pooled,
            "intercept": error,
        }
        in_bounds = positions < len(vectors)
        return (
            layer_grads,
            positions[in_bounds],
            (self.layers["kernel"] * filter_grads).transpose(0, 2, 1)[in_bounds],
        )

    def _rows(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the embedding row indices, with one column per word."""
        return np.hstack(
            [
                _hash_to_buckets(keys, self.settings.n_buckets)
                for keys in hash_words_and_stems(vocabulary)
            ]
        ).T

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).sum(axis=0)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [vectors, np.zeros((len(self.mask), vectors.shape[1]), vectors.dtype)]
        )

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return activations of shape (filters, words). A text with no words is treated as one padding token."""
        padded = self._padded(vectors).T
        length = max(len(vectors), 1)
        return sum(
            weights.T @ padded[:, offset : offset + length]
            for offset, weights in enumerate(self.layers["kernel"])
        )

    def _pool(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations.max(axis=1) + self.layers["offsets"], 0)


def hash_words_and_stems(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and stem hashes for a vocabulary."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH).dictionary_encode()
    return (
        hash_strings(vocabulary),
        mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()],
    )


def _hash_to_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((mix64(keys[:, None] + _PROBE_SALTS) >> 32) * n_buckets >> 32).view(
        np.int64
    )
