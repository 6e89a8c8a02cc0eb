"""A small convolutional text classifier (Kim, "Convolutional neural networks for sentence classification", 2014).

Each word vector is the sum of four rows of a hashed embedding table: two for the full word, to limit the impact of
hash collisions, and two for its prefixes, which inflected forms share. Convolution filters of several widths are
followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillbook.llm.corpus import to_byte_buffer
from tillbook.llm.words import HASH_BASE, rolling_hashes, unicode_words

# The embedding table has a fixed size of 2^20 rows of 8 floats (32 MB). Row 0 is used for padding and stays zero.
ROW_BITS, DIMENSIONS = 20, 8
STEM_BYTES = (4, 5)
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 8
WORDS_AT_ONCE = 1 << 16
COMMON_TEXTS, INITIAL_SPREAD = 10, 0.05
BATCH_SIZE = 32
EMBEDDING_RATE = 0.1
LAYER_RATE = 0.1
WEIGHT_DECAY = 0.01

_MAX_KERNEL_WIDTH = max(WIDTHS)
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None]


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of embedding indices for each text, with one column per word."""
    words = unicode_words(texts)
    data, offsets = to_byte_buffer(words.values)
    starts, ends = offsets[:-1], offsets[1:]
    stem_ends = (np.minimum(ends, starts + size) for size in STEM_BYTES)
    word_hashes, *stem_hashes = rolling_hashes(
        data, starts, np.array([ends, *stem_ends])
    )
    stem_hashes = (
        (hashes + size) * HASH_BASE for hashes, size in zip(stem_hashes, STEM_BYTES)
    )
    indices = (
        np.array([word_hashes, word_hashes << ROW_BITS, *stem_hashes]) >> 64 - ROW_BITS
    )
    return np.split(indices.astype(np.int32), words.offsets.to_numpy()[1:-1], axis=1)


@dataclass
class TextCnn:
    """Model weights with forward and backward passes. Input texts must be encoded with :func:`hash_words`."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> "TextCnn":
        """Minimise log loss by mini-batch gradient descent. Deterministic for the same examples and seed."""
        rng = np.random.default_rng(seed)
        embeddings = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float32)
        filters = rng.normal(0, 0.1, (*_KERNEL_MASK.shape[:2], DIMENSIONS))
        doc_counts = np.zeros((2, len(embeddings)), np.float32)
        for text, label in zip(texts, labels):
            doc_counts[label, text] += 1
        # Skip random initialisation for rare words, or the model would use them to memorise training examples.
        frequent_indices = np.flatnonzero(doc_counts.sum(axis=0) >= COMMON_TEXTS)
        embeddings[frequent_indices] = rng.normal(
            0, INITIAL_SPREAD, (len(frequent_indices), DIMENSIONS)
        )
        # Max pooling only propagates gradients to the highest activations, so warm-start the predictive words.
        embeddings[:, 0] = _wilson_confidence(*doc_counts)
        filters[:, 0, 0] += 0.5
        output = np.full(len(filters), 0.1)
        network = cls(
            embeddings,
            (filters * _KERNEL_MASK).astype(np.float32),
            output,
            np.array([-2.0]),
        )

        layers = (network.filters, network.output, network.bias)
        squared_grad_sums = [np.full(layer.shape, 1e-2) for layer in layers]
        for step in range(steps if len(texts) else 0):
            batch = rng.integers(len(texts), size=BATCH_SIZE)
            indices, embedding_grads, layer_grads = network.gradients(
                [texts[i] for i in batch], labels[batch]
            )
            np.subtract.at(embeddings, indices, EMBEDDING_RATE * embedding_grads)
            embeddings[0] = 0
            for layer, squared_grad_sum, gradient in zip(
                layers, squared_grad_sums, layer_grads
            ):
                gradient = gradient + WEIGHT_DECAY * layer * (layer is not network.bias)
                squared_grad_sum += gradient**2
                layer -= (
                    LAYER_RATE
                    * (1 - step / steps)
                    * gradient
                    / np.sqrt(squared_grad_sum)
                )
        return network

    def score(self, text: np.ndarray) -> float:
        """Return the probability of label 1. For a text with no words, this depends only on the bias."""
        return float(self._probability(self._pool(text)[0]))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Backpropagate the mean log loss. Return embedding indices, their gradients and the layer gradients."""
        pooled, windows = map(np.array, zip(*map(self._pool, texts)))
        errors = (self._probability(pooled) - labels) / len(texts)
        pooled_grads = (errors[:, None] * self.output * (pooled > 0))[:, :, None, None]
        indices = windows.swapaxes(0, 1)
        filter_grads = (pooled_grads * self.embeddings[indices].sum(axis=0)).sum(
            axis=0
        ) * _KERNEL_MASK
        embedding_grads = np.broadcast_to(
            (pooled_grads * self.filters).astype(np.float32),
            (*indices.shape, DIMENSIONS),
        )
        return indices, embedding_grads, (filter_grads, errors @ pooled, errors.sum())

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and the word window that produced it."""
        weights = self.filters.reshape(len(self.filters), -1)
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        positions = np.zeros(len(filter_ids), np.int64)
        padded = np.hstack([text, np.zeros((len(text), _MAX_KERNEL_WIDTH), text.dtype)])
        for start in range(0, text.shape[1], WORDS_AT_ONCE):
            vectors = self.embeddings.take(
                padded[:, start : start + WORDS_AT_ONCE + _MAX_KERNEL_WIDTH], axis=0
            ).sum(axis=0)
            activations = (
                weights
                @ np.hstack(
                    [
                        vectors[i : i - _MAX_KERNEL_WIDTH]
                        for i in range(_MAX_KERNEL_WIDTH)
                    ]
                ).T
            )
            argmax = activations.argmax(axis=1)
            positions = np.where(
                activations[filter_ids, argmax] > pooled, start + argmax, positions
            )
            pooled = np.maximum(pooled, activations[filter_ids, argmax])
        return pooled, padded[:, positions[:, None] + np.arange(_MAX_KERNEL_WIDTH)]

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((pooled @ self.output + self.bias[0]) / 2)


def _wilson_confidence(
    negatives: np.ndarray, positives: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Score each row from 0 to 1 by how far the Wilson lower bound of its positive rate exceeds the base rate."""
    totals = negatives + positives
    base_rate = (positives.sum() + 1) / (totals.sum() + 2)
    margin = z * np.sqrt(positives * negatives / np.maximum(totals, 1) + z * z / 4)
    return np.maximum(
        (positives + z * z / 2 - margin) / (totals + z * z) - base_rate, 0
    ) / max(1 - base_rate, 0.01)
