"""A convolutional text classifier in NumPy (Kim, 2014), over hashed word embeddings.

A word's embedding is a weighted sum of five rows, indexed by the hashes of the word and of its
three- to six-letter prefixes, so that inflected forms share parameters. Filters of width one, two
and three are convolved over the full text, k-max pooling keeps each filter's top activations, and a
logistic output layer combines them.

With max pooling, a few words determine each prediction, so a randomly initialized network overfits
by memorizing rare words. To counter this, one embedding dimension is initialized with count-based
evidence for each hash, and one filter of each width is initialized to read that dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fragmill.llm.arrays import lengths_to_offsets, ranges
from fragmill.llm.words import CharNormalizer, split_words

# Shorter stems get lower weights because more unrelated words share them.
STEM_LENGTHS = (3, 4, 5, 6, None)
STEM_WEIGHTS = np.array([0.25, 0.5, 0.75, 1, 1], np.float32)

# Embedding indices fit in 16 bits. Index 0 is the padding between texts, and its row stays zero.
N_EMBEDDINGS = (1 << 16) - 1

EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())

# Masks out the window inputs beyond each filter's width.
FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH * EMBEDDING_DIM) < FILTER_WIDTHS[:, None] * EMBEDDING_DIM
)

# Number of top activations kept per filter. Ties count once, so repeating a word adds no evidence.
# During training, rounding error may separate tied activations by up to TIE_TOLERANCE.
POOL_TOP_K = 3
TIE_TOLERANCE = 1e-5

# Trained weights are quantized to multiples of this step. Their sums are then exact in any order, so
# identical texts get identical scores regardless of their position in a block.
QUANTIZATION_STEP = 2.0**-8

BATCH_SIZE = 32
EPOCHS = 4
MIN_STEPS = 400
LAYER_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


class WordHasher:
    """Hashes the lowercased words and stems of texts."""

    def __init__(self) -> None:
        self._fold = CharNormalizer()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of hashes per word, and the offsets of each text's words."""
        codes, bounds = self._fold(texts.to_pylist())
        words = split_words(codes.astype(np.uint16), bounds)
        hashes = [
            words.hashes(stem_length) + np.uint64(i)
            for i, stem_length in enumerate(STEM_LENGTHS)
        ]
        return np.stack(hashes, axis=1).view(np.int64), words.bounds


def lookup_embedding_indices(hashes: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """Map hashes to one-based `vocabulary` indices. Out-of-vocabulary hashes share the remaining rows."""
    indices = (
        pc.index_in(hashes.ravel(), vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    return 1 + np.where(
        indices < 0,
        len(vocabulary) + hashes % (N_EMBEDDINGS - len(vocabulary)),
        indices,
    )


@dataclass
class TextCNN:
    """Model weights. Texts are passed as per-word embedding indices plus text offsets (`bounds`)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def chances(
        self, indices: np.ndarray, bounds: np.ndarray, at_once: int = 1 << 13
    ) -> np.ndarray:
        """Return each text's positive-class probability, processing `at_once` windows per chunk."""
        padded, starts, window_bounds = _pad_sequences(indices, bounds)
        pooled = np.full(
            (len(bounds) - 1, POOL_TOP_K, len(FILTER_WIDTHS)), -np.inf, np.float32
        )
        for offset in range(0, len(starts), at_once):
            chunk_starts = starts[offset : offset + at_once]
            windows = self._windows(
                padded[chunk_starts[0] : chunk_starts[-1] + MAX_FILTER_WIDTH],
                chunk_starts - chunk_starts[0],
            )
            chunk_bounds = np.clip(window_bounds - offset, 0, len(chunk_starts))
            text_ids = np.flatnonzero(np.diff(chunk_bounds))
            # The first text may have started in an earlier chunk, so include its top activations so far.
            activations = np.hstack([pooled[text_ids[0]].T, self.filters @ windows.T])
            chunk_bounds = np.append(0, chunk_bounds[text_ids + 1] + POOL_TOP_K)
            for rank in range(POOL_TOP_K):
                maxima = np.maximum.reduceat(activations, chunk_bounds[:-1], axis=1)
                pooled[text_ids, rank] = maxima.T
                activations[
                    activations == np.repeat(maxima, np.diff(chunk_bounds), axis=1)
                ] = -np.inf
        return self._top(pooled)[1]

    def gradients(
        self, indices: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return gradients of the summed log loss as (layer gradients, embedding indices, embedding gradients)."""
        padded, starts, window_bounds = _pad_sequences(indices, bounds)
        windows = self._windows(padded, starts)
        top_indices = np.zeros((len(labels), POOL_TOP_K, len(FILTER_WIDTHS)), np.int64)
        pooled = np.zeros(top_indices.shape, np.float32)
        for text_id, (start, end) in enumerate(pairwise(window_bounds)):
            activations = self.filters @ windows[start:end].T
            for rank in range(POOL_TOP_K):
                top_indices[text_id, rank] = start + activations.argmax(axis=1)
                pooled[text_id, rank] = maxima = activations.max(axis=1)
                activations[activations >= maxima[:, None] - TIE_TOLERANCE] = -np.inf
        hidden, probabilities = self._top(pooled)

        errors = probabilities - labels
        activation_grads = errors[:, None, None] * self.weights * (hidden > 0)
        layer_grads = [
            np.einsum("trf,trfi->fi", activation_grads, windows[top_indices])
            * FILTER_MASK,
            activation_grads.sum(axis=(0, 1)),
            np.tensordot(errors, hidden, 1),
            errors.sum(keepdims=True),
        ]
        word_grads = (activation_grads[..., None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        positions = (
            starts[top_indices][..., None] + np.arange(MAX_FILTER_WIDTH)
        ).ravel()
        has_grad = word_grads.any(axis=1)
        embedding_grads = word_grads[has_grad, None] * STEM_WEIGHTS[:, None]
        return (
            layer_grads,
            padded[positions[has_grad]].ravel(),
            embedding_grads.reshape(-1, EMBEDDING_DIM),
        )

    def _windows(self, padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        word_vectors = np.tensordot(
            STEM_WEIGHTS, self.embeddings.take(padded.T, axis=0), 1
        )
        return sliding_window_view(
            word_vectors.ravel(), MAX_FILTER_WIDTH * EMBEDDING_DIM
        )[starts * EMBEDDING_DIM]

    def _top(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.astype(float) + self.filter_biases, 0)
        return (
            hidden,
            (1 + np.tanh((np.tensordot(hidden, self.weights) + self.bias) / 2)) / 2,
        )


def train_network(
    texts: list[np.ndarray], labels: np.ndarray, evidence: np.ndarray
) -> TextCNN:
    """Train the layers with Adam and the embeddings with plain SGD, which keeps rare-word updates small.

    Each text is an array of its words' embedding indices, and `evidence` has a value from 0 to 1 for
    each non-padding embedding row. Unless both classes are present in `labels`, the model predicts
    the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(0)
    network = _init_network(evidence, (labels.sum() + 1) / (len(labels) + 2), rng)
    if labels.all() or not labels.any():
        network.weights[:] = 0
        return network

    layers = [network.filters, network.filter_biases, network.weights, network.bias]
    decays = [WEIGHT_DECAY, 0, WEIGHT_DECAY, 0]
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    n_steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_SIZE)
    n_epochs = -(-n_steps * BATCH_SIZE // len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    for step, batch in enumerate(order[: n_steps * BATCH_SIZE].reshape(n_steps, -1), 1):
        batch_texts = [texts[i] for i in batch]
        indices = np.concatenate(batch_texts)
        bounds = lengths_to_offsets([len(text) for text in batch_texts])
        layer_grads, grad_indices, embedding_grads = network.gradients(
            indices, bounds, labels[batch]
        )

        lr_scale = min(1.0, 2 * (1 - step / (n_steps + 1)))
        np.subtract.at(
            network.embeddings,
            grad_indices,
            (lr_scale * EMBEDDING_LEARNING_RATE * embedding_grads).astype("f4"),
        )
        network.embeddings[0] = 0
        for layer, grad_sum, decay, first_moment, second_moment in zip(
            layers, layer_grads, decays, first_moments, second_moments
        ):
            gradient = grad_sum / BATCH_SIZE + decay * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            layer -= (
                lr_scale
                * LAYER_LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / denominator
            )
    for weights in (network.embeddings, *layers):
        weights[:] = np.round(weights / QUANTIZATION_STEP) * QUANTIZATION_STEP
    return network


def _init_network(
    evidence: np.ndarray, positive_rate: float, rng: np.random.Generator
) -> TextCNN:
    embeddings = np.zeros((len(evidence) + 1, EMBEDDING_DIM), np.float32)
    embeddings[1:, 0] = evidence
    embeddings[1:, 1:] = rng.normal(0, 0.01, (len(evidence), EMBEDDING_DIM - 1))
    filters = rng.normal(0, 0.1, FILTER_MASK.shape)
    weights = rng.normal(0, 0.1, (POOL_TOP_K, len(FILTER_WIDTHS)))
    evidence_filters = np.unique(FILTER_WIDTHS, return_index=True)[1]
    filters[evidence_filters, ::EMBEDDING_DIM], weights[:, evidence_filters] = (
        1,
        1 / FILTER_WIDTHS[evidence_filters],
    )
    return TextCNN(
        embeddings,
        (filters * FILTER_MASK).astype(np.float32),
        np.zeros(len(FILTER_WIDTHS)),
        weights,
        np.array([np.log(positive_rate / (1 - positive_rate))]),
    )


def _pad_sequences(
    indices: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text and return the padded indices, window starts and per-text window offsets.

    A window starts at each word and at the first padding position, so an empty text still has one
    window, and no window extends into the next text.
    """
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_offsets(lengths + MAX_FILTER_WIDTH)
    padded = np.zeros((padded_bounds[-1], indices.shape[1]), indices.dtype)
    padded[ranges(padded_bounds[:-1], lengths)] = indices
    return (
        padded,
        ranges(padded_bounds[:-1], lengths + 1),
        lengths_to_offsets(lengths + 1),
    )
