"""A small convolutional network that classifies fixed-length windows of bytes."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
PADDING = 0xFF  # Never occurs in valid UTF-8.
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 4)
# Small enough for a batch's feature maps to fit in the CPU cache.
WINDOWS_PER_BATCH = 32
TRAINING_BATCH = 64
LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """A CNN with byte embeddings, filters of several widths, global max pooling and a softmax.

    All filters share one weight matrix, with the narrower filters zero-padded at the end.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            self._convolve(windows[batch])[1].max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches, feature_maps = self._convolve(windows)
        max_pos = feature_maps.argmax(axis=0)
        features, d_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        d_pooled = d_logits @ self.output.T * (features > 0)
        d_filters = np.einsum("nfk,nf->kf", patches[max_pos, rows[:, None]], d_pooled)
        byte_ids = windows[
            rows[:, None, None], max_pos[..., None] + np.arange(max(FILTER_WIDTHS))
        ]
        d_bytes = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(byte_ids.ravel(), grad, 256) for grad in d_bytes.T], 1
        )
        return ByteNetwork(
            d_embedding,
            d_filters * _filter_mask(len(self.filter_bias)),
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position, then window."""
        patch_size = len(self.filters)
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, patch_size, axis=1)[:, ::EMBEDDING_SIZE]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, (patches.reshape(-1, patch_size) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, ASCII-lowercased windows and the window count per text (at least 1)."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = (
        text.ljust(n * WINDOW_BYTES, bytes([PADDING])) for text, n in zip(texts, counts)
    )
    data = np.frombuffer(b"".join(padded).lower(), np.uint8)
    return data.reshape(-1, WINDOW_BYTES), np.array(counts)


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = _init_network(
        int(labels.max()) + 1, filters_per_width * len(FILTER_WIDTHS), rng
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(windows), size=TRAINING_BATCH)
        # Truncate about a quarter of the windows so that the network also learns short texts.
        ends = rng.integers(
            max(FILTER_WIDTHS), 4 * WINDOW_BYTES, size=(TRAINING_BATCH, 1)
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < ends, windows[indices], np.uint8(PADDING)
        )
        grads = network.gradient(batch, labels[indices])
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _init_network(
    n_classes: int, n_filters: int, rng: np.random.Generator
) -> ByteNetwork:
    mask = _filter_mask(n_filters)
    params = (
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_classes)),
        np.zeros(n_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in params))


def _filter_mask(n_filters: int) -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, n_filters // len(FILTER_WIDTHS))
    return (
        np.arange(max(FILTER_WIDTHS) * EMBEDDING_SIZE)[:, None]
        < widths * EMBEDDING_SIZE
    )
