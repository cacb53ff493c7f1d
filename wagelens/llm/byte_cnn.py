"""A byte-level convolutional text classifier in NumPy, based on Kim (2014).

Each window passes through a byte embedding, convolutions of several widths, global max pooling,
and a softmax layer that outputs class probabilities.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wagelens.llm.adam import Adam, Weights, embedding_gradient
from wagelens.llm.ragged import Ragged, enumerate_repeats

_PADDING_ID = 256
_WINDOWS_PER_BATCH = 64
_MIN_CROP_LENGTH = 12


@dataclass(frozen=True)
class CnnShape:
    """Window size in bytes, embedding dimension, filter widths and number of filters per width."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16


class ByteCnn:
    """A byte-level CNN classifier. Weights are random until ``fit`` is called."""

    def __init__(self, classes: int, shape: CnnShape, seed: int) -> None:
        self._shape = shape
        self._random = np.random.default_rng(seed)
        # All filters are columns of one matrix; narrower filters are zero-padded.
        fan_in = np.repeat(shape.widths, shape.filters) * shape.embedding
        self._taps = np.arange(fan_in.max())[:, None] < fan_in
        normal = self._random.standard_normal
        weights = {
            "embedding": normal((_PADDING_ID + 1, shape.embedding)) * 0.3,
            "filters": normal(self._taps.shape) * self._taps / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": normal((len(fan_in), classes)) * 0.1,
            "output_bias": np.zeros(classes),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def fit(
        self, texts: Ragged, labels: np.ndarray, steps: int, lr: float = 0.02
    ) -> None:
        """Train on class-balanced random crops, about half of them shorter than a full window."""
        optimiser = Adam(self.weights)
        window_size = self._shape.window
        sample_probs = 1 / np.bincount(labels)[labels]
        sample_probs /= sample_probs.sum()
        batches = self._random.choice(
            len(texts), (steps, _WINDOWS_PER_BATCH), p=sample_probs
        )
        for step, rows in enumerate(batches):
            text_starts = texts.offsets[rows]
            ends = texts.offsets[rows + 1]
            lengths = self._random.integers(
                _MIN_CROP_LENGTH, 2 * window_size, len(rows)
            )
            starts = self._random.integers(
                text_starts, np.maximum(ends - lengths, text_starts) + 1
            )
            windows = self._windows(texts, starts, np.minimum(starts + lengths, ends))
            optimiser.step(
                self.gradients(windows, labels[rows]), lr * (1 - step / steps)
            )

    def classify(self, texts: Ragged) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted mean over its windows."""
        window_size = self._shape.window
        rows, ordinals = enumerate_repeats(-(-texts.lengths // window_size))
        starts = texts.offsets[rows] + ordinals * window_size
        ends = texts.offsets[rows + 1]
        window_weights = np.minimum(ends - starts, window_size) / texts.lengths[rows]
        means = np.zeros((len(texts), len(self.weights["output_bias"])))
        for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs = self.probabilities(self._windows(texts, starts[batch], ends[batch]))
            np.add.at(means, rows[batch], probs * window_weights[batch, None])
        return means

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each window of byte values."""
        return self._decide(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        weights = self.weights
        rows = np.arange(len(windows))
        patches, activations = self._convolve(windows)
        features, d_logits = self._decide(activations.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ weights["output"].T) * (features > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        argmax = activations.argmax(axis=0)
        ids = windows[
            rows[:, None, None], argmax[:, :, None] + np.arange(max(self._shape.widths))
        ]
        d_patches = d_pooled[:, :, None] * weights["filters"].T
        d_filters = np.einsum("wfp,wf->pf", patches[argmax, rows[:, None]], d_pooled)
        return {
            "embedding": embedding_gradient(ids, d_patches, _PADDING_ID + 1),
            "filters": d_filters * self._taps,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _windows(
        self, texts: Ragged, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Extract windows with extra bytes for the widest filter, padded from ``ends`` onwards."""
        positions = starts[:, None] + np.arange(
            self._shape.window + max(self._shape.widths) - 1
        )
        values = texts.values.take(positions, mode="clip")
        return np.where(positions < ends[:, None], values, np.intp(_PADDING_ID))

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by (position, window)."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patch_view = sliding_window_view(embedded, len(self._taps), axis=1)
        patches = np.ascontiguousarray(
            patch_view[:, :: self._shape.embedding].swapaxes(0, 1)
        )
        activations = patches.reshape(-1, len(self._taps)) @ self.weights["filters"]
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
