"""The Adam optimiser (Kingma and Ba, 2015) for a dictionary of NumPy weights."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8

# Keeps the moments of unused weights from decaying into subnormal floats, which are very slow.
_FLOOR = 1e-15


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        # Store each moment estimate as one flat vector to minimise array operations per step.
        flat = np.concatenate([weight.ravel() for weight in weights.values()])
        self._mean = np.zeros_like(flat)
        self._square = np.zeros_like(flat)

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one Adam update to all weights with learning rate ``lr``."""
        self._steps += 1
        bias_correction = (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        gradient = (
            np.concatenate([gradients[name].ravel() for name in self._weights]) + _FLOOR
        )
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        updates = lr * bias_correction * self._mean / (np.sqrt(self._square) + _EPSILON)
        for weight in self._weights.values():
            weight -= updates[: weight.size].reshape(weight.shape)
            updates = updates[weight.size :]


def embedding_gradient(
    indices: np.ndarray, gradients: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute an embedding table's gradient by scatter-adding ``gradients`` at ``indices``."""
    vectors = np.ascontiguousarray(gradients).reshape(indices.size, -1)
    if vectors.shape[1] % 2 == 0:
        # View adjacent columns as complex numbers to add two at a time.
        vectors = vectors.view(np.result_type(vectors.dtype, np.complex64))
    sums = np.zeros((num_rows, vectors.shape[1]), vectors.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(indices.ravel(), axis=0)
    )
    np.add.at(sums.reshape(-1), flat_indices.ravel(), vectors.ravel())
    return sums.view(gradients.dtype)
