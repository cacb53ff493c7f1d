"""A balanced kd-tree for incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

from wagelens.llm.ragged import Ragged, lengths_to_offsets

_LEAF_SIZE = 32
_INITIAL_LEAVES = 4


class Splits:
    """The splitting planes that partition ``points`` at their medians into ``2 ** depth`` cells.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.cells = depth, 1 << depth
        self._axes, self._cuts = np.zeros(self.cells, np.intp), np.zeros(self.cells)
        self._low = np.full((2 * self.cells, points.shape[1]), -np.inf)
        self._high = -self._low
        subsets = {1: points}
        for node in range(1, self.cells):
            if len(subset := subsets.pop(node)):
                self._axes[node] = np.argmax(subset.var(axis=0))
                self._cuts[node] = np.median(subset[:, self._axes[node]])
            axis = self._axes[node]
            split = self._cuts[node]
            left = 2 * node
            right = 2 * node + 1
            subsets[left], subsets[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis] = min(split, self._high[node, axis])
            self._low[right, axis] = max(split, self._low[node, axis])

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.ones(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - self.cells

    def squared_gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the minimum squared distance from ``point`` to each cell's bounding box."""
        deltas = (
            np.clip(point, self._low[self.cells :], self._high[self.cells :]) - point
        )
        return np.einsum("ij,ij->i", deltas, deltas)


class KdTree:
    """A spatial index over ``points``, with a few dozen points per leaf."""

    def __init__(self, points: np.ndarray) -> None:
        self._points = points
        self._splits = Splits(points, (len(points) // (2 * _LEAF_SIZE)).bit_length())
        leaves = self._splits.cells_of(points)
        sizes = np.bincount(leaves, minlength=self._splits.cells)
        self._leaves = Ragged(
            np.argsort(leaves, kind="stable"), lengths_to_offsets(sizes)
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances, globally sorted nearest first.

        Leaves are visited nearest first, doubling the total each round. A point is yielded once no
        unvisited leaf can contain a closer one (Hjaltason and Samet, 1999).
        """
        lower_bounds = self._splits.squared_gaps(point)
        order = np.argsort(lower_bounds)
        pending = np.empty(0, np.intp)
        distances = np.empty(0)
        start, stop = 0, _INITIAL_LEAVES
        while start < len(order):
            new_idx = self._leaves.take(order[start:stop]).values
            pending = np.concatenate([pending, new_idx])
            distances = np.concatenate(
                [distances, squared_distances(self._points, new_idx, point)]
            )
            start, stop = stop, 2 * stop
            ready = distances <= (
                lower_bounds[order[start]] if start < len(order) else np.inf
            )
            if ready.any():
                batch_order = np.argsort(distances[ready])
                yield pending[ready][batch_order], distances[ready][batch_order]
                pending = pending[~ready]
                distances = distances[~ready]


def squared_distances(
    points: np.ndarray, chosen: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from ``point`` to each of ``points[chosen]``."""
    differences = points.take(chosen, axis=0)
    differences -= point
    return np.einsum("ij,ij->i", differences, differences)
