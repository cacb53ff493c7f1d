"""Nearest-neighbour search within one block of vectors, using 2-stable random projections.

A Gaussian projection to ``m`` dimensions scales a squared distance by a chi-square variable with
``m`` degrees of freedom. Candidates are scanned in order of projected distance and verified against
the original vectors. The search terminates early once the squared projected distance exceeds the
k-th best true squared distance times the chi-square quantile, since any closer vector would most
likely have been seen already (Sun et al., 2014).
"""

import math
from collections.abc import Iterator

import numpy as np

from wagelens.llm.kd_tree import KdTree, squared_distances

_INITIAL_CANDIDATES = 64


def projection_matrix(input_dims: int, output_dims: int, seed: int) -> np.ndarray:
    """Return a Gaussian random matrix whose leading rows do not depend on ``input_dims``."""
    return np.random.default_rng(seed).standard_normal((input_dims, output_dims))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF by bisection. A probability of 1 returns infinity."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, a = value / 2, dof / 2
    terms = range(200 + 4 * dof)
    return sum(
        math.exp((a + n) * math.log(x) - x - math.lgamma(a + n + 1)) for n in terms
    )


class BlockIndex:
    """An in-memory index of one block: ids, vectors and a kd-tree of their projected ``points``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._tree = KdTree(points)

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        point: np.ndarray,
        k: int,
        quantile: float,
        bound: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and squared distances of the top ``k`` matches within the squared ``bound``.

        Rows with the query's id are excluded, and ties are broken by the smaller id.
        """
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        for rows, projected_distances in self._candidates(point):
            within_radius = projected_distances <= squared_search_radius(
                bound, quantile, point
            )
            rows = rows[within_radius & (self._ids[rows] != query_id)]
            exact_distances = squared_distances(self._vectors, rows, vector)
            if (within_bound := exact_distances <= bound).any():
                ids = np.concatenate([ids, self._ids[rows[within_bound]]])
                distances = np.concatenate([distances, exact_distances[within_bound]])
                top_k = np.lexsort((ids, distances))[:k]
                ids, distances = ids[top_k], distances[top_k]
                bound = distances[-1] if len(top_k) == k else bound
            if not within_radius[-1]:
                break
        return ids, distances

    def _candidates(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidates in growing batches, so the stopping test runs early and often enough."""
        size = _INITIAL_CANDIDATES
        for rows, distances in self._tree.nearest_first(point):
            while len(rows):
                yield rows[:size], distances[:size]
                rows, distances, size = (
                    rows[size:],
                    distances[size:],
                    size + min(size, len(rows)),
                )


def squared_search_radius(bound: float, quantile: float, point: np.ndarray) -> float:
    """Return the squared projected distance at which the search stops, for a squared ``bound``."""
    if math.isinf(quantile):
        return math.inf
    # Add a tolerance because projections of identical vectors can differ by rounding error.
    return quantile * bound + 1e-24 * float(point @ point)
