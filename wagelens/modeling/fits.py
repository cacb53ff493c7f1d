"""Fit configurations for a linear model, and their solver results."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Leading indices of the normal equations; the features follow.
LABEL, INTERCEPT, FIRST_FEATURE = range(3)

# A category's indicators are collinear with the intercept, so the unpenalized system is singular.
# This relative jitter selects one solution and keeps fitted values accurate to nine digits.
JITTER = 1e-12


@dataclass(frozen=True)
class Fit:
    """Configuration for one variant of a linear model.

    The fit minimizes the sum of squared errors plus ``penalty`` times the squared non-intercept
    weights, excluding the features in ``without`` and the rows of fold ``hold_out``. If
    ``centred``, each category's effects are constrained to have zero mean over the rows.
    """

    penalty: float = 0.0
    without: tuple[str, ...] = ()
    hold_out: int | None = None
    centred: bool = False

    def trained_folds(self, num_folds: int) -> list[int]:
        """Return the training folds."""
        return [fold for fold in range(num_folds) if fold != self.hold_out]

    def scored_folds(self, num_folds: int) -> list[int]:
        """Return the evaluation folds: the held-out fold if set, otherwise all folds."""
        return list(range(num_folds)) if self.hold_out is None else [self.hold_out]


class Solution(NamedTuple):
    """A fit's weights excluding the largest category, plus back-substitution coefficients for it.

    A code's weight in that category is the dot product of ``pull`` and the code's cross-products,
    divided by its penalized row count.
    """

    fit: Fit
    weights: np.ndarray
    pull: np.ndarray

    @property
    def residual(self) -> np.ndarray:
        """The coefficient vector of the residual: the label minus the fit from ``weights``."""
        return (np.arange(len(self.weights)) == LABEL) - self.weights
