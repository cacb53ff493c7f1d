"""Finite-difference checks for analytic gradients."""

import numpy as np
import pytest


def assert_gradients(weights, gradients, loss_fn):
    """Assert that each gradient matches a central difference of the loss in a random direction."""
    rng = np.random.default_rng(0)
    for name, weight in weights.items():
        step = 1e-6 * rng.standard_normal(weight.shape) * (gradients[name] != 0)
        weight += step
        loss_plus = loss_fn()
        weight -= 2 * step
        loss_minus = loss_fn()
        weight += step
        assert step.any(), name
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name
