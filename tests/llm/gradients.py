"""Check a network's analytical gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients_match(network, inputs, labels):
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    rng = np.random.default_rng(0)

    def compute_loss():
        logits = network.margins(*inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(*inputs, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        loss_plus = compute_loss()
        network.weights[name] -= 2 * perturbation
        loss_minus = compute_loss()
        network.weights[name] += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=1e-14
        ), name
