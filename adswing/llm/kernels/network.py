"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 16, 200)


@dataclass(frozen=True)
class Network:
    """A binary classifier with mean-centred inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(
            (inputs - self.centre) @ self.hidden_weights + self.hidden_bias, 0
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds."""
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, targets: np.ndarray, units: int) -> Network:
    """Train a network on all rows and fit its temperature on out-of-fold predictions."""
    fold_ids = np.arange(len(targets)) % _FOLDS
    out_of_fold_logits = np.zeros(len(targets))
    for held_out in range(_FOLDS):
        network = _train(
            inputs[fold_ids != held_out], targets[fold_ids != held_out], units
        )
        out_of_fold_logits[fold_ids == held_out] = network.logits(
            inputs[fold_ids == held_out]
        )
    return replace(
        _train(inputs, targets, units),
        temperature=fit_temperature(out_of_fold_logits, targets),
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing prevents divergence if no row is misclassified."""
    smoothed = (targets * len(targets) + 1) / (len(targets) + 2)
    losses = [
        (np.logaddexp(0, logits / temp) - smoothed * logits / temp).sum()
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(inputs: np.ndarray, targets: np.ndarray, units: int) -> Network:
    """Minimise the log loss with Adam. With no training rows, the network always predicts 0.5."""
    rng = np.random.default_rng(0)
    input_dim = inputs.shape[1]
    parameters = (
        rng.normal(0, input_dim**-0.5, (input_dim, units)),
        np.zeros(units),
        np.zeros(units),
        np.zeros(1),
    )
    network = Network(
        inputs.sum(axis=0, dtype=np.float64) / max(len(inputs), 1), *parameters
    )
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, _STEPS + 1 if len(inputs) else 0):
        batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _gradients(network, inputs[batch_indices], targets[batch_indices])
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _gradients(
    network: Network, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    hidden = network.hidden(inputs)
    logit_grads = (
        _sigmoid(hidden @ network.output_weights + network.output_bias) - targets
    ) / len(targets)
    hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
    return (
        (inputs - network.centre).T @ hidden_grads
        + _WEIGHT_DECAY * network.hidden_weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + _WEIGHT_DECAY * network.output_weights,
        logit_grads.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
