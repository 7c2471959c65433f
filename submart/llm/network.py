"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1200
BATCH_ROWS = 96
LEARNING_RATE = 0.01
# Weight of the Gaussian prior (L2 penalty) relative to the summed loss, so its effect shrinks with more examples.
PRIOR_STRENGTH = 0.2
CALIBRATION_FOLDS = 4
# Soft-cap the logits so that a single outlier cannot dominate the temperature fit.
MAX_LOGIT = 8


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute soft-capped logits. Unlike matmul, `einsum` gives a row bit-identical results in any batch."""
        w1, b1, w2, b2 = self.weights
        hidden = np.einsum("rf,fh->rh", (features - self.centre) / self.scale, w1) + b1
        raw_logits = np.einsum("rh,h->r", np.maximum(hidden, 0), w2) + b2
        return MAX_LOGIT * np.tanh(raw_logits / MAX_LOGIT)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float = 1.0
) -> Network:
    """Deterministically fit a calibrated network to labels in [0, 1]. With no examples, every probability is 0.5.

    `feature_scales` sets each feature's standard deviation after scaling, and so how readily the network relies on it.
    The temperature is fitted on out-of-fold logits.
    """
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        is_train = folds != fold
        network = _train(features[is_train], labels[is_train], feature_scales)
        oof_logits[~is_train] = np.concatenate(
            [network.logits(x) for x in np.array_split(features[~is_train], 16)]
        )
    return replace(
        _train(features, labels, feature_scales),
        temperature=fit_temperature(oof_logits, labels),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss.

    Label smoothing prevents a few easy examples from driving the temperature towards zero.
    """
    if not logits.any():
        return 1.0
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    temperatures = np.geomspace(0.1, 10, 201)
    losses = [
        (np.logaddexp(0, logits / temp) - targets * logits / temp).sum()
        for temp in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _train(
    features: np.ndarray, labels: np.ndarray, feature_scales: np.ndarray | float
) -> Network:
    """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
    (num_examples, num_features), rng = features.shape, np.random.default_rng(0)
    w1 = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    b1 = np.zeros(HIDDEN_UNITS)
    w2, b2 = np.zeros(HIDDEN_UNITS), np.zeros(1)
    weights = (w1, b1, w2, b2)
    if not num_examples:
        return Network(np.zeros(num_features), np.ones(num_features), weights)
    centre = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-3) / feature_scales
    decay = PRIOR_STRENGTH / num_examples
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(num_examples, size=min(num_examples, BATCH_ROWS))
        inputs = (features[batch_indices] - centre) / scale
        hidden = np.maximum(inputs @ w1 + b1, 0)
        errors = (_sigmoid(hidden @ w2 + b2) - labels[batch_indices]) / len(
            batch_indices
        )
        hidden_grad = np.outer(errors, w2) * (hidden > 0)
        grads = (
            inputs.T @ hidden_grad + decay * w1,
            hidden_grad.sum(axis=0),
            errors @ hidden + decay * w2,
            errors.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, (first_moment, second_moment), grad in zip(weights, moments, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, weights)
