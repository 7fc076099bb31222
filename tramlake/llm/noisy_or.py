"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is positive."""

from typing import NamedTuple

import numpy as np

from tramlake.llm.optimiser import Adam

_L1, _L2 = 0.1, 0.2


class Bags(NamedTuple):
    """Sparse instance features in COO format, as ``(instance[e], feature[e])``. Instance ``i`` is in ``bag[i]``.

    ``sizes`` counts all instances in each bag, including those without features, which are never positive.
    """

    instance: np.ndarray
    feature: np.ndarray
    bag: np.ndarray
    sizes: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class NoisyOr(NamedTuple):
    """Instance-level logistic model. ``prior`` holds the intercept and the coefficient of the log bag size.

    That coefficient down-weights spurious features in large bags. ``leak`` is the logit of a bag being positive
    for a reason not captured by any feature.
    """

    weights: np.ndarray
    prior: np.ndarray
    leak: np.ndarray

    def logits(self, bags: Bags) -> np.ndarray:
        feature_scores = np.bincount(
            bags.instance, self.weights[bags.feature], len(bags.bag)
        )
        return (
            feature_scores
            + self.prior[0]
            + self.prior[1] * np.log(bags.sizes[bags.bag])
        )

    def hazards(self, bags: Bags, logits: np.ndarray) -> np.ndarray:
        """Return ``-log P(bag is negative)`` for each bag."""
        return np.bincount(
            bags.bag, np.logaddexp(0, logits), len(bags.sizes)
        ) + np.logaddexp(0, self.leak)

    def chances(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities per bag and per instance."""
        logits = self.logits(bags)
        return -np.expm1(-self.hazards(bags, logits)), sigmoid(logits)


def fit_noisy_or(
    bags: Bags, labels: np.ndarray, prior_weights: np.ndarray, steps: int = 400
) -> NoisyOr:
    """Maximise the likelihood of the bag labels with sparse, non-negative weights.

    Weights are regularised towards ``prior_weights``. Otherwise one strong instance would explain away the rest
    of its bag, and a feature that mostly co-occurs with others would get no weight of its own.
    """
    model = NoisyOr(
        np.full(len(prior_weights), 0.5), np.array([-4.0, 0.0]), np.array([-4.0])
    )
    optimiser = Adam(model, rate=0.15, steps=steps)
    log_sizes = np.log(bags.sizes[bags.bag])
    for _ in range(steps):
        logits = model.logits(bags)
        hazards = model.hazards(bags, logits)
        grad_hazards = np.where(labels, np.exp(-hazards) / np.expm1(-hazards), 1)
        grad_logits = grad_hazards[bags.bag] * sigmoid(logits)
        grad_penalty = _L1 + _L2 * (model.weights - prior_weights)
        grad_weights = (
            np.bincount(bags.feature, grad_logits[bags.instance], len(prior_weights))
            + grad_penalty
        )
        grad_prior = np.array([grad_logits.sum(), grad_logits @ log_sizes])
        optimiser.step(
            [grad_weights, grad_prior, grad_hazards.sum() * sigmoid(model.leak)]
        )
        np.maximum(model.weights, 0, out=model.weights)
    return model
