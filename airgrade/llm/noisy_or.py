"""Multiple-instance logistic regression: a bag is positive if any of its instances is positive."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 300
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Bags:
    """Labelled bags of instances with sparse binary features.

    Instance ``instance[i]`` has feature ``feature[i]``, and instance ``j`` is in bag ``bag[j]``.
    Instances with no features are not stored but are counted in ``size``.
    """

    label: np.ndarray
    size: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray


def hazard(logits: np.ndarray) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)``, which are additive over a bag under noisy-OR."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def prior_logits(bias: float, bag_sizes: np.ndarray) -> np.ndarray:
    """Return the logit of a featureless instance in each bag.

    Logits are normalized by bag size so that size alone does not raise a bag's probability.
    """
    return bias - np.log(np.maximum(bag_sizes, 1))


def fit(bags: Bags, l1: np.ndarray, l2: float) -> tuple[np.ndarray, float, float]:
    """Fit the model and return the feature weights, instance bias and noisy-OR leak logit.

    Uses projected Adam to maximize the bag log-likelihood, with per-feature L1 penalties ``l1`` and
    L2 penalty ``l2``. Weights are constrained to be non-negative, so no feature can offset positive
    evidence elsewhere in a bag. The leak lets a bag be positive without a positive instance.
    """
    n_features = len(l1)
    n_instances = len(bags.bag)
    n_bags = len(bags.label)
    n_empty = bags.size - np.bincount(bags.bag, minlength=n_bags)
    parameters = np.concatenate([np.zeros(n_features), [-3.0, -4.0]])
    lower_bounds = np.concatenate([np.zeros(n_features), [-9.0, -12.0]])
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        prior = prior_logits(bias, bags.size)
        logits = prior[bags.bag] + np.bincount(
            bags.instance, weights[bags.feature], n_instances
        )
        hazards = hazard(logits)
        bag_hazard = (
            np.bincount(bags.bag, hazards, n_bags)
            + n_empty * hazard(prior)
            + hazard(leak)
        )
        bag_grad = np.where(bags.label, 1 - 1 / probability(bag_hazard), 1.0)
        instance_grad = bag_grad[bags.bag] * probability(hazards)
        weight_grad = np.bincount(
            bags.feature, instance_grad[bags.instance], n_features
        )
        bias_grad = (
            instance_grad.sum()
            + (bag_grad * n_empty * probability(hazard(prior))).sum()
        )
        leak_grad = bag_grad.sum() * probability(hazard(leak))
        gradient = np.concatenate(
            [weight_grad + l1 + 2 * l2 * weights, [bias_grad, leak_grad]]
        )

        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        learning_rate = _LEARNING_RATE * (1 - step / (STEPS + 1))
        parameters = np.maximum(parameters - learning_rate * direction, lower_bounds)
    return parameters[:-2], float(parameters[-2]), float(parameters[-1])
