"""Sparse logistic regression for a bounded sample of examples."""

from dataclasses import dataclass, replace

import numpy as np

from quarterbook.llm.arrays import sizes_to_offsets, segment_sums

# A fit runs MAX_ITERATIONS gradient steps per working set of features and selects that set MAX_WORKING_SETS times.
MAX_ITERATIONS = 60
MAX_WORKING_SETS = 10
NEW_FEATURES_PER_ROUND = 200
RIDGE = 0.1

# Target of an extra pseudo-example with no features, which keeps the fitted bias finite for any data.
PRIOR = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray,
    offsets: np.ndarray,
    scales: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log loss + ``penalty`` * (L1 norm + ``RIDGE`` * squared norm / 2).

    Example ``i`` represents ``sample_weights[i]`` identical examples. Its feature indices are
    ``features[offsets[i]:offsets[i + 1]]``, and each feature takes its value from ``scales``. Most weights stay
    zero, so only a working set is optimized: the nonzero weights plus the few with the largest scaled gradients.
    """
    targets_and_weights = np.append(targets, PRIOR), np.append(sample_weights, 1)
    problem = _Problem(
        features, np.append(offsets, offsets[-1]), scales, *targets_and_weights, penalty
    )
    params = np.zeros(len(scales) + 1)
    for _ in range(MAX_WORKING_SETS):
        _, gradient, curvature = problem.expand_at(params)
        is_active = params[:-1] != 0
        violations = np.where(
            is_active, 0, (np.abs(gradient[:-1]) - penalty) / np.sqrt(curvature[:-1])
        )
        candidates = np.argsort(-violations, kind="stable")[:NEW_FEATURES_PER_ROUND]
        is_active[candidates[violations[candidates] > 0]] = True
        param_mask = np.append(is_active, True)
        params[param_mask] = problem.restricted_to(is_active).descend_from(
            params[param_mask]
        )
    return params[:-1], float(params[-1])


@dataclass(frozen=True)
class _Problem:
    """Training examples and regularization strength. A parameter vector holds all weights followed by the bias."""

    features: np.ndarray
    bounds: np.ndarray
    scales: np.ndarray
    targets: np.ndarray
    repeats: np.ndarray
    penalty: float

    def restricted_to(self, is_active: np.ndarray) -> "_Problem":
        mask = is_active[self.features]
        features = (np.cumsum(is_active) - 1)[self.features[mask]]
        offsets = sizes_to_offsets(segment_sums(mask, self.bounds))
        return replace(
            self, features=features, bounds=offsets, scales=self.scales[is_active]
        )

    def descend_from(self, params: np.ndarray) -> np.ndarray:
        """Run accelerated proximal gradient descent with backtracking, scaling each weight's step by its curvature."""
        penalties = np.append(np.full(len(self.scales), self.penalty), 0)
        lookahead = params
        step_size = 1.0
        momentum_steps = 0
        for _ in range(MAX_ITERATIONS):
            loss, gradient, curvature = self.expand_at(lookahead)
            while True:
                updated = lookahead - step_size * gradient / curvature
                candidate = np.sign(updated) * np.maximum(
                    np.abs(updated) - step_size * penalties / curvature, 0
                )
                delta = candidate - lookahead
                loss_bound = (
                    loss + gradient @ delta + curvature @ delta**2 / (2 * step_size)
                )
                if self._loss(candidate, self._margins(candidate)) <= loss_bound + 1e-9:
                    break
                step_size /= 2
            momentum_steps = (
                momentum_steps + 1
                if (curvature * delta) @ (candidate - params) > 0
                else 0
            )
            params, lookahead = candidate, candidate + momentum_steps / (
                momentum_steps + 3
            ) * (candidate - params)
            step_size = min(step_size * 1.1, 1.0)
        return params

    def expand_at(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss without its L1 term, its gradient, and its per-parameter curvature."""
        margins = self._margins(params)
        predicted = sigmoid(margins)
        gradient = self._per_axis(
            self.repeats * (predicted - self.targets), self.scales
        )
        gradient[:-1] += RIDGE * self.penalty * params[:-1]
        curvature = (
            self._per_axis(self.repeats * predicted * (1 - predicted), self.scales**2)
            + RIDGE
        )
        return self._loss(params, margins), gradient, curvature

    def _margins(self, params: np.ndarray) -> np.ndarray:
        return params[-1] + segment_sums(
            (params[:-1] * self.scales)[self.features], self.bounds, float
        )

    def _loss(self, params: np.ndarray, margins: np.ndarray) -> float:
        log_loss = self.repeats @ (np.logaddexp(0, margins) - self.targets * margins)
        return log_loss + RIDGE / 2 * self.penalty * (params[:-1] @ params[:-1])

    def _per_axis(self, per_example: np.ndarray, factors: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self.features,
            np.repeat(per_example, np.diff(self.bounds)),
            len(self.scales),
        )
        return np.append(factors * sums, per_example.sum())
