"""A linear-chain conditional random field (CRF) with good/bad labels (Lafferty et al., 2001).

A label sequence scores the sum of the emission scores at its good positions, minus a fixed cost per
label switch. Sequences are concatenated into one array and processed as a batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallymill.llm.arrays import start_offsets

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ChainField:
    """A binary linear-chain CRF, defined by its feature weights and label switch cost."""

    weights: np.ndarray
    switch_cost: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each position is good, given its full sequence."""
        emissions = features @ self.weights
        forward, backward = self._beliefs(emissions, lengths)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (switch cost last)."""
        emissions = features @ self.weights
        forward, backward = self._beliefs(emissions, lengths)
        has_next = np.ones(len(labels), bool)
        has_next[np.cumsum(lengths) - 1] = False
        log_partition = np.logaddexp(0, forward - self.switch_cost * has_next).sum()

        edges = np.flatnonzero(has_next)
        left, right = forward[edges], backward[edges + 1]
        switch_log_odds = (
            np.logaddexp(left, right) - self.switch_cost - np.logaddexp(0, left + right)
        )
        num_switches = np.count_nonzero(labels[edges] != labels[edges + 1])
        errors = _sigmoid(forward + backward - emissions) - labels
        gradient = np.append(
            errors @ features, num_switches - _sigmoid(switch_log_odds).sum()
        )
        return (
            log_partition - emissions @ labels + self.switch_cost * num_switches,
            gradient,
        )

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> "ChainField":
        """Fit a new CRF by MAP estimation, with a Gaussian prior centred on this model."""
        prior = np.append(self.weights, self.switch_cost)
        scale = 1 / len(labels)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = ChainField(params[:-1], params[-1]).loss(
                features, labels, lengths
            )
            l2_gradient = penalty * (params - prior)
            return scale * (loss + l2_gradient @ (params - prior) / 2), scale * (
                gradient + l2_gradient
            )

        best_params = _minimise(objective, prior)
        return ChainField(best_params[:-1], float(best_params[-1]))

    def _beliefs(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each position's log-odds given its prefix and its suffix."""
        return (
            self._sweep(emissions, lengths),
            self._sweep(emissions[::-1], lengths[::-1])[::-1],
        )

    def _sweep(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        beliefs = emissions.copy()
        starts = start_offsets(lengths)
        cost = self.switch_cost
        for step in range(1, lengths.max()):
            starts = starts[lengths > step]
            lengths = lengths[lengths > step]
            previous = beliefs[starts + step - 1]
            beliefs[starts + step] += np.logaddexp(previous, -cost) - np.logaddexp(
                previous - cost, 0
            )
        return beliefs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    value, gradient = objective(params)
    identity = inverse_hessian = np.eye(len(params))
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -(gradient @ step) < _TOLERANCE:
            break
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) <= 0:
            break
        update_matrix = identity - np.outer(step, gradient_delta) / curvature
        inverse_hessian = (
            update_matrix @ inverse_hessian @ update_matrix.T
            + np.outer(step, step) / curvature
        )
    return params
