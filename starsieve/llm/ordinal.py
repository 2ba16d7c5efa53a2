"""Fit a cumulative-link model: P(grade > k) = sigmoid(weights . x - thresholds[k])."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-7
# The L1 penalty is smoothed within this distance of zero.
_SMOOTHING = 0.05


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with L1-regularized weights.

    The first three arrays form a sparse matrix in COO format. ``labels`` gives each row's grade as
    0, 1, ..., and every grade must be present. Thresholds are parameterized as the first threshold
    and the logs of the gaps between them, which keeps them ordered.
    """
    class_counts = np.bincount(labels)

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            parameters, [feature_count, feature_count + 1]
        )
        return weights, np.concatenate((first_threshold, np.exp(log_gaps.clip(-30, 6))))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_parameters(parameters)
        bounds = np.array([-np.inf, *np.cumsum(increments), np.inf])
        gaps = increments[1:]
        scores = np.bincount(
            row_indices, values * weights[feature_indices], len(labels)
        )
        # A grade's probability factors into P(above lower bound), P(below upper bound) and a gap term.
        lower_loss = np.logaddexp(0, bounds[labels] - scores)
        upper_loss = np.logaddexp(0, scores - bounds[labels + 1])
        magnitudes = np.hypot(weights, _SMOOTHING)
        loss = (
            lower_loss.sum()
            + upper_loss.sum()
            - class_counts[1:-1] @ np.log(-np.expm1(-gaps))
        )

        prob_below = -np.expm1(-lower_loss)
        prob_above = -np.expm1(-upper_loss)
        weight_grad = np.bincount(
            feature_indices,
            values * (prob_above - prob_below)[row_indices],
            feature_count,
        )
        threshold_grad = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1]
        increment_grad[1:] = (
            increment_grad[1:] - class_counts[1:-1] / np.expm1(gaps)
        ) * gaps
        gradient = np.concatenate(
            (weight_grad + l1_penalty * weights / magnitudes, increment_grad)
        )
        return loss + l1_penalty * magnitudes.sum(), gradient

    cumulative_counts = np.cumsum(class_counts)[:-1]
    log_odds = np.log(cumulative_counts / (len(labels) - cumulative_counts))
    initial_parameters = np.concatenate(
        (np.zeros(feature_count), log_odds[:1], np.log(np.diff(log_odds)))
    )
    weights, increments = unpack_parameters(
        _minimize_lbfgs(loss_and_gradient, initial_parameters)
    )
    return weights, np.cumsum(increments)


def _minimize_lbfgs(objective: Callable, parameters: np.ndarray) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search (Nocedal 1980)."""
    history = deque(maxlen=10)
    loss, gradient = objective(parameters)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            step *= np.dot(*history[-1]) / np.sum(history[-1][1] ** 2)
        else:
            step /= max(np.linalg.norm(step), 1)
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta

        while -(gradient @ step) > _TOLERANCE * loss:
            new_loss, new_gradient = objective(parameters + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            return parameters
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
    return parameters
