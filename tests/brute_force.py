"""Brute-force reference implementations of the scores and models, used to verify the Spark jobs."""

from functools import cache

import numpy as np


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def sort_tokens(text: str) -> str:
    return " ".join(sorted(token for token in text.split(" ") if token))


def edit_score(first: str, second: str) -> float:
    pairs = [(first, second), (sort_tokens(first), sort_tokens(second))]
    pairs_with_length = [(max(len(a), len(b)), a, b) for a, b in pairs]
    return max(
        100 * (max_len - edit_distance(a, b)) / max_len
        for max_len, a, b in pairs_with_length
        if max_len
    )


@cache
def subsequence_ratio(first: str, second: str) -> float:
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second, 1):
            row.append(prev_row[j - 1] + 1 if a == b else max(prev_row[j], row[j - 1]))
    return 200 * row[-1] / (len(first) + len(second))


def partial_ratio(first: str, second: str) -> float:
    ratios = []
    for short, long in ((first, second), (second, first)):
        if len(short) <= len(long):
            starts = range(1 - len(short), len(long))
            ratios += [
                subsequence_ratio(short, long[max(0, s) : s + len(short)])
                for s in starts
            ]
    return max(ratios)


def weighted_score(first: str, second: str) -> float:
    a, b = (
        "".join(c if c.isalnum() else " " for c in text if c.isascii()).strip()
        for text in (first, second)
    )
    if not a or not b:
        return 0.0
    shared_tokens = set(a.split()) & set(b.split())
    length_ratio = max(len(a), len(b)) / min(len(a), len(b))
    if length_ratio < 1.5:
        shared_text = " ".join(sorted(shared_tokens))
        x, y = (
            f"{shared_text} {' '.join(sorted(set(t.split()) - shared_tokens))}".strip()
            for t in (a, b)
        )
        pairs = [
            (sort_tokens(a), sort_tokens(b)),
            (shared_text, x),
            (shared_text, y),
            (x, y),
        ]
        scores = [0.95 * subsequence_ratio(*pair) for pair in pairs]
    else:
        partial_scale = 0.6 if length_ratio > 8 else 0.9
        token_score = (
            100 if shared_tokens else partial_ratio(sort_tokens(a), sort_tokens(b))
        )
        scores = [
            partial_scale * partial_ratio(a, b),
            0.95 * partial_scale * token_score,
        ]
    return round(max(subsequence_ratio(a, b), *scores), 6)


def best_match(text, choices, scorer, threshold):
    """Return the first top-scoring choice and its score, or (None, None) if below the threshold."""
    scored = [(choice, scorer(text, choice)) for choice in choices]
    best = max(scored, key=lambda pair: pair[1], default=None)
    return best if best and best[1] >= threshold else (None, None)


def ridge_predictions(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return ridge predictions via least squares on centred data with a penalty row per weight."""
    has_label = ~np.isnan(y)
    x_mean = x[has_label].mean(axis=0)
    y_mean = y[has_label].mean()
    design = np.vstack([x[has_label] - x_mean, np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        design, np.append(y[has_label] - y_mean, np.zeros(x.shape[1]))
    )[0]
    return y_mean + (x - x_mean) @ weights


def logistic_probabilities(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit logistic regression using a fixed Hessian bound and return probabilities for all rows."""
    x = np.column_stack([np.ones(len(x)), x])
    x_train = x[~np.isnan(y)]
    y_train = y[~np.isnan(y)]
    sample_weight = 0.5 / np.where(y_train == 1, y_train.mean(), 1 - y_train.mean())
    inv_hessian_bound = np.linalg.inv(
        np.eye(x.shape[1]) + (x_train.T * sample_weight) @ x_train / 4
    )
    coefficients = np.zeros(x.shape[1])
    for _ in range(20_000):
        probabilities = 0.5 + 0.5 * np.tanh(x_train @ coefficients / 2)
        step = inv_hessian_bound @ (
            coefficients + x_train.T @ (sample_weight * (probabilities - y_train))
        )
        coefficients -= step
        if np.abs(step).max() < 1e-12:
            break
    return 0.5 + 0.5 * np.tanh(x @ coefficients / 2)
