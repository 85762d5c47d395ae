"""A logistic curve that turns scores into probabilities."""

from __future__ import annotations

import numpy as np


def logistic_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve of labels (0 or 1) over scores, by Newton's method.

    The targets are drawn in a little from 0 and 1, so scores that separate the labels
    perfectly still give a finite slope. The slope is positive.
    """
    spread = scores.std() or 1.0
    x = np.c_[(scores - scores.mean()) / spread, np.ones(len(scores))]
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curved = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curved, x.T @ (p - target) + 1e-3 * line), -2, 2)
    slope = max(line[0], 1e-3) / spread
    return float(slope), float(scores.mean() - line[1] / slope)


def probability(score: float, slope: float, middle: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(slope * (score - middle), -30, 30))))
