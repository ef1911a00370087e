"""Fitting a feed-forward network with sigmoid layers by L-BFGS.

Each step is one pass in which every partition adds up loss and gradient with NumPy; only one number per weight reaches
the driver.  Weights are laid out as in `pyspark.ml`: for each layer its matrix by input, then its bias.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark import RDD, StorageLevel

#: Rows that pass through the network at once; bounds what a task holds beside its block.
ROWS = 2_048

#: Steps that shape the search direction, and steps over which the loss must still fall.
CORRECTIONS, PATIENCE = 10, 10


def _matrices(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    found, at = [], 0
    for n, m in zip(layers, layers[1:]):
        found.append((weights[at : at + n * m].reshape(n, m), weights[at + n * m : at + n * m + m]))
        at += n * m + m
    return found


def loss_and_gradient(blocks: Iterator[np.ndarray], weights: np.ndarray, layers: Sequence[int]) -> np.ndarray:
    """The summed cross-entropy of two outputs, then its gradient; a block's last line is the label.

    Hidden values are kept as h = tanh(z / 2), which NumPy finds faster than the sigmoid (1 + h) / 2; the weights after
    them are scaled to match.
    """
    total = np.zeros(len(weights) + 1)
    into = _matrices(total[1:], layers)
    matrices = _matrices(weights, layers)
    scaled = [matrices[0], *[(w / 2, b + w.sum(axis=0) / 2) for w, b in matrices[1:]]]
    hidden = [((w / 2).astype(np.float32), (b / 2).astype(np.float32)) for w, b in scaled[:-1]]
    w, b = scaled[-1]
    last, bias = (w[:, 1] - w[:, 0]).astype(np.float32), b[1] - b[0]
    back = [np.ascontiguousarray(w.T / 4, np.float32) for w, _ in matrices[1:-1]] + [last / 2]
    for block in blocks:
        for at in range(0, block.shape[1], ROWS):
            part = block[:, at : at + ROWS]
            values = [part[:-1].T]
            for w, b in hidden:
                z = values[-1] @ w
                z += b
                values.append(np.tanh(z, out=z))
            margin = (values[-1] @ last).astype(float) + bias
            fraud = part[-1] > 0
            total[0] += np.logaddexp(0.0, np.where(fraud, -margin, margin)).sum()
            error = ((1.0 + np.tanh(margin / 2)) / 2 - fraud).astype(np.float32)
            delta = np.stack([-error, error], axis=1)
            for i in range(len(hidden), -1, -1):
                sums = delta.sum(axis=0)
                products = values[i].T @ delta
                into[i][0][...] += (products + sums) / 2 if i else products
                into[i][1][...] += sums
                if i:
                    delta = np.multiply.outer(error, back[-1]) if i == len(hidden) else delta @ back[i - 1]
                    slope = values[i]
                    slope *= slope
                    np.subtract(1, slope, out=slope)
                    delta *= slope
    return total


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The quasi-Newton direction by the two-loop recursion over (step, change of gradient) pairs."""
    q, shares = -gradient, []
    for s, y in reversed(steps):
        shares.append(s @ q / (s @ y))
        q = q - shares[-1] * y
    if steps:
        s, y = steps[-1]
        q = q * (s @ y / (y @ y))
    for (s, y), share in zip(steps, reversed(shares)):
        q = q + s * (share - y @ q / (s @ y))
    return q


def minimise(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS with steps that meet the weak Wolfe conditions.

    Ends after `max_iter` steps, or when the last ten lowered the value by less than `tol` times the first value, or the
    gradient is as small beside the value.
    """
    value, gradient = f(x)
    first, recent, steps = value, [value], []
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(tol * abs(value), 1e-8):
            break
        towards = _direction(gradient, steps)
        slope = gradient @ towards
        low, high, t = 0.0, np.inf, 1.0 if steps else min(1.0, 1.0 / np.linalg.norm(gradient))
        for _ in range(20):
            new_value, new_gradient = f(x + t * towards)
            if not new_value <= value + 1e-4 * t * slope:
                high = t
            elif new_gradient @ towards < 0.9 * slope:
                low = t
            else:
                break
            t = (low + high) / 2 if high < np.inf else 2 * t
        if not new_value < value:
            break
        change = new_gradient - gradient
        if change @ towards > 0:
            steps = [*steps, (t * towards, change)][-CORRECTIONS:]
        x, value, gradient = x + t * towards, new_value, new_gradient
        recent = [*recent, value][-PATIENCE - 1 :]
        if len(recent) > PATIENCE and recent[0] - value <= tol * abs(first):
            break
    return x


def fit_network(blocks: RDD, n_rows: int, layers: Sequence[int], start: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Weights that minimise the mean cross-entropy over blocks of rows (see `row_blocks`), from `start`."""
    kept = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        parts = kept.mapPartitions(lambda b: [loss_and_gradient(b, weights, layers)]).collect()
        # Added in the order of the partitions.
        total = np.sum(parts, axis=0) / n_rows
        return float(total[0]), total[1:]

    weights = minimise(mean_loss, np.asarray(start, float), max_iter, tol)
    kept.unpersist()
    return weights
