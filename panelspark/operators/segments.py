"""Optimal cutting of a short series into level stretches."""

from __future__ import annotations

import numpy as np


def level_segments(values: np.ndarray, penalty: float) -> list[int]:
    """First positions of the segments with the least squared error plus penalty per segment.

    Every way of cutting is considered: the best cut up to a point extends the best cut
    up to an earlier one. Work grows with the square of the length.
    """
    x = np.asarray(values, float)
    x = x - x.mean()  # keeps the squares small, so that equal shapes are cut equally
    n = len(x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        starts = np.arange(end)
        error = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = best[:end] + np.maximum(error, 0.0) + penalty
        cut[end] = np.argmin(total)
        best[end] = total[cut[end]]
    starts, end = [], n
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]
