"""Small fits on the driver over bounded samples, by accelerated gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(slope: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rate: float | np.ndarray, steps: int) -> np.ndarray:
    """Follow ``slope`` downhill with momentum that restarts when it points uphill."""
    at, ahead, t = start, start, 1.0
    for _ in range(steps):
        down = slope(ahead)
        to = ahead - rate * down
        if np.vdot(down, to - at) > 0:
            t = 1.0
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = to + (t - 1) / t_next * (to - at)
        at, t = to, t_next
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
