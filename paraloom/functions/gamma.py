"""Log-gamma and digamma functions for positive NumPy arrays. NumPy provides neither.

Both use the recurrence relation to shift the argument to at least 6, where the asymptotic series is accurate to
about 1e-11.
"""

import math

import numpy as np

_SERIES_THRESHOLD = 6


def digamma(x: np.ndarray, lower_bound: float = 0.0) -> np.ndarray:
    """Compute digamma element-wise. A known ``lower_bound`` on ``x`` reduces the number of recurrence steps."""
    steps = max(0, math.ceil(_SERIES_THRESHOLD - lower_bound))
    y = x + steps
    z = 1 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    return np.log(y) - 0.5 / y - series - sum(1 / (x + step) for step in range(steps))


def log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + _SERIES_THRESHOLD
    z = 1 / (y * y)
    series = (1 / 12 - z * (1 / 360 - z * (1 / 1260 - z * (1 / 1680 - z / 1188)))) / y
    stirling = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series
    return stirling - sum(np.log(x + step) for step in range(_SERIES_THRESHOLD))
