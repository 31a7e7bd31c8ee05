"""Vectorised digamma and log-gamma for NumPy arrays.

Spark SQL has neither function, and SciPy is not assumed on executors, so the
variational inference batches use these.  Both shift the argument up by six
with the recurrences psi(x) = psi(x + 1) - 1/x and lnG(x) = lnG(x + 1) - ln x,
then apply the asymptotic (Stirling) series, accurate to about 1e-10 for
positive arguments.

Older scoring code takes the log-gamma series at the argument before the
shift; ``lgamma(x, unshifted=True)`` gives its values.  Outside their domain
both return NaN.
"""

from __future__ import annotations

import numpy as np

_HALF_LOG_2PI = 0.5 * np.log(2.0 * np.pi)


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    shift = np.zeros_like(x)
    y = x.copy()
    for _ in range(6):
        shift += 1.0 / y
        y += 1.0
    p = 1.0 / (y * y)
    series = (((p / 240.0 - 1.0 / 252.0) * p + 1.0 / 120.0) * p - 1.0 / 12.0) * p
    return np.log(y) - 0.5 / y + series - shift


def lgamma(x: np.ndarray, unshifted: bool = False) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    logprod = np.zeros_like(x)
    y = x.copy()
    for _ in range(6):
        logprod += np.log(y)
        y += 1.0
    z = 1.0 / np.square(x if unshifted else y)
    series = (((-z / 1680.0 + 1.0 / 1260.0) * z - 1.0 / 360.0) * z + 1.0 / 12.0) / y
    return (y - 0.5) * np.log(y) - y + _HALF_LOG_2PI + series - logprod

