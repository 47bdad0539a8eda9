"""A plain NumPy Lloyd's loop: the definition the Spark engine must reproduce."""

from __future__ import annotations

import math

import numpy as np


def lloyd(points: np.ndarray, centers: np.ndarray, tol: float, max_iter: int, dims: int | None = None):
    """Returns (centers, counts, iterations, converged, shifts)."""
    c = np.array(centers, dtype=np.float64)
    dd = points.shape[1] if dims is None else dims
    shifts = []
    counts = np.zeros(len(c), dtype=np.int64)
    it = 0
    converged = False
    while it < max_iter:
        it += 1
        d2 = np.zeros((len(points), len(c)))
        for i in range(dd):
            diff = points[:, i, None] - c[None, :, i]
            d2 += diff * diff
        a = np.argmin(d2, axis=1)
        new = c.copy()
        counts = np.bincount(a, minlength=len(c))
        for j in range(len(c)):
            if counts[j]:
                new[j] = points[a == j].sum(axis=0) / counts[j]
        shift = sum(math.sqrt(sum((c[j][i] - new[j][i]) ** 2 for i in range(dd))) for j in range(len(c)))
        shifts.append(shift)
        c = new
        if shift < tol:
            converged = True
            break
    return c, counts, it, converged, shifts
