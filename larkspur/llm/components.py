"""Groups of linked rows within a task."""

from __future__ import annotations

import numpy as np


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; every position's root is the lowest of its group."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(above := roots[roots], roots):
            roots = above
