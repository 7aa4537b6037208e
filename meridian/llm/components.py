"""Classes of linked rows: within one task, and over an edge table of any size."""

from __future__ import annotations

import numpy as np

from meridian.operators.components import connected_components

__all__ = ["connected_components", "merge_labels"]


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the classes of linked rows in place; every class ends with its smallest row index as its label."""
    while len(left):
        a, b = labels[left], labels[right]
        differ = a != b
        if not differ.any():
            break
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped
    return labels
