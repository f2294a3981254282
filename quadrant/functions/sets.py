"""Union-find on NumPy arrays."""

import numpy as np


def union_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``(a, b)`` pair. Input and output ``labels`` give the lowest index in each set."""
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
