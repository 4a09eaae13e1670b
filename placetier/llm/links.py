"""Links that are enough to join what all found pairs would join."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (a, b) of numbers below ``n``, fewer than ``n`` that connect the same groups.

    In each round every group that has a pair with a lower one joins it; pairs within a
    group are then dropped. Nothing here takes a step of Python for each pair.
    """
    group, kept = np.arange(n), [np.zeros((2, 0), "i8")]
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        joining, first = np.unique(high, return_index=True)
        kept.append(np.array([a[first], b[first]]))
        root = np.arange(n)
        root[joining] = low[first]
        while (root[root] != root).any():
            root = root[root]
        group = root[group]
    return tuple(np.concatenate(kept, axis=1))
