"""Ordering the suffixes of a sequence of symbols."""

from __future__ import annotations

import numpy as np


def packed(symbols: np.ndarray, count: int, bits: int) -> np.ndarray:
    """The ``count`` symbols of ``bits`` bits from each place on, as one number."""
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(count, np.int64)])
    value = padded[:n].copy()
    for k in range(1, count):
        value = (value << bits) | padded[k : k + n]
    return value


def suffix_order(symbols: np.ndarray, depth: int, bits: int = 9) -> np.ndarray:
    """Places of a sequence whose last symbol is its only 0, ordered by ``depth`` symbols or more."""
    n, known = len(symbols), 63 // bits
    value = packed(symbols, known, bits)
    while True:
        order = np.argsort(value)
        ranked = value[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if known >= depth or rank[order[-1]] == n:
            return order
        after = np.zeros(n, np.int64)
        after[: max(0, n - known)] = rank[known:]
        value = rank * (n + 1) + after
        known *= 2
