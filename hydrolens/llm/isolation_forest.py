"""An isolation forest: how few random splits it takes to set a row apart."""

from __future__ import annotations

import numpy as np

TREES = 100
SAMPLE = 256
DEPTH = 8


def average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a binary search tree of n rows."""
    n = np.maximum(n, 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1.0)


class IsolationForest:
    """Trees kept as arrays in heap order: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.column = np.full((TREES, nodes), -1)
        self.cut = np.zeros((TREES, nodes))
        self.path = np.zeros((TREES, nodes))
        size = min(SAMPLE, len(rows))
        self.usual = float(average_path(np.array([size]))[0]) or 1.0
        for tree in range(TREES):
            self._grow(tree, 0, 0, rows[random.choice(len(rows), size, replace=False)], random)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == DEPTH or len(varied) == 0:
            self.path[tree, node] = depth + average_path(np.array([len(rows)]))[0]
            return
        column = random.choice(varied)
        cut = random.uniform(low[column], high[column])
        self.column[tree, node], self.cut[tree, node] = column, cut
        right = rows[:, column] >= cut
        self._grow(tree, 2 * node + 1, depth + 1, rows[~right], random)
        self._grow(tree, 2 * node + 2, depth + 1, rows[right], random)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 (deep among the rest) to 1 (set apart at once); about 0.5 is usual."""
        total = np.zeros(len(rows))
        for column, cut, path in zip(self.column, self.cut, self.path):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                inner = column[node] >= 0
                right = rows[np.arange(len(rows)), column[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += path[node]
        return 2.0 ** (-total / TREES / self.usual)
