"""Isolation forest: rows that random splits set apart early are anomalous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _expected_path(rows: int) -> float:
    """Mean depth at which a random binary search tree of so many rows ends."""
    if rows <= 1:
        return 0.0
    return 2.0 * (np.log(rows - 1) + np.euler_gamma) - 2.0 * (rows - 1) / rows


@dataclass
class Tree:
    """Nodes in arrays; a leaf has itself as both children, and a path length."""

    feature: np.ndarray
    split: np.ndarray
    children: np.ndarray
    path: np.ndarray


class IsolationForest:
    def __init__(self, sample: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 0):
        """Grow each tree from its own draw of the rows of ``sample``."""
        rng = np.random.default_rng(seed)
        self.rows = max(2, min(rows_per_tree, len(sample)))
        self.depth = int(np.ceil(np.log2(self.rows)))
        self.trees = [self._grow(sample[rng.permutation(len(sample))[: self.rows]], rng) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> Tree:
        nodes: list[list[float]] = []

        def add(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, 0.0, at, at, depth + _expected_path(len(part))])
            varied = np.flatnonzero(part.min(axis=0) < part.max(axis=0)) if len(part) > 1 else []
            if depth < self.depth and len(varied):
                feature = int(rng.choice(varied))
                values = part[:, feature]
                split = rng.uniform(values.min(), values.max())
                low = values <= split
                nodes[at][:4] = [feature, split, add(part[low], depth + 1), add(part[~low], depth + 1)]
            return at

        add(rows, 0)
        feature, split, left, right, path = map(np.array, zip(*nodes))
        return Tree(feature.astype(int), split, np.stack([left, right], axis=1).astype(int), path)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; ordinary rows lie at a half or less."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), dtype=int)
            for _ in range(self.depth):
                at = tree.children[at, (rows[every, tree.feature[at]] > tree.split[at]).astype(int)]
            total += tree.path[at]
        return 2.0 ** (-total / len(self.trees) / _expected_path(self.rows))
