"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008).

Anomalies take fewer random splits to isolate than normal points.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order, one tree per array row.

    Nodes that do not split have an infinite threshold, which routes every point to the left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    typical_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 200,
        max_samples: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample, which must have at least two points."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        max_depth = math.ceil(math.log2(sample_size))
        num_internal_nodes = 2**max_depth - 1
        features = np.zeros((num_trees, num_internal_nodes), np.int64)
        thresholds = np.full((num_trees, num_internal_nodes), np.inf)
        path_lengths = np.zeros((num_trees, num_internal_nodes + 1))

        def build_subtree(
            tree: int, node: int, samples: np.ndarray, num_splits: int
        ) -> None:
            if node >= num_internal_nodes:
                path_lengths[tree, node - num_internal_nodes] = (
                    num_splits + average_path_length(len(samples))
                )
                return
            min_values = samples.min(axis=0)
            max_values = samples.max(axis=0)
            splittable_features = np.flatnonzero(min_values < max_values)
            if not len(splittable_features):
                build_subtree(tree, 2 * node + 1, samples, num_splits)
                return
            feature = splittable_features[rng.integers(len(splittable_features))]
            max_threshold = np.nextafter(max_values[feature], -np.inf)
            threshold = rng.uniform(min_values[feature], max_threshold)
            features[tree, node], thresholds[tree, node] = feature, threshold
            right_mask = samples[:, feature] > threshold
            build_subtree(tree, 2 * node + 1, samples[~right_mask], num_splits + 1)
            build_subtree(tree, 2 * node + 2, samples[right_mask], num_splits + 1)

        for tree in range(num_trees):
            build_subtree(tree, 0, rng.choice(points, sample_size, replace=False), 0)
        return cls(features, thresholds, path_lengths, average_path_length(sample_size))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score in [0, 1]: about 0.5 if normal, higher if anomalous."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        point_idx = np.arange(len(points))[:, None]
        nodes = np.zeros((len(points), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            right_mask = (
                points[point_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + right_mask
        path_lengths = self.path_lengths[tree_idx, nodes - num_internal_nodes]
        return 2 ** (-path_lengths.mean(axis=1) / self.typical_length)


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))
