"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

import json
import math
from dataclasses import dataclass

import numpy as np

_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for `trees` complete trees of `depth` levels, with `bins` bins per feature.

    Bins are quantile-based. `ridge` is the L2 penalty on leaf values, and `min_curvature` is the
    minimum Hessian sum in each child of a split. Each tree samples a random `feature_share` of the
    features, so that no single feature dominates.
    """

    trees: int = 100
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    ridge: float = 1.0
    min_curvature: float = 0.25
    feature_share: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees, one per row, in heap order: the children of node n are 2n + 1 and 2n + 2.

    A sample goes right if its `feature` exceeds the `threshold`, which is infinite for nodes that
    don't split. The log-odds of class 1 is `bias` plus the sum of the `leaves` reached.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorized across rows and trees."""
        num_trees, num_internal = self.feature.shape
        tree_idx, log_odds = np.arange(num_trees), []
        for batch in np.split(
            features, range(_ROW_BATCH_SIZE, len(features), _ROW_BATCH_SIZE)
        ):
            node_idx = np.zeros((len(batch), num_trees), np.int64)
            for _ in range(num_internal.bit_length()):
                values = np.take_along_axis(
                    batch, self.feature[tree_idx, node_idx], axis=1
                )
                node_idx = (
                    2 * node_idx + 1 + (values > self.threshold[tree_idx, node_idx])
                )
            log_odds.append(
                self.bias + self.leaves[tree_idx, node_idx - num_internal].sum(axis=1)
            )
        return _sigmoid(np.concatenate(log_odds))

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        fields = json.loads(text)
        return cls(
            fields.pop("bias"),
            **{name: np.array(rows) for name, rows in fields.items()}
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. A model fit on no rows predicts 0.5."""
    edges = np.array([_bin_edges(column, config.bins) for column in features.T])
    binned = np.array(
        [np.searchsorted(bins, column) for bins, column in zip(edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, trees = np.full(len(labels), bias), []
    rng = np.random.default_rng(config.seed)
    for _ in range(config.trees):
        sampled = rng.permutation(len(binned))[
            : math.ceil(config.feature_share * len(binned))
        ]
        probabilities = _sigmoid(log_odds)
        split_features, split_bins, leaves, leaf_idx = _grow_tree(
            binned[sampled],
            probabilities - labels,
            probabilities * (1 - probabilities),
            config,
        )
        log_odds += leaves[leaf_idx]
        trees.append(
            (
                sampled[split_features],
                edges[sampled[split_features], split_bins],
                leaves,
            )
        )
    return BoostedTrees(bias, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values and padded with infinity."""
    edges = np.full(num_bins, np.inf)
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    idx = np.unique(
        np.searchsorted(
            counts.cumsum(), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    idx = idx[idx < len(distinct) - 1]
    edges[: len(idx)] = (distinct[idx] + distinct[idx + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return split features and bins, leaf values and each row's leaf."""
    bins = config.bins
    row_idx = np.arange(len(gradient))
    node_idx, split_features, split_bins = np.zeros(len(row_idx), np.int64), [], []
    for level in range(config.depth):
        # Cumulative histograms by node, feature and bin give the left-child totals of each split.
        left_gradient, left_hessian = [
            np.array(
                [
                    np.bincount(node_idx * bins + col, weights, bins << level)
                    for col in binned
                ]
            )
            .reshape(len(binned), -1, bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
            for weights in (gradient, hessian)
        ]
        right_gradient = left_gradient[..., -1:] - left_gradient
        right_hessian = left_hessian[..., -1:] - left_hessian
        left_score = left_gradient**2 / (left_hessian + config.ridge)
        gain = (
            left_score
            + right_gradient**2 / (right_hessian + config.ridge)
            - left_score[..., -1:]
        )
        gain[np.minimum(left_hessian, right_hessian) < config.min_curvature] = 0
        gain = gain.reshape(len(gain), -1)
        best_feature, best_bin = np.divmod(gain.argmax(axis=1), bins)
        best_bin[gain.max(axis=1) <= 0] = bins - 1
        node_idx = 2 * node_idx + (
            binned[best_feature[node_idx], row_idx] > best_bin[node_idx]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    totals = [
        np.bincount(node_idx, weights, 1 << config.depth)
        for weights in (gradient, hessian)
    ]
    leaves = -config.learning_rate * totals[0] / (totals[1] + config.ridge)
    return np.concatenate(split_features), np.concatenate(split_bins), leaves, node_idx
