"""Gradient-boosted trees with logistic loss, fitted on a small sample and run as an expression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, when

TREES, DEPTH, LEARNING_RATE = 40, 5, 0.4
_SPLITS_PER_FEATURE = 24
_RIDGE, _MIN_GAIN = 1.0, 0.5


class TreeNode(NamedTuple):
    """Goes on to node `low` if the feature is at most `cut`, else to `high`. A leaf stays put."""

    feature: int
    cut: float
    low: int
    high: int
    value: float


@dataclass(frozen=True)
class BoostedTrees:
    nodes: list[TreeNode]
    roots: list[int]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """The log odds of each row of a matrix."""
        feature, cut, low, high, value = map(np.array, zip(*self.nodes))
        at = np.tile(self.roots, (len(features), 1))
        for _ in range(DEPTH):
            goes_low = np.take_along_axis(features, feature[at], axis=1) <= cut[at]
            at = np.where(goes_low, low[at], high[at])
        return value[at].sum(axis=1)

    def margin(self, features: Column) -> Column:
        """The log odds of an array of features."""
        feature, cut, low, high, value = (
            lit(np.array(part)) for part in zip(*self.nodes)
        )

        def descend(at: Column, _: Column) -> Column:
            return when(features[feature[at]] <= cut[at], low[at]).otherwise(high[at])

        def add_tree(total: Column, root: Column) -> Column:
            return total + value[aggregate(lit(np.arange(DEPTH)), root, descend)]

        return aggregate(lit(np.array(self.roots)), lit(0.0), add_tree)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Add trees one by one, each a Newton step on the loss that the others leave.

    Splits are found from histograms. A matrix product per node would do too, but its threads wait
    for each other, which stalls the fit on a machine whose cores are busy.
    """
    levels = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
    cuts = [
        np.quantile(np.unique(values), levels, method="lower") for values in features.T
    ]
    bins = np.column_stack(list(map(np.searchsorted, cuts, features.T)))
    nodes, margins = [], np.zeros(len(labels))

    def grow(rows: np.ndarray, slopes: np.ndarray, depth: int) -> int:
        """Add a subtree for `rows`, whose residuals and curvatures are the rows of `slopes`."""
        total = slopes.sum(axis=1)
        if depth:
            low = _compute_cumulative_histograms(bins[rows], slopes)
            gains = (
                _compute_split_score(low)
                + _compute_split_score(total[:, None, None] - low)
                - _compute_split_score(total)
            )
            if gains.max() > _MIN_GAIN:
                feature, cut = divmod(int(gains.round(6).argmax()), _SPLITS_PER_FEATURE)
                sides = bins[rows, feature] <= cut, bins[rows, feature] > cut
                children = [
                    grow(rows[side], slopes[:, side], depth - 1) for side in sides
                ]
                nodes.append(
                    TreeNode(feature, float(cuts[feature][cut]), *children, 0.0)
                )
                return len(nodes) - 1
        value = LEARNING_RATE * float(total[0] / (total[1] + _RIDGE))
        margins[rows] += value
        nodes.append(TreeNode(0, 0.0, len(nodes), len(nodes), value))
        return len(nodes) - 1

    roots = []
    for _ in range(TREES):
        chances = sigmoid(margins)
        slopes = np.stack([labels - chances, chances * (1 - chances)])
        roots.append(grow(np.arange(len(labels)), slopes, DEPTH))
    return BoostedTrees(nodes, roots)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and intercept that turn held-out margins into honest log odds (Platt, 1999)."""
    design = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        chances = sigmoid(design @ weights)
        curvature = design.T * (chances * (1 - chances)) @ design + _RIDGE * np.eye(2)
        weights += np.linalg.solve(
            curvature, design.T @ (labels - chances) - _RIDGE * weights
        )
    return float(weights[0]), float(weights[1])


def _compute_cumulative_histograms(bins: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """For each row of `slopes`, each feature and each cut: the sum at or below that cut."""
    count = bins.shape[1]
    width = _SPLITS_PER_FEATURE + 1
    cells = (bins + width * np.arange(count)).ravel()
    sums = [np.bincount(cells, np.repeat(own, count), count * width) for own in slopes]
    return np.reshape(sums, (len(slopes), count, width)).cumsum(axis=2)[:, :, :-1]


def _compute_split_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)
