"""Executor-side tree traversal and split histogram aggregation, vectorised over blocks of rows.

A block is a ``numeric`` feature matrix with one column per deal, plus ``onehot_idx``, the feature index of each deal's
product-line indicator.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value because the package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pair = tuple[int, int]

# Limit the histogram size so that it fits in the CPU cache.
_MAX_CELLS = 40_000
# Several trees share a lookup table of summed leaf values, so each row needs one lookup for all of them.
_MAX_JOINT_LEAVES = 512


class Split(NamedTuple):
    """Split rule for one ``node`` of a level: rows go right if the feature at index ``place`` exceeds ``threshold``."""

    node: int
    place: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """A tree's splits by level and each leaf's margin contribution. A node without a split sends all rows left."""

    levels: Sequence[Sequence[Split]]
    leaves: Sequence[float]


def _make_cached_comparator(
    numeric: np.ndarray, onehot_idx: np.ndarray
) -> Callable[[int, float], np.ndarray]:
    """Return a function computing the ``feature > threshold`` row mask, memoised as many splits share a condition."""
    return cache(
        lambda index, threshold: (
            numeric[index] > threshold if index < len(numeric) else onehot_idx == index
        )
    )


def _traverse_levels(
    levels: Sequence[Sequence[Split]],
    exceeds: Callable[[int, float], np.ndarray],
    n_rows: int,
) -> np.ndarray:
    nodes = np.zeros(n_rows, np.min_scalar_type(2 ** len(levels)))
    for splits in levels:
        children = nodes + nodes
        for node, feature_idx, threshold, _ in splits:
            children += ((nodes == node) & exceeds(feature_idx, threshold)).view(
                np.uint8
            )
        nodes = children
    return nodes


def predict_nodes(
    levels: Sequence[Sequence[Split]], numeric: np.ndarray, onehot_idx: np.ndarray
) -> np.ndarray:
    """Return the left-to-right index of the node each row reaches after traversing ``levels``."""
    return _traverse_levels(
        levels, _make_cached_comparator(numeric, onehot_idx), len(onehot_idx)
    )


def predict_margins(
    trees: Sequence[Tree],
    numeric: np.ndarray,
    onehot_idx: np.ndarray,
    base_margin: np.ndarray | float,
) -> np.ndarray:
    """Return each deal's margin (half the log odds of closing), starting from the ``base_margin`` of earlier trees."""
    margins = np.full(len(onehot_idx), base_margin, float)
    exceeds = _make_cached_comparator(numeric, onehot_idx)
    sums, idx = np.zeros(1), np.uint8(0)
    for n_applied, (levels, leaves) in enumerate(trees, 1):
        sums = np.add.outer(sums, leaves).ravel()
        idx = idx.astype(np.min_scalar_type(len(sums))) * len(
            leaves
        ) + _traverse_levels(levels, exceeds, len(onehot_idx))
        if (
            n_applied == len(trees)
            or len(sums) * len(trees[n_applied].leaves) > _MAX_JOINT_LEAVES
        ):
            margins += sums.take(idx.astype(np.intp), mode="clip")
            sums, idx = np.zeros(1), np.uint8(0)
    return margins


def negative_gradients(margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient of each deal's log loss with respect to its margin, for labels of -1 or 1."""
    odds = margin * (2 * labels)
    with np.errstate(over="ignore"):
        np.exp(odds, out=odds)
    odds += 1.0
    return np.divide(4 * labels, odds, out=odds)


def margins_to_probabilities(margin: np.ndarray) -> np.ndarray:
    """Convert margins (half log odds) to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-2 * margin))


def covering_groups(
    pairs: Collection[Pair], n_bins: Sequence[int]
) -> dict[Pair, tuple[int, ...]]:
    """Map each column pair to a column group containing it, using greedy set cover to limit the number of groups.

    Groups of more than two columns are limited to ``_MAX_CELLS`` histogram cells.
    """
    larger = (
        group
        for size in range(3, len(n_bins) + 1)
        for group in combinations(range(len(n_bins)), size)
    )
    candidates = [
        *pairs,
        *[
            group
            for group in larger
            if math.prod(n_bins[i] for i in group) <= _MAX_CELLS
        ],
    ]
    groups = {}
    while uncovered := set(pairs) - set(groups):
        best = max(
            candidates,
            key=lambda group: len(uncovered.intersection(combinations(group, 2))),
        )
        groups |= dict.fromkeys(
            sorted(uncovered.intersection(combinations(best, 2))), best
        )
    return groups


def sum_by_column_pairs(
    blocks: Iterable[tuple[Sequence[np.ndarray], np.ndarray]],
    groups: Mapping[Pair, tuple[int, ...]],
    n_bins: Sequence[int],
    dtype: type,
) -> dict[Pair, np.ndarray]:
    """Build a weighted histogram per column pair from ``(columns, weights)`` blocks, adding each row once per group."""
    histograms = {
        group: np.zeros([n_bins[column] for column in group], dtype)
        for group in set(groups.values())
    }
    for columns, weights in blocks:
        for (first_col, *other_cols), histogram in histograms.items():
            flat_idx = columns[first_col].astype(np.min_scalar_type(histogram.size))
            for column in other_cols:
                flat_idx *= n_bins[column]
                flat_idx += columns[column]
            np.add.at(histogram.reshape(-1), flat_idx.astype(np.intp), weights)
    return {
        pair: histograms[group].sum(
            axis=tuple(axis for axis, column in enumerate(group) if column not in pair)
        )
        for pair, group in groups.items()
    }
