"""Gradient-boosted trees that predict whether a deal closes.

Trees are grown level by level from histograms aggregated over all training rows. Binning, loss and gain match MLlib's
``GBTClassifier``, so the trees are identical except when splits tie on gain. Small datasets are trained with MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.literals import name_sql
from dealdesk.functions.randomness import SEED
from dealdesk.models.base import (
    CLOSE_FEATURES,
    CLOSE_PROBABILITY,
    OutcomeModel,
    training_shards,
)
from dealdesk.models.tree_blocks import (
    Split,
    Tree,
    margins_to_probabilities,
    predict_margins,
)
from dealdesk.models.tree_examples import BinnedExamples, binned_examples
from dealdesk.models.tree_mllib import fit_mllib_trees
from dealdesk.operators.encoding import Encoding, Scale, fit_vocabularies
from dealdesk.sources.files import read_json, write_json

NUM_TREES = 100
MAX_DEPTH = 3
LEARNING_RATE = 0.1
MODEL_FILE = "trees.json"

# Each tree takes several Spark jobs, so small shards would mostly add scheduling overhead.
_SHARD_ROWS = (10_000, 2_000_000)
# Up to this many rows, training time is dominated by job startup, which binned blocks do not reduce.
_MOST_MLLIB_ROWS = 200_000
# Relative tolerance for tied gains, since floating-point summation order depends on the tasks.
_TIE_TOLERANCE = 1e-10


def _build_encoding(lines: Sequence[str]) -> Encoding:
    return Encoding(
        dict.fromkeys(CLOSE_FEATURES.numeric, Scale(0.0, 1.0)), {"productline": lines}
    )


@dataclass(frozen=True, eq=False)
class BoostedTrees(OutcomeModel):
    """Tree ensemble over unscaled numeric features and one-hot encoded product ``lines``."""

    features = CLOSE_FEATURES
    outputs = CLOSE_PROBABILITY

    lines: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        """Load a saved model."""
        lines, raw_trees = read_json(SparkSession.active(), f"{path}/{MODEL_FILE}")
        trees = [
            Tree([[Split(*args) for args in splits] for splits in levels], leaves)
            for levels, leaves in raw_trees
        ]
        return cls(lines, trees)

    def save(self, path: str) -> None:
        """Save the model and its encoding to a new directory."""
        write_json(
            SparkSession.active(), f"{path}/{MODEL_FILE}", [self.lines, self.trees]
        )

    def transform(self, deals: DataFrame) -> DataFrame:
        (encoded_df, numeric_cols, index_cols), trees = (
            _build_encoding(self.lines).compact(deals),
            self.trees,
        )

        def score(*columns: pa.Array) -> pa.Array:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns], float
            )
            if np.isnan(values).any():
                raise ValueError("An input is missing or NaN")
            return pa.array(
                margins_to_probabilities(
                    predict_margins(trees, values[:-1], values[-1], 0.0)
                )
            )

        input_cols = [
            name_sql(name) for name in deals.columns if name not in self.outputs
        ]
        return encoded_df.select(
            *input_cols,
            F.arrow_udf(score, "double")(*numeric_cols, *index_cols).alias("p_close"),
        )

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain."""
        names = _build_encoding(self.lines).names
        gains = np.zeros(len(names))
        for split in (
            s for tree in self.trees for splits in tree.levels for s in splits
        ):
            gains[split.place] += split.gain
        return dict(zip(names, (gains / (gains.sum() or 1)).tolist(), strict=True))


def _find_best_split(
    node: int, histograms: Sequence[np.ndarray]
) -> tuple[Split | None, np.ndarray]:
    """Return the split that most reduces the node's squared error (or ``None``) and each child's mean target.

    The threshold is the last bin that goes left. Ties prefer indicators, then earlier features, then lower bins.
    """
    *numeric, lines = (histogram[..., node] for histogram in histograms)
    n_rows, target_sum = node_stats = lines.sum(axis=1)
    n_left, left_sum = np.hstack(
        [
            node_stats[:, None] - lines[:, :-1],
            *[hist.cumsum(axis=1) for hist in numeric],
        ]
    )
    means = np.array(
        [
            left_sum / np.maximum(n_left, 1),
            (target_sum - left_sum) / np.maximum(n_rows - n_left, 1),
        ]
    )
    gains = (means[0] - means[1]) ** 2 * n_left * (n_rows - n_left) / max(n_rows, 1)
    if gains.max() <= np.finfo(float).eps * n_rows:
        return None, np.full(2, target_sum / max(n_rows, 1))
    candidates = [(feature, 0) for feature in range(lines.shape[1] - 1)]
    candidates += [
        (feature, bin_idx)
        for feature, hist in enumerate(numeric)
        for bin_idx in range(hist.shape[1])
    ]
    best_idx = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    return (
        Split(node, *candidates[best_idx], float(gains[best_idx])),
        means[:, best_idx],
    )


def _fit_next_tree(
    examples: BinnedExamples, trees: Sequence[Tree], depth: int, weight: float
) -> Tree:
    levels, histograms = [], []
    for level in range(depth):
        histograms = examples.histograms(trees, levels, histograms)
        splits, means = zip(
            *[_find_best_split(node, histograms) for node in range(2**level)]
        )
        levels.append(list(filter(None, splits)))
    if not levels:
        n_rows, target_sum = examples.histograms(trees, levels)[-1].sum(axis=1)
        means = [target_sum / n_rows]
    return Tree(levels, (weight * np.concatenate(means)).tolist())


def _unbin_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    """Convert a tree's split thresholds from bin indices to raw feature values."""

    def get_threshold(split: Split) -> float:
        return (
            float(edges[split.place][split.threshold])
            if split.place < len(edges)
            else 0.0
        )

    return tree._replace(
        levels=[
            [s._replace(threshold=get_threshold(s)) for s in splits]
            for splits in tree.levels
        ]
    )


def fit_close_trees(
    train: DataFrame,
    key: str,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    learning_rate: float = LEARNING_RATE,
    seed: int = SEED,
) -> BoostedTrees:
    """Fit the trees on unscaled numeric features and one-hot encoded product lines. Unseen lines encode as zeros."""
    label, ensemble = CLOSE_FEATURES.label, []
    with training_shards(
        train, key, [*CLOSE_FEATURES.names, label], *_SHARD_ROWS, seed
    ) as shards:
        lines = fit_vocabularies(shards, ["productline"])["productline"]
        if shards.count() <= _MOST_MLLIB_ROWS:
            settings = {
                "maxIter": trees,
                "maxDepth": depth,
                "stepSize": learning_rate,
                "seed": seed,
            }
            return BoostedTrees(lines, fit_mllib_trees(shards, lines, **settings))
        with binned_examples(shards, _build_encoding(lines), label, seed) as examples:
            for _ in range(trees):
                ensemble.append(
                    _fit_next_tree(
                        examples, ensemble, depth, learning_rate if ensemble else 1.0
                    )
                )
    return BoostedTrees(
        lines, [_unbin_thresholds(tree, examples.edges) for tree in ensemble]
    )
