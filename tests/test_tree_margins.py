"""Compare vectorized margins of random trees on a block of synthetic rows with row-by-row tree traversal."""

import numpy as np
import pytest

from dealdesk.models.tree_blocks import Split, Tree, predict_margins

NUMBERS = np.random.default_rng(0).integers(0, 5, (2, 200))
PLACES = np.arange(200) % 3 + 2


def make_random_trees(depths):
    rng = np.random.default_rng(1)

    def make_splits(level):
        return [
            Split(node, *rng.integers(0, 4, 2).tolist(), 1)
            for node in range(2**level)
            if node % 3 != 2
        ]

    return [
        Tree(list(map(make_splits, range(depth))), rng.normal(size=2**depth).tolist())
        for depth in depths
    ]


def get_leaf_value(tree, values, onehot_index):
    node = 0
    for splits in tree.levels:
        node_splits = [split for split in splits if split.node == node]
        node = 2 * node + sum(
            int(values[i] > threshold if i < 2 else onehot_index == i)
            for _, i, threshold, _ in node_splits
        )
    return tree.leaves[node]


@pytest.mark.parametrize("depths", [(), (3,) * 20, (0, 8, 1, 10, 0, 4, 4, 2)])
def test_margins_sum_leaf_values_for_any_tree_depth(depths):
    trees = make_random_trees(depths)
    expected = [
        0.5 + sum(get_leaf_value(tree, *row) for tree in trees)
        for row in zip(NUMBERS.T, PLACES)
    ]
    assert predict_margins(trees, NUMBERS, PLACES, 0.5) == pytest.approx(
        expected, abs=1e-12
    )


def test_shared_split_conditions_are_evaluated_once():
    accessed_indices = []

    class RecordingList(list):
        def __getitem__(self, index):
            accessed_indices.append(index)
            return super().__getitem__(index)

    predict_margins(make_random_trees([3] * 100), RecordingList(NUMBERS), PLACES, 0.0)
    assert sorted(accessed_indices) == [0] * 4 + [1] * 4
