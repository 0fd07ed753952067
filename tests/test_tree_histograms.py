"""Compare tree histograms on synthetic binned rows with a row-by-row reference computation."""

from unittest import mock

import numpy as np
import pytest

from dealdesk.models import trees
from dealdesk.models.tree_blocks import Split, Tree, predict_nodes
from dealdesk.models.tree_examples import BinnedExamples

BINS = (32, 32, 32, 32, 12, 1)


def make_binned_examples(spark, n_features):
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(0, n_bins, 2_000) for n_bins in BINS], np.uint8)
    onehot_indices = rng.integers(len(BINS), n_features, 2_000).astype(
        np.min_scalar_type(n_features)
    )
    labels = rng.choice([-1, 1], 2_000).astype(np.int8)
    blocks = [
        (bins[:, start::4], onehot_indices[start::4], labels[start::4], 0.0)
        for start in range(4)
    ]
    return (
        BinnedExamples(
            spark.sparkContext.parallelize(blocks, 2), [], [*BINS, n_features]
        ),
        bins,
        onehot_indices,
        labels,
    )


def test_depth_three_tree_takes_two_passes(spark):
    examples = make_binned_examples(spark, 18)[0]
    fitted_trees = []
    with mock.patch.object(
        examples.pieces, "mapPartitions", wraps=examples.pieces.mapPartitions
    ) as scan_spy:
        for _ in range(3):
            fitted_trees.append(trees._fit_next_tree(examples, fitted_trees, 3, 0.1))
    assert scan_spy.call_count == 6


@pytest.mark.parametrize("n_places", [18, 256, 3_000])
def test_histograms_include_all_rows_for_any_root_split(spark, n_places):
    examples, bins, onehot_indices, labels = make_binned_examples(spark, n_places)
    root_cases = [([], onehot_indices < 0), ([Split(0, 8, 0, 1)], onehot_indices == 8)]
    root_cases += [([Split(0, feature, 9, 1)], bins[feature] > 9) for feature in (0, 3)]
    for prior_trees, targets in (
        ([], labels),
        ([Tree([], [0.3])], 4 * labels / (1 + np.exp(0.6 * labels))),
    ):
        for splits, goes_right in root_cases:
            for values, actual in zip(
                [*bins, onehot_indices],
                examples.histograms(prior_trees, [splits]),
                strict=True,
            ):
                flat_indices = 2 * values.astype(int) + goes_right
                expected = [
                    np.bincount(flat_indices, weights, actual[0].size)
                    for weights in (None, targets)
                ]
                assert np.allclose(actual.reshape(2, -1), expected, rtol=0, atol=1e-9)


@pytest.mark.parametrize(
    "children", [[Split(0, 1, 3, 1), Split(1, 8, 0, 1)], [Split(1, 2, 25, 1)], []]
)
def test_histogram_subtraction_aggregates_only_smaller_children(spark, children):
    examples, bins, onehot_indices, labels = make_binned_examples(spark, 18)
    prior_trees = [Tree([], [0.3])]
    levels = [[Split(0, 0, 9, 1)], children]
    parent_histograms = examples.histograms(prior_trees, levels[:1])
    pass_results = []
    original_sums = examples._sums

    def record_sums(*args, **kwargs):
        pass_results.append(original_sums(*args, **kwargs))
        return pass_results[-1]

    with mock.patch.object(examples, "_sums", record_sums):
        histograms = examples.histograms(prior_trees, levels, parent_histograms)
    nodes = predict_nodes(levels, bins, onehot_indices)
    targets = 4 * labels / (1 + np.exp(0.6 * labels))
    n_smaller_child_rows = (
        np.bincount(nodes, minlength=4).reshape(2, 2).min(axis=1).sum()
    )
    assert [sums[0, 7].imag.sum() for sums in pass_results] == [n_smaller_child_rows]
    for values, actual in zip([*bins, onehot_indices], histograms, strict=True):
        expected = [
            np.bincount(4 * values.astype(int) + nodes, weights, actual[0].size)
            for weights in (None, targets)
        ]
        assert np.allclose(actual.reshape(2, -1), expected, rtol=0, atol=1e-9)
