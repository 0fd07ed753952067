"""Test gradient-boosted trees against brute force, and the quality classifier on held-out synthetic documents."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealdesk.llm.boosting import BoostingParams, fit_forest
from dealdesk.llm.quality import (
    FEATURE_NAMES,
    document_statistics,
    fit_quality_model,
    filter_by_quality,
    quality_score,
)
from dealdesk.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_corrupted_prose(seed):
    """Generate low-quality text by adding symbol noise or repeating words."""
    words = generate_prose(seed, 40 + seed % 100).split()
    return ["### ".join(words), "!! ".join(words[:9] * 9).upper(), f"{words[1]} " * 80][
        seed % 3
    ]


def make_corpus(doc_ids):
    return [
        (
            n,
            (
                generate_corrupted_prose(n)
                if n % 4 == 0
                else generate_prose(n, 40 + n % 100)
            ),
        )
        for n in doc_ids
    ]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURE_NAMES,
            document_statistics("The cat.\n\nThe cat.\n42 $"),
            strict=True,
        )
    )
    expected = {
        "characters": 23,
        "words": 6,
        "upper_share": 2 / 23,
        "digit_share": 2 / 23,
        "symbol_share": 1 / 23,
    }
    expected |= {
        "common_word_share": 2 / 6,
        "distinct_word_share": 4 / 6,
        "distinct_pair_share": 4 / 5,
    }
    expected |= {
        "words_per_line": 2,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
        "longest_word": 4,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert document_statistics("") == [0] * len(FEATURE_NAMES)


@given(st.text())
def test_statistics_are_finite(text):
    assert np.isfinite(document_statistics(text)).all()


def test_decision_stump_selects_highest_gain_split():
    rng = np.random.default_rng(0)
    features = rng.integers(8, size=(400, 3)).astype(float)
    targets = (rng.random(400) < 0.2 + 0.6 * (features[:, 1] > 4)).astype(float)
    forest = fit_forest(
        features, targets, BoostingParams(trees=1, depth=1, learning_rate=1)
    )
    prior = 1 / (1 + math.exp(-forest.bias))

    def leaf_weight(mask):
        return (targets[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    def split_gain(feature, threshold):
        left_mask = features[:, feature] < threshold
        return sum(
            leaf_weight(mask) * (targets[mask] - prior).sum()
            for mask in (left_mask, ~left_mask)
        )

    feature, threshold = max(
        ((f, c + 0.5) for f in range(3) for c in range(7)),
        key=lambda split: split_gain(*split),
    )
    assert (forest.features[0, 0], forest.thresholds[0, 0]) == (feature, threshold)
    assert forest.leaves[0] == pytest.approx(
        [
            leaf_weight(features[:, feature] < threshold),
            leaf_weight(features[:, feature] > threshold),
        ]
    )


def test_forest_matches_recursive_traversal_and_learns_circular_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    targets = np.hypot(features[:, 0], features[:, 1]) < 1.2
    forest = fit_forest(features[500:], targets[500:].astype(float))

    def traverse(row, tree, node=0):
        if node >= 15:
            return forest.leaves[tree, node - 15]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + (row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    expected = [
        1
        / (1 + math.exp(-forest.bias - sum(traverse(row, tree) for tree in range(60))))
        for row in features[:50]
    ]
    assert forest.predict(features[:50]) == pytest.approx(expected)
    assert ((forest.predict(features[:500]) > 0.5) == targets[:500]).mean() > 0.96


@pytest.fixture(scope="module")
def training(spark):
    label_rows = [(n, int(n % 4 > 0)) for n in range(100, 500)] + [
        (None, 0),
        (101, None),
        (102, 7),
        (103, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_corpus(range(100, 500)) * 2 + edge_case_documents()),
        "label",
        "quality",
        "values",
    )
    return docs, labels(spark, label_rows)


def test_drops_only_low_quality_held_out_documents(spark, training):
    model = fit_quality_model(*training)
    held_out_docs = with_conflicting_columns(
        documents(spark, make_corpus(range(1000, 1200))), "score"
    )
    filtered = filter_by_quality(held_out_docs, model)
    assert filtered.columns == held_out_docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(1000, 1200) if n % 4
    ]
    scores = [
        row[0]
        for row in documents(spark, edge_case_documents())
        .select(quality_score(model))
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels_df = training
    first = fit_quality_model(docs, labels_df, training_rows=98)
    second = fit_quality_model(
        docs.repartition(5), labels_df.repartition(3), training_rows=98
    )
    assert np.array_equal(first.leaves, second.leaves)
    positive_count = 100 / (1 + math.exp(-first.bias)) - 1
    assert positive_count == pytest.approx(round(positive_count))


def test_keeps_all_documents_without_training_labels(spark):
    docs = documents(spark, edge_case_documents())
    assert filter_by_quality(
        docs, fit_quality_model(docs, labels(spark, []))
    ).count() == len(edge_case_documents())
    empty_docs = documents(spark, [])
    assert (
        filter_by_quality(
            empty_docs, fit_quality_model(empty_docs, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
