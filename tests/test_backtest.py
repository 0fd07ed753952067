"""Test the backtest against a reference logistic regression fitted to convergence with Newton's method."""

import math

import numpy as np
import pandas as pd
import pytest

from dealdesk.models.base import STATUS_LINEAR_FEATURES
from dealdesk.plans.training import backtest_status_model
from tests import made_up
from tests.helpers import run_sql_statement

OUTCOME_VALUES = np.array([0, 0.4, 1])


def encode(df, train):
    numeric_cols = list(STATUS_LINEAR_FEATURES.numeric)
    scaled = (df[numeric_cols] - train[numeric_cols].mean()) / train[numeric_cols].std(
        ddof=0
    )
    indicators = [
        df[name] == value
        for name in STATUS_LINEAR_FEATURES.categorical
        for value in train[name].unique()
    ]
    return np.column_stack([scaled, *indicators, np.ones(len(df))]).astype(float)


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_reference_weights(features, labels):
    weights = np.zeros((3, features.shape[1]))
    penalty_mask = np.append(np.ones(features.shape[1] - 1), 0)

    def objective(candidate_weights):
        probs = softmax(features @ candidate_weights.T)[np.arange(len(labels)), labels]
        return (
            -0.5 * np.log(np.maximum(probs, 1e-300)).sum()
            + (penalty_mask * candidate_weights**2).sum() / 2
        )

    for _ in range(100):
        probs = softmax(features @ weights.T)
        gradient = (
            0.5 * (probs - np.eye(3)[labels]).T @ features + penalty_mask * weights
        )
        if abs(gradient).max() < 1e-5:
            return weights
        jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = 0.5 * np.block(
            [
                [features.T * jacobian[:, j, k] @ features for k in range(3)]
                for j in range(3)
            ]
        )
        step = np.linalg.lstsq(
            hessian + np.diag(np.tile(penalty_mask, 3)), gradient.ravel(), rcond=1e-12
        )[0]
        while objective(weights - step.reshape(3, -1)) > objective(weights) + 1e-9:
            step /= 2
        weights -= step.reshape(3, -1)
    raise AssertionError("Newton's method did not converge")


def reference_backtest(data_dir):
    deals = run_sql_statement("labelled_deals", data_dir).to_pandas()
    metrics_by_year = {}
    for year in sorted(deals.year_id.unique())[1:]:
        train = deals[deals.year_id < year]
        test = deals[deals.year_id == year]
        labels = test.status_class.to_numpy()
        deal_sizes = (test.priceeach * test.quantityordered).to_numpy()
        probs = softmax(
            encode(test, train)
            @ fit_reference_weights(
                encode(train, train), train.status_class.to_numpy()
            ).T
        )
        metrics_by_year[year] = {
            "n_train": len(train),
            "n_test": len(test),
            "log_loss": -np.log(
                np.maximum(probs[np.arange(len(test)), labels], 1e-15)
            ).mean(),
            "prior_log_loss": -np.log(
                np.bincount(train.status_class)[labels] / len(train)
            ).mean(),
            "accuracy": (probs.argmax(axis=1) == labels).mean(),
            "expected_profit": probs @ OUTCOME_VALUES @ deal_sizes,
            "realised_profit": OUTCOME_VALUES[labels] @ deal_sizes,
        }
    return pd.DataFrame.from_dict(metrics_by_year, orient="index")


def test_yearly_metrics_match_reference_backtest(spark, medium_dir):
    actual = (
        backtest_status_model(spark, medium_dir)
        .toPandas()
        .set_index("year_id")
        .sort_index()
    )
    expected = reference_backtest(medium_dir)
    assert list(actual.index) == list(expected.index) and list(actual.columns) == list(
        expected.columns
    )
    model_independent_cols = ["n_train", "n_test", "prior_log_loss", "realised_profit"]
    assert np.allclose(
        actual[model_independent_cols], expected[model_independent_cols], rtol=1e-9
    )
    assert np.allclose(actual, expected, rtol=0.002)


def test_class_unseen_in_training_gets_zero_probability(spark, tmp_path):
    outcomes = [
        (2020, "Shipped"),
        (2020, "Shipped"),
        (2023, "Shipped"),
        (2023, "On Hold"),
        (2024, "Cancelled"),
    ]
    deals = [
        made_up.make_deal(n, year_id=year, status=status, priceeach=5.0)
        for n, (year, status) in enumerate(outcomes)
    ]
    actual = backtest_status_model(
        spark, made_up.write_tables(tmp_path, {"deals": deals})
    ).collect()
    max_log_loss = -math.log(1e-15)
    assert actual[0] == pytest.approx(
        (2023, 2, 2, max_log_loss / 2, max_log_loss / 2, 0.5, 200, 140)
    )
    assert (
        actual[1][:6] == pytest.approx((2024, 4, 1, max_log_loss, max_log_loss, 0))
        and actual[1].realised_profit == 0
    )
