"""Test discount recommendations and scenarios against a brute-force search in NumPy."""

import numpy as np
import pandas as pd
import pytest

from dealdesk.models.base import OutcomeModel
from dealdesk.models.linear import LinearCloseModel
from dealdesk.operators import discounts, scenarios
from dealdesk.operators.features import DISCOUNT_COLUMN, scorable_deals
from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.plans.scenarios import decision_cloud, perturbed_portfolio
from dealdesk.plans.training import network_discount_advice
from dealdesk.sources.tables import read_table
from dealdesk.streaming.jobs import stream_recommend_discounts

CONTEXT_SCHEMA = (
    "id int, productline string, quantityordered double, priceeach double, msrp double, "
    "discount_min double, discount_max double, discount_step double"
)


class BlackBoxModel(OutcomeModel):
    """Wrap a linear model so that operators use the same code path as for tree and neural network models."""

    def __init__(self, model):
        self.model = model
        self.features = model.features
        self.outputs = model.outputs

    def transform(self, deals):
        return self.model.transform(deals)


@pytest.mark.parametrize("slope", [-0.05, 0.0, 1e-5, 0.012, 0.05, 0.9, 3.0])
def test_optimal_discount_matches_grid_search(spark, slope):
    rng = np.random.default_rng(1)
    contexts, expected = [], {}
    for context_id in range(3000):
        discount_min, discount_max = sorted(rng.integers(-100, 101, 2).tolist())
        step = rng.choice([0.125, 1, 7.5])
        price = rng.choice([150, 150, 150, 0, -20])
        base_logit = rng.choice([rng.normal(0, 3), rng.uniform(-800, 400)])
        grid = np.arange(discount_min, discount_max + step / 64, step)
        with np.errstate(over="ignore"):
            revenue = (
                price
                * 20
                * (1 - grid / 100)
                * (1 / (1 + np.exp(-(base_logit + slope * grid))))
            )
        contexts.append(
            (
                context_id,
                "Kites",
                20,
                price,
                base_logit,
                discount_min,
                discount_max,
                step,
            )
        )
        expected[context_id] = grid[revenue.argmax()]
    model = LinearCloseModel({1: {"msrp": 1.0, DISCOUNT_COLUMN: slope}})
    recommendations_df = discounts.recommend_discount(
        create_local_dataframe(spark, contexts, CONTEXT_SCHEMA), model, "id"
    )
    assert dict(recommendations_df.select("id", "best_discount").collect()) == expected


def test_price_insensitive_model_recommends_minimum_discount(spark):
    contexts = [
        (1, "Kites", 20, 150, 300, None, None, None),
        (2, "Kites", 20, 150, 300, -30, 15, 1),
    ]
    recommendations_df = discounts.recommend_discount(
        create_local_dataframe(spark, contexts, CONTEXT_SCHEMA),
        LinearCloseModel({}),
        "id",
    )
    assert recommendations_df.select(
        "n_grid", *discounts.RECOMMENDATION_COLUMNS
    ).collect() == [(41, 0, 0.5, 1500), (46, -30, 0.5, 1950)]


def read_model_terms(data_dir):
    return pd.read_parquet(f"{data_dir}/model_terms.parquet")
