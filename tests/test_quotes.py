"""Test quoting open deals using a saved model and product line history. All rows are synthetic."""

import json
import math
from pathlib import Path

import pytest

from dealdesk.models.linear import LinearCloseModel
from dealdesk.operators.discounts import score_requested_discounts
from dealdesk.plans import training
from dealdesk.plans.pricing import price_line_quotes
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import read_table
from tests import made_up
from tests.made_up import INF, NAN


def make_request(context_id, **overrides):
    defaults = {
        "quantityordered": 2.0,
        "msrp": 60.0,
        "priceeach": 50.0,
        "month_id": 3,
        "year_id": 2025,
    }
    return {"context_id": context_id, "productline": "Kites", **defaults, **overrides}


@pytest.fixture
def fitted(monkeypatch):
    """Capture the tree models that jobs fit during the test, before they are saved."""
    models = []
    original_fit = training.fit_close_trees

    def fit_and_capture(*args, **kwargs):
        models.append(original_fit(*args, **kwargs))
        return models[-1]

    monkeypatch.setattr(training, "fit_close_trees", fit_and_capture)
    return models


def test_requested_discount_is_scored_without_clipping(spark, tmp_path):
    requests = [
        make_request(1, asked_discount=80.0, discount_step=-1.0),
        make_request(2, asked_discount=-80.0),
        *[
            make_request(context_id, asked_discount=discount)
            for context_id, discount in [(3, None), (4, NAN), (5, -INF)]
        ],
        make_request(6, asked_discount=5.0, msrp=NAN),
        make_request(7, productline=None),
    ]
    contexts_df = read_table(
        spark,
        made_up.write_tables(tmp_path, {"deal_contexts": requests}),
        "deal_contexts",
    )
    model = LinearCloseModel({1: {"discount_pct_clipped": math.log(3) / 80}})
    assert {
        row[0]: row[1:]
        for row in score_requested_discounts(contexts_df, model, "context_id").collect()
    } == {
        1: pytest.approx((True, 80, 100, 0.75, 15)),
        2: pytest.approx((True, -80, 100, 0.25, 45)),
        **dict.fromkeys([3, 4, 5], (True, 0, 100, 0.5, 50)),
        6: (False, 5, None, None, None),
        7: (False, 0, None, None, None),
    }


def test_missing_values_are_imputed_from_product_line_history(spark, tmp_path):
    deals = [
        made_up.make_deal(
            1, quantityordered=1, msrp=100.0, priceeach=80.0, month_id=9, year_id=2022
        ),
        made_up.make_deal(
            2, quantityordered=4, msrp=200.0, priceeach=120.0, month_id=4, year_id=2023
        ),
        made_up.make_deal(3, priceeach=-1.0),
    ]
    requests = [
        {"context_id": 1, "productline": " Kites"},
        make_request(2, quantityordered=INF, msrp=NAN, priceeach=0.0, discount_min=5.0),
        make_request(3, productline="kites"),
        make_request(4, productline="kites", msrp=None),
        make_request(5, msrp=None, discount_step=0.0),
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"deals": deals, "deal_contexts": requests, "model_terms": []}
    )
    assert sorted(price_line_quotes(spark, data_dir, tmp_path / "out").collect()) == [
        (1, "Kites", 2.5, 150, 100, 4, 2022, 5, 0, 0.5, 125),
        (2, "Kites", 2.5, 150, 0, 3, 2025, 2, 5, 0.5, 0),
        (3, "kites", 2, 60, 50, 3, 2025, 0, 0, 0.5, 50),
    ]
    rejected_df = Outputs(spark, tmp_path / "out").table("rejected_line_quotes").read()
    assert dict(rejected_df.select("context_id", "reason").collect()) == {
        4: "incomplete",
        5: "bad_grid",
    }
