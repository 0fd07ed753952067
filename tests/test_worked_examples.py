"""Check jobs against hand-calculated results on small synthetic inputs."""

import math

import pytest

from dealdesk.catalog import jobs
from dealdesk.sources.schemas import column_names
from tests import made_up

JOBS = jobs()


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns its rows in sorted order."""

    def run_job(name, **tables):
        return sorted(
            map(
                tuple,
                JOBS[name](spark, made_up.write_tables(tmp_path, tables)).collect(),
            )
        )

    return run_job


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def make_score_rows(*rows):
    columns = ("actual_class", "p_lost", "p_pending", "p_won")
    return [
        {"model_name": "m", "split_name": "test", **dict(zip(columns, row))}
        for row in rows
    ]


def batches(*rows):
    return [dict(zip(column_names("batch_log"), row)) for row in rows]


def make_deals_with(column, values):
    return [made_up.make_deal(i, **{column: value}) for i, value in enumerate(values)]


def test_roc_at_fixed_thresholds(result):
    log = make_score_rows(
        (2, 0, 0, 1.0),
        (2, 0, 0, 0.301),
        (0, 0, 0, 0.3),
        (1, 0, 0, 0.0),
        (-1, 0, 0, 0.9),
        (2, 0, 0, 55),
    )
    rows = result("roc_auc_thresholded", score_log=log)
    # No threshold separates 0.3 from 0.301 (59/199 < 0.3, 60/199 > 0.301). Of 4 pairs, 3 are concordant and 1 is tied.
    assert [row[4:6] for row in rows] == [(2, 2)] + [(2, 1)] * 59 + [(1, 0)] * 139 + [
        (0, 0)
    ]
    assert [rows[i][2:] for i in (0, 60, 199)] == approx_rows(
        [
            (0, -1e-7, 2, 2, 1, 1, 0.875),
            (60, 60 / 199, 1, 0, 0.5, 0, 0.875),
            (199, 1 + 1e-7, 0, 0, 0, 0, 0.875),
        ]
    )


def test_calibration_bins_include_their_upper_edge(result):
    log = make_score_rows(
        (2, 0.1, 0.0, 0.9),
        (0, 0.0, 0.15, 0.85),
        (2, 0.0, 0.0, 1.0),
        (None, 0.5, 0.5, 0.0),
    )
    assert [
        row[2:] for row in result("calibration_curve", score_log=log)
    ] == approx_rows(
        [
            (0, 0, 3, 0.1 / 3, 1 / 3),
            (1, 0, 2, 0, 0),
            (1, 1, 1, 0.15, 0),
            (2, 8, 2, 0.875, 0.5),
            (2, 9, 1, 1, 1),
        ]
    )


def test_probability_summary_keeps_percentages_and_counts_missing_values(result):
    log = make_score_rows(
        (2, 0.1, 0.2, 0.7),
        (None, 10, 30, 60),
        (0, math.nan, 0.5, 0.5),
        (0, 0.5, None, 0.5),
    )
    expected = ("m", "test", 4, 2, 0.1, 60, 5.05, 15.1, 30.35, 30.35, 99)
    assert result("probability_summary", score_log=log) == approx_rows([expected])


def test_epoch_boundaries_are_detected_from_training_steps(result):
    steps = [
        (1, 9, 0, "train"),
        (1, 0, 0, "train"),
        (1, 2, 7, "valid"),
        (1, 5, 1, "train"),
        (1, 5, 1, "train"),
    ]
    log = batches(*steps, (1, 1, 0, "train"), (2, 3, 4, "train"))
    assert result("epoch_boundaries", batch_log=log) == [
        (1, 5, 1, 1, 0),
        (1, 9, 0, 5, 1),
    ]


def test_early_stopping_after_five_epochs_without_strict_improvement(result):
    n_correct = {1: [5, 7, 7, 6, 7, 2, 7, 9], 2: [5, 4, 4, 4, 4, 6]}
    log = batches(
        *[
            (run, epoch, epoch, "valid", 0, 0, 10, n)
            for run in n_correct
            for epoch, n in enumerate(n_correct[run])
        ]
    )
    assert result("best_epoch_per_run", batch_log=log) == [
        (1, 6, True, 1, 0.7),
        (2, 5, False, 5, 0.6),
    ]


def test_whiskers_end_at_values_within_iqr_fences(result):
    deals = make_deals_with("quantityordered", [1, 2, 3, 4, 40])
    rows = {row[:2]: row[2:] for row in result("feature_box_stats", deals=deals)}
    # Q1 = 2 and Q3 = 4, so the 1.5 * IQR fences are -1 and 7. The mean is 10 and the variance is 1130 / 5.
    assert rows["quantityordered", "raw"] == (1, 2, 3, 4, 4, 1)
    assert rows["quantityordered", "scaled"] == pytest.approx(
        (*[diff / 226**0.5 for diff in (-9, -8, -7, -6, -6)], 1)
    )
    assert (rows["msrp", "raw"], rows["msrp", "scaled"]) == (
        (100,) * 5 + (0,),
        (0,) * 6,
    )


def test_pooled_scaled_histogram_counts_and_bin_edges(result):
    rows = result(
        "pooled_scaled_histogram",
        deals=make_deals_with("quantityordered", [10, 10, 10, 10, 30]),
    )
    # Quantity and log size each standardize to -0.5 (four rows) and 2 (one row); six constant features give 30 zeros.
    nonempty_bins = [row for row in rows if row[3]]
    assert len(rows) == 60 and [row[3] for row in nonempty_bins] == [8, 30, 2]
    assert [nonempty_bins[0][:3], nonempty_bins[2][:3]] == approx_rows(
        [(0, -0.5, -0.5 + 1 / 24), (59, 2 - 1 / 24, 2)]
    )
    assert nonempty_bins[1][1] <= 0 < nonempty_bins[1][2]


def test_scaling_comparison_with_constant_features(result):
    rows = {
        row[0]: row[1:]
        for row in result(
            "scaling_comparison", deals=make_deals_with("quantityordered", [10, 30])
        )
    }
    # Six of the eight features are constant, so their scaled standard deviation is 0 instead of 1, an error of 1 each.
    assert rows["quantityordered"] == pytest.approx(
        (20, 200**0.5, 0, 2**0.5, 1, 0, 0.75)
    )
    assert rows["msrp"] == pytest.approx((100, 0, 0, 0, 0, 0, 0.75))


def test_contexts_use_encoding_fitted_on_deals(result):
    history = [(1, "Sleds", 10), (2, "Sleds", 30), (3, "kites", 10), (4, "Kites", 30)]
    deals = [
        made_up.make_deal(i, productline=line, quantityordered=qty, priceeach=90)
        for i, line, qty in history
    ]
    base_context = {
        "quantityordered": 45,
        "msrp": 103,
        "priceeach": math.inf,
        "month_id": 4,
        "asked_discount": 70,
    }
    product_lines = [" kites\t", "Sleds", "Kites", "Yachts", None]
    contexts = [
        {"context_id": i, "productline": line, **base_context}
        for i, line in enumerate(product_lines)
    ]
    expected = [
        (i, line_index, 2.5, 3, None, -2, None, 60)
        for i, line_index in enumerate([3, 1, 2, 0, 0])
    ]
    assert result(
        "encode_contexts", deals=deals, deal_contexts=contexts
    ) == approx_rows(expected)


def test_batch_gradient_norms_with_zero_weights(result):
    features = [
        (0, "intercept"),
        (2, "quantityordered"),
        (1, "productline_Sleds"),
        (1, "unheard_of"),
    ]
    terms = [
        {"model_name": "status", "class_id": k, "feature": feature, "weight": 0.0}
        for k, feature in features
    ]
    deals = make_deals_with("status", ["Shipped"] * 64) + [
        made_up.make_deal(99, status="Cancelled", productline="Sleds")
    ]
    # Every class probability is 1/3. The gradient is (1/3, -40/3, 0, 0) for a won deal of 20 kites
    # and (-2/3, 20/3, 1/3, 0) for the lost Sleds deal.
    won_norm, lost_norm = 1601**0.5 / 3, 405**0.5 / 3
    expected = [(0, 64, 64 * won_norm, won_norm), (1, 1, lost_norm, lost_norm)]
    assert result(
        "batch_gradient_norms", deals=deals, model_terms=terms
    ) == approx_rows(expected)
