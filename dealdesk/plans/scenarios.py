"""Jobs that score deals and run what-if scenarios with the stored status model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealdesk.models.linear import LinearStatusModel
from dealdesk.operators import scenarios
from dealdesk.operators.features import DISCOUNT_COLUMN, labelled_deals, scorable_deals
from dealdesk.operators.ordering import compute_range_boundaries, with_row_index
from dealdesk.operators.profiling import describe_numeric
from dealdesk.operators.sampling import with_batch_id
from dealdesk.operators.scenarios import CLOUD_AXES, GRID_AXES
from dealdesk.operators.sizing import pin, repartition_small_input
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import read_table


def _load_status_model(spark: SparkSession, data_dir: str) -> LinearStatusModel:
    return LinearStatusModel.from_terms(
        read_table(spark, data_dir, "model_terms"), "status"
    )


def _read_scorable_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorable_deals(
        repartition_small_input(read_table(spark, data_dir, "deals"), "deal_id")
    )


def score_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's outcome probabilities, predicted class, and expected profit and margin."""
    model = _load_status_model(spark, data_dir)
    scored = scenarios.with_profit(
        model.transform(scorable_deals(read_table(spark, data_dir, "deals")))
    )
    predicted = model.prediction().alias("predicted_class")
    return scored.select(
        "deal_id",
        *model.outputs,
        predicted,
        "deal_size",
        "expected_profit",
        "profit_margin",
    )


def softmax_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the softmax calculation from logit to probability for each deal and class."""
    return _load_status_model(spark, data_dir).explain(
        scorable_deals(read_table(spark, data_dir, "deals")), "deal_id"
    )


def batch_gradient_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gradient norm for each batch of 64 labelled deals, batched in ID order."""
    deals = read_table(spark, data_dir, "deals")
    indexed = with_row_index(
        labelled_deals(deals),
        "deal_id",
        "position",
        compute_range_boundaries(deals, "deal_id"),
    )
    return _load_status_model(spark, data_dir).gradient_norms(
        with_batch_id(indexed, "position")
    )


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's risk and expected profit at discounts of -5 to 40%, holding other features constant."""
    return scenarios.scenario_sweep(
        _read_scorable_deals(spark, data_dir),
        _load_status_model(spark, data_dir),
        "deal_id",
    )


def stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each deal at a 50% discount and more than seven times its size, alongside its normal margin range."""
    return scenarios.stress_test(
        _read_scorable_deals(spark, data_dir),
        _load_status_model(spark, data_dir),
        "deal_id",
    )


def perturbed_portfolio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score 200 resampled deals with noisy prices and new discounts, and report their risk overall and by discount."""
    model = _load_status_model(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    deals = scorable_deals(read_table(spark, data_dir, "deals"))
    columns = (
        "draw_id",
        "deal_id",
        *scenarios.JITTERED_FEATURES,
        DISCOUNT_COLUMN,
        *model.outputs,
        "expected_profit",
    )
    portfolio = pin(
        scenarios.score_perturbed_portfolio(deals, model, "deal_id").select(*columns)
    )
    outputs.report(
        portfolio_probabilities=describe_numeric(portfolio, model.outputs),
        portfolio_by_discount=scenarios.risk_by_discount_bin(portfolio),
    )
    return portfolio


def _load_feature_space_and_model(
    spark: SparkSession, data_dir: str, axes: Sequence[str]
) -> tuple[DataFrame, LinearStatusModel]:
    model = _load_status_model(spark, data_dir)
    return (
        scenarios.build_feature_space(
            labelled_deals(read_table(spark, data_dir, "deals")), model, axes
        ),
        model,
    )


def probability_surface(
    spark: SparkSession, data_dir: str, points: int = 80
) -> DataFrame:
    """Compute win probability over a grid of deal size and discount, with other features at baseline values."""
    grid = scenarios.score_grid(
        *_load_feature_space_and_model(spark, data_dir, GRID_AXES), *GRID_AXES, points
    )
    return grid.select("x_no", "y_no", *GRID_AXES, "p_won")


def decision_regions(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Predict the outcome over a grid of deal size and discount, with other features at baseline values."""
    grid = scenarios.score_grid(
        *_load_feature_space_and_model(spark, data_dir, GRID_AXES), *GRID_AXES, points
    )
    return grid.select("x_no", "y_no", *GRID_AXES, "predicted_class")


def decision_cloud(spark: SparkSession, data_dir: str, points: int = 6000) -> DataFrame:
    """Predict the outcome at random combinations of deal size, discount and quantity."""
    scored_points = scenarios.score_cloud(
        *_load_feature_space_and_model(spark, data_dir, CLOUD_AXES), CLOUD_AXES, points
    )
    return scored_points.select("point_no", *CLOUD_AXES, "predicted_class")
