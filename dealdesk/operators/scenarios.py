"""What-if analysis with a three-class model: sensitivity of risk and expected profit to deal features."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.numeric import sum_columns
from dealdesk.functions.pricing import (
    PENDING_VALUE,
    expected_profit,
    profit_margin,
    expected_value_fraction,
)
from dealdesk.functions.randomness import SEED, uniform_between
from dealdesk.models.base import OutcomeModel
from dealdesk.operators.binning import aggregate_by_bin
from dealdesk.operators.evaluation import OUTCOME_PROBABILITIES
from dealdesk.operators.features import DISCOUNT_COLUMN
from dealdesk.operators.sampling import (
    RANGE_QUANTILES,
    bootstrap,
    jitter,
    resample_uniform,
)
from dealdesk.operators.typical import compute_medians_and_modes
from dealdesk.session import run_concurrently, materialize

SWEEP_DISCOUNTS = tuple(range(-5, 41, 5))
STRESS_DISCOUNT = 50.0

# Features that get independent noise when a deal is perturbed, and the noise's relative standard deviation.
JITTERED_FEATURES = ("msrp", "priceeach", "log_deal_size", "price_to_msrp_ratio")
JITTER = 0.03

GRID_AXES = ("log_deal_size", DISCOUNT_COLUMN)
CLOUD_AXES = (*GRID_AXES, "quantityordered")


def with_profit(scored: DataFrame, pending_value: float = PENDING_VALUE) -> DataFrame:
    """Add ``expected_profit`` and ``profit_margin`` to deals with outcome probabilities."""
    deal_size = F.col("deal_size")
    profit = expected_profit(
        F.col("p_won"), F.col("p_pending"), deal_size, pending_value
    )
    return scored.withColumns(
        {"expected_profit": profit, "profit_margin": profit_margin(profit, deal_size)}
    )


def _weighted_risk_means(row_weight: Column) -> list[Column]:
    columns = (*OUTCOME_PROBABILITIES, "expected_profit")
    return [
        (F.sum(F.col(name) * row_weight) / F.sum(row_weight)).alias(name)
        for name in columns
    ]


def risk_by_discount_bin(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 20, weight: str | None = None
) -> DataFrame:
    """Compute ``n_rows``, mean outcome probabilities and mean ``expected_profit`` per equal-width discount bin.

    For pre-aggregated means, ``weight`` names the column holding the underlying row count.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    aggregations = [
        F.sum(row_weight).alias("n_rows"),
        *_weighted_risk_means(row_weight),
    ]
    return aggregate_by_bin(scored, DISCOUNT_COLUMN, aggregations, bins, by).fillna(
        0, ["n_rows"]
    )


def aggregate_scores_by_discount(
    scores: DataFrame, deals: DataFrame, by: Sequence[str], key: str = "deal_id"
) -> DataFrame:
    """Join logged probabilities to their deals and aggregate to ``n_scores`` and means per distinct discount.

    A deal may have many scores, so they are averaged before the join. The result is materialized
    because binning reads it twice.
    """
    means = [F.avg(name).alias(name) for name in OUTCOME_PROBABILITIES]
    per_deal = scores.groupBy(key, *by).agg(F.count("*").alias("n_scores"), *means)
    deal_profits = with_profit(
        per_deal.join(deals.select(key, DISCOUNT_COLUMN, "deal_size"), key)
    )
    aggregations = [
        F.sum("n_scores").alias("n_scores"),
        *_weighted_risk_means(F.col("n_scores")),
    ]
    return materialize(deal_profits.groupBy(*by, DISCOUNT_COLUMN).agg(*aggregations))


def _value_share_at(place: int) -> Column:
    return expected_value_fraction(F.col(f"p_won_{place}"), F.col(f"p_pending_{place}"))


def scenario_sweep(
    deals: DataFrame,
    model: OutcomeModel,
    key: str,
    discounts: Sequence[float] = SWEEP_DISCOUNTS,
    bins: int = 5,
) -> DataFrame:
    """Return probabilities, profit and margin for each deal and ``discount``, holding other features fixed.

    ``bin_no`` is the equal-width discount bin, and ``bin_profit`` is the deal's mean profit in that bin.
    Everything is computed row-wise, so no shuffle is needed.
    """
    edges = [
        min(discounts) + bin_no * (max(discounts) - min(discounts)) / bins
        for bin_no in range(1, bins)
    ]
    indices_by_bin = defaultdict(list)
    for index, discount in enumerate(discounts):
        indices_by_bin[bisect.bisect_left(edges, discount)].append(index)
    bin_shares = {
        f"_bin_{bin_no}": sum_columns(map(_value_share_at, indices)) / len(indices)
        for bin_no, indices in indices_by_bin.items()
    }
    rows = [
        ", ".join(
            [
                str(index),
                *[f"{name}_{index}" for name in model.outputs],
                str(bin_no),
                f"_bin_{bin_no}",
            ]
        )
        for bin_no, indices in indices_by_bin.items()
        for index in indices
    ]
    stack_expr = f"stack({len(rows)}, {', '.join(rows)}) AS (_place, {', '.join(model.outputs)}, bin_no, _bin_share)"
    wide_scores = model.transform_at(deals, DISCOUNT_COLUMN, discounts).withColumns(
        bin_shares
    )
    return with_profit(wide_scores.selectExpr(key, "deal_size", stack_expr)).select(
        key,
        F.lit(list(discounts))[F.col("_place")].alias("discount"),
        *model.outputs,
        "expected_profit",
        "profit_margin",
        "bin_no",
        F.expr("_bin_share * deal_size AS bin_profit"),
    )


def stress_test(
    deals: DataFrame,
    model: OutcomeModel,
    key: str,
    discount: float = STRESS_DISCOUNT,
    log_shift: float = 2.0,
) -> DataFrame:
    """Score each deal at an extreme discount and ``exp(log_shift)`` times its size, holding price and quantity fixed.

    ``sweep_min_margin`` and ``sweep_max_margin`` give the range of the default sweep for comparison.
    """
    deal_size = F.col("deal_size")
    value_shares = [_value_share_at(index) for index in range(len(SWEEP_DISCOUNTS))]
    stressed = model.transform_at(deals, DISCOUNT_COLUMN, SWEEP_DISCOUNTS).withColumns(
        {
            "sweep_min_margin": F.when(deal_size != 0, F.least(*value_shares) * 100),
            "sweep_max_margin": F.when(deal_size != 0, F.greatest(*value_shares) * 100),
            DISCOUNT_COLUMN: F.lit(discount),
            "log_deal_size": F.col("log_deal_size") + log_shift,
            "deal_size": deal_size * math.exp(log_shift),
        }
    )
    return with_profit(model.transform(stressed)).select(
        key,
        *model.outputs,
        "deal_size",
        "expected_profit",
        "profit_margin",
        "sweep_min_margin",
        "sweep_max_margin",
    )


def perturb(
    deals: DataFrame, key: str, population: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add noise to the price features and resample the discount between the population's ``RANGE_QUANTILES``."""
    return resample_uniform(
        jitter(deals, key, JITTERED_FEATURES, JITTER, seed),
        key,
        DISCOUNT_COLUMN,
        population,
        seed,
    )


def score_perturbed_portfolio(
    deals: DataFrame, model: OutcomeModel, key: str, n: int = 200, seed: int = SEED
) -> DataFrame:
    """Score ``n`` bootstrapped and perturbed deals. Profit is still based on the original deal size."""
    return with_profit(
        model.transform(perturb(bootstrap(deals, key, n, seed), "draw_id", deals, seed))
    )


def run_risk_scenarios(deals: DataFrame, model: OutcomeModel, key: str) -> DataFrame:
    """Compute mean outcome probabilities and expected profit by discount for each ``scenario``.

    ``observed`` bins the unmodified deals and ``portfolio`` bins a perturbed bootstrap sample. ``sweep`` and
    ``stress`` apply one discount to all deals per output row, and also report the mean profit margin.
    """
    deals = materialize(deals.select(key, "deal_size", *model.features.names))

    def summarize_by_bin(scored: DataFrame) -> DataFrame:
        renames = {"bin_lo": "discount_lo", "bin_hi": "discount_hi"}
        materialized = materialize(
            scored.select(DISCOUNT_COLUMN, *model.outputs, "expected_profit")
        )
        return (
            risk_by_discount_bin(materialized)
            .drop("bin_no")
            .withColumnsRenamed(renames)
        )

    def summarize_by_discount(scored: DataFrame, discount: Column) -> DataFrame:
        aggregations = [
            F.count("*").alias("n_rows"),
            *_weighted_risk_means(F.lit(1)),
            F.avg("profit_margin").alias("profit_margin"),
        ]
        return scored.groupBy(
            discount.alias("discount_lo"), discount.alias("discount_hi")
        ).agg(*aggregations)

    builders = {
        "observed": lambda: summarize_by_bin(with_profit(model.transform(deals))),
        "portfolio": lambda: summarize_by_bin(
            score_perturbed_portfolio(deals, model, key)
        ),
        "sweep": lambda: summarize_by_discount(
            scenario_sweep(deals, model, key), F.col("discount")
        ),
        "stress": lambda: summarize_by_discount(
            stress_test(deals, model, key), F.lit(STRESS_DISCOUNT)
        ),
    }
    results = run_concurrently(deals.sparkSession, *builders.values())
    labelled = [
        result.select(F.lit(name).alias("scenario"), "*")
        for name, result in zip(builders, results)
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def build_feature_space(
    deals: DataFrame, model: OutcomeModel, axes: Sequence[str]
) -> DataFrame:
    """Return one row with each model feature's median or mode, and ``_lo`` and ``_hi`` bounds for the ``axes``."""
    features = model.features
    return compute_medians_and_modes(
        deals,
        features.numeric,
        features.categorical,
        further=RANGE_QUANTILES,
        further_for=axes,
    )


def score_grid(
    feature_space: DataFrame, model: OutcomeModel, x: str, y: str, n_points: int
) -> DataFrame:
    """Return probabilities and ``predicted_class`` on a square grid of two features, others at their median or mode."""
    grid = feature_space
    for feature, index_column in ((x, "x_no"), (y, "y_no")):
        grid = grid.withColumn(
            index_column, F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        lower = F.col(f"{feature}_lo")
        upper = F.col(f"{feature}_hi")
        grid = grid.withColumn(
            feature, lower + (upper - lower) * F.col(index_column) / (n_points - 1)
        )
    scored = model.transform(grid)
    return scored.select(
        "x_no",
        "y_no",
        x,
        y,
        *model.outputs,
        model.prediction().alias("predicted_class"),
    )


def score_cloud(
    feature_space: DataFrame,
    model: OutcomeModel,
    axes: Sequence[str],
    n_points: int,
    seed: int = SEED,
) -> DataFrame:
    """Return probabilities and ``predicted_class`` for uniformly sampled ``axes``, others at their median or mode."""
    sampled_axes = {
        name: uniform_between(
            F.col(f"{name}_lo"), F.col(f"{name}_hi"), "point_no", f"cloud {name}", seed
        )
        for name in axes
    }
    points = feature_space.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    ).withColumns(sampled_axes)
    return model.transform(points).select(
        "point_no", *axes, *model.outputs, model.prediction().alias("predicted_class")
    )
