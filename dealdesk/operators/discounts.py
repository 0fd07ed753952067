"""Compute expected revenue over a discount grid and recommend the discount that maximizes it.

A context is a real or hypothetical deal with the close model's features. Along a revenue curve only the
discount feature varies, and the discount is applied to ``priceeach * quantityordered``.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.literals import double_sql, name_sql
from dealdesk.functions.numeric import finite_or_null, is_finite
from dealdesk.functions.pricing import expected_revenue
from dealdesk.functions.probability import sigmoid
from dealdesk.models.base import OutcomeModel
from dealdesk.models.linear import LinearCloseModel
from dealdesk.operators.cleaning import strip_text
from dealdesk.operators.features import DISCOUNT_COLUMN, REQUIRED_FIELDS, is_filled

RECOMMENDATION_COLUMNS = ("best_discount", "p_close", "expected_revenue")

# Default discount grid, in percent, for contexts that do not specify one.
DEFAULT_GRID = {"discount_min": 0.0, "discount_max": 40.0, "discount_step": 1.0}

# These limits keep a grid to at most 2,001 points.
MAX_ABS_DISCOUNT = 100.0
MIN_DISCOUNT_STEP = 0.1


def with_grid_defaults(
    contexts: DataFrame, defaults: Mapping[str, float] = DEFAULT_GRID
) -> DataFrame:
    """Fill null or missing grid settings with their defaults."""
    existing_columns = set(contexts.columns)
    return contexts.withColumns(
        {
            name: (
                F.coalesce(name, F.lit(value))
                if name in existing_columns
                else F.lit(value)
            )
            for name, value in defaults.items()
        }
    )


def _is_complete() -> Column:
    """Return a predicate that is true if a request has all close model inputs, and false or null otherwise."""
    return reduce(
        operator.and_,
        map(is_filled, REQUIRED_FIELDS),
        is_finite(F.col("quantityordered")),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Convert quote requests to contexts and add a rejection ``reason``, which is null for valid requests."""
    discount_min, discount_max, step = map(F.col, DEFAULT_GRID)
    is_complete = _is_complete()
    is_valid_range = (
        (discount_min >= -MAX_ABS_DISCOUNT)
        & (discount_min <= discount_max)
        & (discount_max <= MAX_ABS_DISCOUNT)
    )
    is_valid_grid = is_valid_range & is_finite(step) & (step >= MIN_DISCOUNT_STEP)
    reason = (
        F.when(is_complete & is_valid_grid, None)
        .when(is_complete, "bad_grid")
        .otherwise("incomplete")
    )
    return strip_text(
        with_grid_defaults(requests).withColumn("reason", reason), ["productline"]
    )


def valid_contexts(requests: DataFrame) -> DataFrame:
    """Return contexts for the quote requests that pass validation."""
    return validate_requests(requests).filter("reason IS NULL").drop("reason")


def _with_grid_size(contexts: DataFrame) -> DataFrame:
    """Apply grid defaults and add ``n_grid`` and ``list_revenue``.

    The grid ends at the point nearest ``discount_max``, or one step earlier if that point exceeds it as a double.
    """
    nearest_index = "rint(try_divide(discount_max - discount_min, discount_step))"
    n_grid = f"int({nearest_index}) + int(discount_min + {nearest_index} * discount_step <= discount_max)"
    return with_grid_defaults(contexts).selectExpr(
        "*", f"{n_grid} AS n_grid", "priceeach * quantityordered AS list_revenue"
    )


def _grid_point(index: Column) -> Column:
    return F.col("discount_min") + index * F.col("discount_step")


def _score_grid_point(
    contexts: DataFrame, model: OutcomeModel, index: Column
) -> DataFrame:
    """Set the discount feature to a grid point, and add its ``p_close`` and ``expected_revenue``."""
    scored_df = model.transform(
        contexts.withColumn(DISCOUNT_COLUMN, _grid_point(index))
    )
    return scored_df.withColumn(
        "expected_revenue",
        expected_revenue(*map(F.col, ["list_revenue", DISCOUNT_COLUMN, "p_close"])),
    )


def _score_all_grid_points(contexts: DataFrame, model: OutcomeModel) -> DataFrame:
    grid_df = contexts.withColumn("grid_no", F.expr("explode(sequence(0, n_grid - 1))"))
    return _score_grid_point(grid_df, model, F.col("grid_no"))


def _search_grid(contexts: DataFrame, model: OutcomeModel, key: str) -> DataFrame:
    """Find the best discount for any model by grid search. Partial aggregation limits the shuffle to one row per context."""
    sort_key = F.struct(
        "expected_revenue", -F.col("grid_no"), DISCOUNT_COLUMN, "p_close"
    )
    passthrough_aggs = [
        F.first(name_sql(name)).alias(name) for name in contexts.columns if name != key
    ]
    best_df = (
        _score_all_grid_points(contexts, model)
        .groupBy(key)
        .agg(*passthrough_aggs, F.max(sort_key).alias("_best"))
    )
    return best_df.select("*", "_best.*")


def _solve_for_peak(contexts: DataFrame, model: LinearCloseModel) -> DataFrame:
    """Find the best discount for a logistic model by comparing the two grid points around the revenue peak.

    With the score ``s + w * d``, revenue is proportional to ``(100 - d) * sigmoid(s + w * d)``. For ``w > 0``
    that is log-concave, and peaks at ``d = 100 - (1 + y) / w`` where ``y + ln(y) = s + 100 * w - 1``. Three
    Newton iterations solve for ``y``. Falls back to a full grid search for contexts where this does not apply,
    or where floating-point underflow would create ties.
    """
    slope = model.slope(1, DISCOUNT_COLUMN)
    target = f"(_score + {double_sql(100 * slope - 1)})"
    can_use_newton = f"{1e-6 < slope < 1} AND list_revenue BETWEEN 1e-50 AND 1e50 AND abs({target}) < 300"
    solver_df, (score_column,) = model.with_scores(
        contexts.withColumn(DISCOUNT_COLUMN, F.lit(0.0))
    )
    solver_df = solver_df.withColumnRenamed(score_column, "_score")
    solver_df = solver_df.withColumn(
        "_y", F.expr(f"IF({can_use_newton}, log1p(exp({target})), NULL)")
    )
    for _ in range(3):
        solver_df = solver_df.withColumn(
            "_y", F.expr(f"_y * (1 + {target} - ln(_y)) / (1 + _y)")
        )
    steps_to_peak = f"(100 - try_divide(1 + _y, {double_sql(slope)}) - discount_min) / discount_step"
    solver_df = solver_df.withColumn(
        "_before",
        F.expr(f"int(least(greatest(floor({steps_to_peak}), 0), n_grid - 1))"),
    )

    def compute_revenue(index: Column) -> Column:
        discount = _grid_point(index)
        return expected_revenue(
            F.col("list_revenue"), discount, sigmoid(F.col("_score") + slope * discount)
        )

    lower_index = F.col("_before")
    upper_index = F.expr("least(_before + 1, n_grid - 1)")
    grid_revenues = F.transform(
        F.expr("sequence(0, n_grid - 1)"),
        lambda index: F.struct(compute_revenue(index), -index),
    )
    best_index = (
        F.when(F.col("_y").isNull(), -F.array_max(grid_revenues)["col2"])
        .when(compute_revenue(upper_index) > compute_revenue(lower_index), upper_index)
        .otherwise(lower_index)
    )
    return _score_grid_point(solver_df, model, best_index)


def recommend_discount(contexts: DataFrame, model: OutcomeModel, key: str) -> DataFrame:
    """Add ``n_grid``, ``list_revenue``, and ``best_discount`` with its ``p_close`` and ``expected_revenue``.

    The best discount is the grid point with the highest expected revenue; ties go to the lowest discount.
    ``key`` uniquely identifies a context. A logistic model needs no shuffle, and its runtime is independent
    of grid size unless it falls back to a full grid search.
    """
    prepared_df = _with_grid_size(contexts.drop(DISCOUNT_COLUMN))
    best_df = (
        _solve_for_peak(prepared_df, model)
        if isinstance(model, LinearCloseModel)
        else _search_grid(prepared_df, model, key)
    )
    return best_df.withColumnRenamed(DISCOUNT_COLUMN, "best_discount").select(
        *prepared_df.columns, *RECOMMENDATION_COLUMNS
    )


def recommend_for_requests(
    requests: DataFrame, model: LinearCloseModel, key: str
) -> DataFrame:
    """Recommend a discount for each quote request in one pass; recommendations are null where ``is_valid`` is false."""
    validated_df = validate_requests(requests).withColumn(
        "is_valid", F.col("reason").isNull()
    )

    def null_if_invalid(columns: Iterable[str]) -> dict[str, Column]:
        return {name: F.when(F.col("is_valid"), F.col(name)) for name in columns}

    return recommend_discount(
        validated_df.withColumns(null_if_invalid(DEFAULT_GRID)), model, key
    ).withColumns(null_if_invalid(RECOMMENDATION_COLUMNS))


def score_requested_discounts(
    requests: DataFrame, model: OutcomeModel, key: str
) -> DataFrame:
    """Score each request at its requested discount, without clipping. Null or non-finite discounts default to 0.

    Returns ``key``, ``is_valid``, ``discount``, ``list_revenue``, ``p_close`` and ``expected_revenue``; the last
    three are null for an incomplete request. Grid settings are ignored, and no shuffle is required.
    """
    requested_discount = F.coalesce(finite_or_null(F.col("asked_discount")), F.lit(0.0))
    is_valid = F.col("is_valid")
    validated_df = strip_text(requests, ["productline"]).withColumns(
        {
            "is_valid": F.coalesce(_is_complete(), F.lit(False)),
            "discount": requested_discount,
            DISCOUNT_COLUMN: requested_discount,
        }
    )
    # Models reject missing numeric features, so incomplete requests are scored on zeros and their scores discarded.
    numeric_features = {
        name: F.when(is_valid, F.col(name)).otherwise(0)
        for name in model.features.numeric
    }
    quotes = model.transform(validated_df.withColumns(numeric_features)).select(
        key,
        "is_valid",
        "discount",
        F.when(is_valid, F.expr("priceeach * quantityordered")).alias("list_revenue"),
        F.when(is_valid, F.col("p_close")).alias("p_close"),
    )
    return quotes.withColumn(
        "expected_revenue",
        expected_revenue(*map(F.col, ["list_revenue", "discount", "p_close"])),
    )


def discount_curve(contexts: DataFrame, model: OutcomeModel, key: str) -> DataFrame:
    """Return one row per context and grid point, with ``grid_no``, ``discount``, ``p_close`` and revenue metrics.

    ``expected_revenue`` is net of the discount and ``expected_profit`` is not. ``is_best`` flags the
    recommended point. ``scaled_p_close`` is ``p_close`` times the best revenue, for plotting both on one axis.
    The best point is computed first to avoid shuffling or sorting the exploded rows.
    """
    recommendations = recommend_discount(contexts, model, key).withColumnRenamed(
        "expected_revenue", "_best_revenue"
    )
    return _score_all_grid_points(recommendations, model).selectExpr(
        *map(name_sql, contexts.drop(DISCOUNT_COLUMN).columns),
        "grid_no",
        f"{DISCOUNT_COLUMN} AS discount",
        "p_close",
        "p_close * list_revenue AS expected_profit",
        "expected_revenue",
        "p_close * _best_revenue AS scaled_p_close",
        f"{DISCOUNT_COLUMN} = best_discount AS is_best",
    )


def policy_uplift(
    deals: DataFrame, model: OutcomeModel, key: str, *by: str
) -> DataFrame:
    """Compare expected revenue per group with no discount and with each deal's recommended discount."""
    baseline_df = model.transform(
        deals.withColumn(DISCOUNT_COLUMN, F.lit(0.0))
    ).withColumnRenamed("p_close", "p_at_zero")
    baseline_revenue = F.sum(F.col("list_revenue") * F.col("p_at_zero"))
    best_revenue = F.sum("expected_revenue")
    return (
        recommend_discount(baseline_df, model, key)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_deals"),
            F.avg("best_discount").alias("mean_best_discount"),
            baseline_revenue.alias("revenue_at_zero"),
            best_revenue.alias("revenue_at_best"),
            F.try_divide(best_revenue, baseline_revenue).alias("uplift_ratio"),
        )
    )
