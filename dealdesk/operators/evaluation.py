"""Evaluation metrics for predicted probabilities.

Metrics are computed from a scored DataFrame, so they are model-agnostic, and are grouped by ``by``, so
multiple models and splits can be evaluated in one pass. ``label_col`` is the true class column;
probability columns are listed in class order.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealdesk.functions.numeric import sum_columns, is_finite, fraction_where
from dealdesk.functions.probability import (
    DECISION_THRESHOLD,
    argmax_class,
    label_probability,
    row_log_loss,
)
from dealdesk.operators.binning import with_bin_number, fill_missing_bins
from dealdesk.operators.ordering import (
    compute_range_boundaries,
    running_sum,
    with_running_aggregates,
    with_range_id,
)

OUTCOME_PROBABILITIES = ("p_lost", "p_pending", "p_won")
ROC_THRESHOLDS = 200

# Offset the first and last ROC thresholds outside [0, 1] so the curve includes (0, 0) and (1, 1).
_THRESHOLD_EPSILON = 1e-7


def filter_valid_scores(
    scored_df: DataFrame, probability_cols: Sequence[str] = OUTCOME_PROBABILITIES
) -> DataFrame:
    """Return rows whose probabilities are all in [0, 1]."""
    return scored_df.filter(
        " AND ".join(f"{name} BETWEEN 0 AND 1" for name in probability_cols)
    )


def filter_labelled_scores(
    scored_df: DataFrame,
    label_col: str,
    probability_cols: Sequence[str] = OUTCOME_PROBABILITIES,
) -> DataFrame:
    """Return rows with valid probabilities and a valid class label."""
    return filter_valid_scores(scored_df, probability_cols).filter(
        F.col(label_col).between(0, len(probability_cols) - 1)
    )


def accuracy(
    label_col: str, probability_cols: Sequence[str] = OUTCOME_PROBABILITIES
) -> Column:
    """Return an aggregate expression for the fraction of rows whose predicted class matches the label."""
    return fraction_where(argmax_class(probability_cols) == F.col(label_col))


def log_loss(
    label_col: str, probability_cols: Sequence[str] = OUTCOME_PROBABILITIES
) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    return F.avg(row_log_loss(label_probability(F.col(label_col), probability_cols)))


def binary_accuracy(is_positive: Column, score_col: str) -> Column:
    """Return an aggregate expression for binary accuracy, treating scores above 0.5 as positive."""
    return fraction_where((F.col(score_col) > DECISION_THRESHOLD) == is_positive)


def binary_log_loss(is_positive: Column, score_col: str) -> Column:
    """Return an aggregate expression for binary log loss."""
    return F.avg(
        row_log_loss(
            F.when(is_positive, F.col(score_col)).otherwise(1 - F.col(score_col))
        )
    )


def _class_counts(is_positive: Column) -> list[Column]:
    return [
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    ]


def roc_auc(
    scored_df: DataFrame, is_positive: Column, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC as the fraction of correctly ranked positive-negative pairs.

    Ties count as 0.5. Pairs are never materialized: each distinct score only needs the count of negatives below it.
    Each score range is aggregated to one row, and cross-range pairs are counted from those, so scores are grouped once.
    """
    running_aggs = {"lower": running_sum(F.col("negatives"))}
    negatives_below = F.coalesce("lower", F.lit(0)).cast("double")
    per_score_df = scored_df.groupBy(*by, score_col).agg(*_class_counts(is_positive))
    bucketed_df = with_range_id(
        per_score_df,
        score_col,
        compute_range_boundaries(scored_df, score_col),
        "_range",
    )
    partition_cols = [*by, "_range"]
    within_range_df = with_running_aggregates(
        bucketed_df, score_col, [], running_aggs, partition_cols
    )
    per_range_df = within_range_df.groupBy(*partition_cols).agg(
        F.sum(F.col("positives") * (negatives_below + F.col("negatives") / 2)).alias(
            "inner_pairs"
        ),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )
    cumulative_df = with_running_aggregates(
        per_range_df, "_range", [], running_aggs, by
    )
    concordant_pairs = F.sum(
        F.col("inner_pairs") + F.col("positives") * negatives_below
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.try_divide(
            concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def roc_curve(
    scored_df: DataFrame,
    is_positive: Column,
    score_col: str,
    by: Sequence[str] = (),
    n_thresholds: int = ROC_THRESHOLDS,
) -> DataFrame:
    """Compute the ROC curve at evenly spaced thresholds, with the trapezoidal AUC on every row."""
    last_index = n_thresholds - 1
    # A row's bin is the highest threshold that its score exceeds.
    binned_df = with_bin_number(
        scored_df, score_col, lambda i: i / last_index, last_index, right_closed=True
    )
    per_bin_df = fill_missing_bins(
        binned_df.groupBy(*by, "bin_no").agg(*_class_counts(is_positive)),
        n_thresholds,
        by,
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(F.desc("bin_no"))
    bin_no = F.col("bin_no")
    threshold = (
        F.when(bin_no == 0, -_THRESHOLD_EPSILON)
        .when(bin_no == last_index, 1 + _THRESHOLD_EPSILON)
        .otherwise(bin_no / last_index)
    )
    counts_df = per_bin_df.fillna(0, ["positives", "negatives"]).withColumns(
        {
            "true_positives": F.sum("positives").over(cumulative_window),
            "false_positives": F.sum("negatives").over(cumulative_window),
            "n_positive": F.sum("positives").over(group_window).cast("double"),
            "n_negative": F.sum("negatives").over(group_window),
        }
    )
    trapezoid_area = F.expr(
        "try_divide(negatives * (true_positives - positives / 2), n_positive * n_negative)"
    )
    return counts_df.select(
        *by,
        bin_no.alias("threshold_no"),
        threshold.alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "n_positive").alias("tpr"),
        F.try_divide("false_positives", "n_negative").alias("fpr"),
        F.sum(trapezoid_area).over(group_window).alias("auc"),
    )


def confusion_matrix(
    scored_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    probability_cols: Sequence[str] = OUTCOME_PROBABILITIES,
) -> DataFrame:
    """Count rows per (actual, predicted) class pair, including zero counts and both marginal totals."""
    n_classes = len(probability_cols)
    cell_index = (F.col(label_col) * n_classes + argmax_class(probability_cols)).alias(
        "bin_no"
    )
    matrix_df = fill_missing_bins(
        scored_df.groupBy(*by, cell_index).count(), n_classes * n_classes, by
    ).select(
        *by,
        F.floor(F.col("bin_no") / n_classes).cast("int").alias("actual_class"),
        (F.col("bin_no") % n_classes).alias("predicted_class"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
    )
    return matrix_df.withColumns(
        {
            "actual_total": F.sum("n_rows").over(
                Window.partitionBy(*by, "actual_class")
            ),
            "predicted_total": F.sum("n_rows").over(
                Window.partitionBy(*by, "predicted_class")
            ),
        }
    )


def classification_report(
    scored_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    probability_cols: Sequence[str] = OUTCOME_PROBABILITIES,
) -> DataFrame:
    """Compute precision, recall and F1 for each class present, plus 'macro' and 'weighted' averages.

    Undefined ratios are treated as 0.
    """
    diagonal_df = confusion_matrix(scored_df, label_col, by, probability_cols).filter(
        "actual_class = predicted_class AND actual_total + predicted_total > 0"
    )
    group_window = Window.partitionBy(*by)
    metric_exprs = {
        "precision_score": "try_divide(n_rows, predicted_total)",
        "recall_score": "try_divide(n_rows, actual_total)",
        "f1_score": "2 * n_rows / (actual_total + predicted_total)",
    }
    # Every report line is a weighted average over classes; a per-class line averages over only that class.
    report_lines_expr = "stack(3, string(actual_class), 1L, 'macro', 1L, 'weighted', actual_total) AS (report_line, weight)"
    return (
        diagonal_df.withColumn(
            "accuracy",
            F.sum("n_rows").over(group_window)
            / F.sum("actual_total").over(group_window),
        )
        .selectExpr("*", report_lines_expr)
        .groupBy(*by, "report_line")
        .agg(
            *[
                F.expr(f"sum(weight * coalesce({ratio}, 0)) / sum(weight) AS {name}")
                for name, ratio in metric_exprs.items()
            ],
            F.sum("actual_total").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def calibration_curve(
    scored_df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    probability_cols: Sequence[str] = OUTCOME_PROBABILITIES,
    n_bins: int = 10,
) -> DataFrame:
    """Compute one-vs-rest calibration: mean prediction and observed rate per class and non-empty probability bin."""
    per_class_df = scored_df.select(
        *by,
        label_col,
        F.posexplode(F.array(*probability_cols)).alias("class_id", "predicted"),
    )
    binned_df = with_bin_number(
        per_class_df, "predicted", lambda i: i / n_bins, n_bins, right_closed=True
    )
    return binned_df.groupBy(*by, "class_id", "bin_no").agg(
        F.count("*").alias("n_rows"),
        F.avg("predicted").alias("mean_predicted"),
        fraction_where(F.col(label_col) == F.col("class_id")).alias("observed_rate"),
    )


def probability_summary(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize outcome probabilities as a sanity check: range, means and maximum deviation of row sums from 1."""
    probabilities = [F.col(name) for name in OUTCOME_PROBABILITIES]
    is_scored = F.col("_is_scored")
    max_probability = F.when(is_scored, F.greatest(*probabilities))
    return (
        scored_df.withColumn(
            "_is_scored", reduce(operator.and_, map(is_finite, probabilities))
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_if(is_scored)).alias("n_unscored"),
            F.min(F.when(is_scored, F.least(*probabilities))).alias("min_p"),
            F.max(max_probability).alias("max_p"),
            *[
                F.avg(F.when(is_scored, F.col(name))).alias(
                    f"mean_{name.removeprefix('p_')}"
                )
                for name in OUTCOME_PROBABILITIES
            ],
            F.avg(max_probability).alias("mean_top_p"),
            F.round(
                F.max(F.when(is_scored, F.abs(sum_columns(probabilities) - 1))), 9
            ).alias("max_sum_gap"),
        )
    )


def close_report(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate ``p_close`` against ``is_closed`` per group: accuracy, log loss, AUC and min/mean/max score."""
    is_closed = F.col("is_closed") == 1
    metrics_df = scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        binary_accuracy(is_closed, "p_close").alias("accuracy"),
        binary_log_loss(is_closed, "p_close").alias("log_loss"),
        F.min("p_close").alias("min_p"),
        F.avg("p_close").alias("mean_p"),
        F.max("p_close").alias("max_p"),
    )
    return metrics_df.join(
        roc_auc(scored_df, is_closed, "p_close", by).select(*by, "auc"), list(by)
    )


def outcome_report(
    scored_df: DataFrame, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute accuracy, log loss and mean confidence per group. The job fails if probabilities do not sum to 1."""
    max_sum_error = F.max(F.abs(sum_columns(map(F.col, OUTCOME_PROBABILITIES)) - 1))
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        accuracy(label_col).alias("accuracy"),
        log_loss(label_col).alias("log_loss"),
        F.avg(F.greatest(*OUTCOME_PROBABILITIES)).alias("mean_top_p"),
        F.when(max_sum_error < 1e-9, max_sum_error)
        .otherwise(F.raise_error("A row's probabilities do not sum to 1"))
        .alias("max_sum_gap"),
    )
