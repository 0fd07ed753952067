"""Jobs that evaluate previous models and training runs from their logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.pricing import WON
from dealdesk.operators import evaluation, scenarios, training_logs
from dealdesk.operators.features import filter_valid_prices, add_derived_features
from dealdesk.sources.tables import read_table

_LABEL = "actual_class"
_MODEL_AND_SPLIT = ("model_name", "split_name")


def _read_evaluated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_labelled_scores(
        read_table(spark, data_dir, "score_log"), _LABEL
    )


def _is_won() -> Column:
    return F.col(_LABEL) == WON


def _aggregate_by_model_and_split(
    spark: SparkSession, data_dir: str, **metrics: Column
) -> DataFrame:
    aggregations = [metric.alias(name) for name, metric in metrics.items()]
    return (
        _read_evaluated_scores(spark, data_dir)
        .groupBy(*_MODEL_AND_SPLIT)
        .agg(F.count("*").alias("n_rows"), *aggregations)
    )


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-class and binary (closed vs. not closed) accuracy per model and split."""
    closed_accuracy = evaluation.binary_accuracy(_is_won(), "p_won")
    return _aggregate_by_model_and_split(
        spark,
        data_dir,
        accuracy=evaluation.accuracy(_LABEL),
        closed_accuracy=closed_accuracy,
    )


def log_loss_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-class and binary (closed vs. not closed) log loss per model and split."""
    closed_log_loss = evaluation.binary_log_loss(_is_won(), "p_won")
    return _aggregate_by_model_and_split(
        spark,
        data_dir,
        log_loss=evaluation.log_loss(_LABEL),
        closed_log_loss=closed_log_loss,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, with won deals as the positive class."""
    return evaluation.roc_auc(
        _read_evaluated_scores(spark, data_dir), _is_won(), "p_won", _MODEL_AND_SPLIT
    )


def roc_auc_thresholded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve at 200 thresholds and its AUC, with won deals as the positive class."""
    return evaluation.roc_curve(
        _read_evaluated_scores(spark, data_dir), _is_won(), "p_won", _MODEL_AND_SPLIT
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's rows by true and predicted class."""
    return evaluation.confusion_matrix(
        _read_evaluated_scores(spark, data_dir), _LABEL, _MODEL_AND_SPLIT
    )


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual class counts per model, to detect classes that a model never predicts."""
    diagonal = confusion_matrix(spark, data_dir).filter(
        "actual_class = predicted_class"
    )
    return diagonal.selectExpr(
        *_MODEL_AND_SPLIT,
        "actual_class AS class_id",
        "predicted_total AS n_predicted",
        "actual_total AS n_actual",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with macro and weighted averages."""
    return evaluation.classification_report(
        _read_evaluated_scores(spark, data_dir), _LABEL, _MODEL_AND_SPLIT
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed class frequencies in ten bins."""
    return evaluation.calibration_curve(
        _read_evaluated_scores(spark, data_dir), _LABEL, _MODEL_AND_SPLIT
    )


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model's logged probabilities are present, in range and sum to 1."""
    return evaluation.probability_summary(
        read_table(spark, data_dir, "score_log"), _MODEL_AND_SPLIT
    )


def _holdout_risk(spark: SparkSession, data_dir: str, deals: DataFrame) -> DataFrame:
    scores = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "score_log")
    ).filter("split_name = 'test'")
    per_discount = scenarios.aggregate_scores_by_discount(
        scores, add_derived_features(filter_valid_prices(deals)), ["model_name"]
    )
    return scenarios.risk_by_discount_bin(
        per_discount, ["model_name"], weight="n_scores"
    )


def probability_by_discount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean outcome probabilities on its test split across 20 discount bins."""
    return _holdout_risk(spark, data_dir, read_table(spark, data_dir, "deals")).drop(
        "expected_profit"
    )


def expected_profit_by_discount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean expected profit on its test split across 20 discount bins."""
    deals = read_table(spark, data_dir, "deals").filter("quantityordered >= 0")
    return _holdout_risk(spark, data_dir, deals).select(
        "model_name", "bin_no", "bin_hi", "n_rows", "expected_profit"
    )


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each training run's batch logs into per-epoch loss, accuracy and gradient norm."""
    return training_logs.epoch_summary(read_table(spark, data_dir, "batch_log"))


def epoch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the steps at which the epoch changes in each training run."""
    return training_logs.epoch_boundaries(read_table(spark, data_dir, "batch_log"))


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged run and return its stopping point and best epoch."""
    return training_logs.early_stops(read_table(spark, data_dir, "batch_log"))
