"""Jobs that train the four outcome models, evaluate them on held-out deals and run inference.

Encoding, class weights and early stopping use training rows only. Models are stored under ``models/``
in the output directory, and their holdout reports under ``reports/``. Each model is tagged with a hash of
its input fingerprint and settings, which are recorded in ``_origin.json``. A job that finds a matching
model in its output directory loads it instead of refitting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.randomness import SEED
from dealdesk.models.backtest import backtest
from dealdesk.models.base import CLOSE_FEATURES, STATUS_LINEAR_FEATURES, OutcomeModel
from dealdesk.models.linear import LinearStatusModel
from dealdesk.models.logistic import LOSS_WEIGHT, fit_status_logistic
from dealdesk.models.network_gradients import batch_log, batch_measures
from dealdesk.models.network_training import (
    CLOSE_NETWORK,
    STATUS_NETWORK,
    NetworkFit,
    NetworkSettings,
    continue_training,
    fit_network,
)
from dealdesk.models.trees import (
    MAX_DEPTH,
    LEARNING_RATE,
    MODEL_FILE,
    NUM_TREES,
    BoostedTrees,
    fit_close_trees,
)
from dealdesk.operators import discounts, evaluation, scenarios
from dealdesk.operators.features import (
    filter_complete_deals,
    labelled_deals,
    filter_priced_deals,
)
from dealdesk.operators.ordering import with_rank
from dealdesk.operators.sampling import stratified_split
from dealdesk.operators.sizing import (
    join_lookup,
    create_local_dataframe,
    repartition_small_input,
)
from dealdesk.operators.training_logs import epoch_summary
from dealdesk.operators.typical import filter_segment, median_deals
from dealdesk.session import run_concurrently, get_stable_path, materialize
from dealdesk.sources.files import write_json
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import fingerprint, read_table, table_path

_KEY = "deal_id"
_TRAIN = "split_name = 'train'"
_TEST = "split_name = 'test'"


def _publish_scores(
    outputs: Outputs, name: str, model: OutcomeModel, deals: DataFrame
) -> DataFrame:
    """Score the train and test deals once and write the result for all reports to reuse."""
    scored = model.transform(repartition_small_input(deals, _KEY))
    columns = (
        _KEY,
        "split_name",
        model.features.label,
        *model.outputs,
        model.prediction().alias("predicted"),
    )
    return outputs.table(f"{name}_scores").replace(scored.select(*columns))


def _get_or_fit_model_path(
    outputs: Outputs,
    data_dir: str,
    name: str,
    settings: object,
    fit_and_save: Callable[[str], None],
) -> str:
    """Return the model directory for these deals and settings, calling ``fit_and_save`` only if none exists."""
    spark = outputs.spark
    provenance = {
        "fingerprint": fingerprint(spark, data_dir, "deals"),
        "settings": repr(settings),
        "split_seed": SEED,
    }
    tag = hashlib.sha256(repr(provenance).encode()).hexdigest()[:16]

    def write_model(model_dir: str) -> None:
        fit_and_save(model_dir)
        write_json(
            spark,
            f"{model_dir}/_origin.json",
            {"deals": table_path(spark, data_dir, "deals"), **provenance},
        )

    return outputs.model(name).find(tag) or outputs.model(name).publish(
        write_model, tag
    )


def _split_labelled_deals(
    spark: SparkSession, data_dir: str, test_share: float = 0.2
) -> DataFrame:
    return stratified_split(
        labelled_deals(read_table(spark, data_dir, "deals")),
        _KEY,
        "status_class",
        test_share,
    )


def _split_complete_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(
        filter_complete_deals(read_table(spark, data_dir, "deals")), _KEY, "is_closed"
    )


def _select_holdout(deals: DataFrame) -> DataFrame:
    return deals.filter(_TEST).select(*CLOSE_FEATURES.names, CLOSE_FEATURES.label)


def _get_or_fit_trees_path(
    outputs: Outputs, data_dir: str, trees: int, split: DataFrame | None = None
) -> str:
    """Return the directory of the tree model and its ``holdout``. Deals are read only if fitting is needed."""
    settings = {"trees": trees, "depth": MAX_DEPTH, "learning_rate": LEARNING_RATE}

    def fit_and_save(model_dir: str) -> None:
        deals = (
            _split_complete_deals(outputs.spark, data_dir) if split is None else split
        )
        fit_close_trees(deals.filter(_TRAIN), _KEY, **settings).save(model_dir)
        _select_holdout(deals).write.parquet(f"{model_dir}/holdout")

    return _get_or_fit_model_path(
        outputs,
        data_dir,
        "close_trees",
        (CLOSE_FEATURES, settings, MODEL_FILE),
        fit_and_save,
    )


def _export_holdout(outputs: Outputs, deals: DataFrame) -> DataFrame:
    return outputs.csv_table("close_holdout").replace(_select_holdout(deals))


def _rank_feature_importances(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    importances = create_local_dataframe(
        spark, model.feature_importances().items(), "feature string, importance double"
    )
    return with_rank(importances, "importance_rank", F.desc("importance"), "feature")


def export_close_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the boosted trees' test set to the CSV table ``close_holdout`` without training, and return it."""
    return _export_holdout(
        Outputs(spark, output_dir), _split_complete_deals(spark, data_dir)
    )


def train_close_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train boosted trees to predict whether a deal closes, save the model and test set, and score all deals."""
    outputs = Outputs(spark, output_dir)
    deals = _split_complete_deals(spark, data_dir)
    model = BoostedTrees.load(_get_or_fit_trees_path(outputs, data_dir, trees, deals))
    _export_holdout(outputs, deals)
    scores = _publish_scores(outputs, "close_trees", model, deals)
    outputs.report(close_trees=evaluation.close_report(scores, ["split_name"]))
    return scores


def tree_feature_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train the boosted trees and rank their features by share of the split gain."""
    outputs = Outputs(spark, output_dir)
    model = BoostedTrees.load(_get_or_fit_trees_path(outputs, data_dir, trees))
    return outputs.table("tree_feature_importances").replace(
        _rank_feature_importances(spark, model)
    )


def saved_model_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Score each open deal's requested discount with the saved tree model, fitting it only if missing or stale.

    Writes the quotes to ``model_quotes`` and reports the loaded model's test accuracy and feature importances.
    Without an ``output_dir``, runs on the same ``data_dir`` reuse one model at a stable path in the shared directory.
    """
    outputs = Outputs(
        spark, output_dir or get_stable_path(spark, f"quotes for {data_dir}")
    )
    requests = repartition_small_input(
        read_table(spark, data_dir, "deal_contexts"), "context_id"
    )
    model_dir = _get_or_fit_trees_path(outputs, data_dir, trees)
    model = BoostedTrees.load(model_dir)
    accuracy = evaluation.binary_accuracy(
        F.col(CLOSE_FEATURES.label) == 1, "p_close"
    ).alias("accuracy")
    test_metrics = model.transform(spark.read.parquet(f"{model_dir}/holdout")).agg(
        F.count("*").alias("n_test"), accuracy
    )
    outputs.report(
        quote_model_accuracy=test_metrics,
        quote_model_importances=_rank_feature_importances(spark, model),
    )
    return outputs.table("model_quotes").replace(
        discounts.score_requested_discounts(requests, model, "context_id")
    )


def tree_discount_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = NUM_TREES,
    productline: str | None = None,
) -> DataFrame:
    """Train the boosted trees and score the median deal of one or all product lines at discounts of 0 to 40%."""
    outputs = Outputs(spark, output_dir)
    model = BoostedTrees.load(_get_or_fit_trees_path(outputs, data_dir, trees))
    deals = filter_complete_deals(read_table(spark, data_dir, "deals"))
    medians = median_deals(filter_segment(deals, productline)).drop("n_deals")
    curves = discounts.discount_curve(medians, model, "productline").selectExpr(
        "productline",
        "int(discount) AS discount",
        *medians.columns[1:],
        "p_close",
        "expected_profit",
    )
    # Keep each curve in one file. Avoid partitionBy: product lines are free text and make poor directory names.
    sorted_curves = curves.repartition("productline").sortWithinPartitions(
        "productline", "discount"
    )
    return outputs.table("tree_discount_curves").replace(sorted_curves)


def _history(spark: SparkSession, fit: NetworkFit) -> DataFrame:
    rows = [
        (
            entry.number,
            *astuple(entry.train),
            *astuple(entry.valid),
            entry.number == fit.best_round,
        )
        for entry in fit.history
    ]
    metric_fields = [
        f"{split}_{metric} double"
        for split in ("train", "val")
        for metric in ("loss", "accuracy", "auc")
    ]
    return create_local_dataframe(
        spark, rows, f"round_no int, {', '.join(metric_fields)}, is_best boolean"
    )


def _load_or_fit_network(
    outputs: Outputs,
    data_dir: str,
    name: str,
    deals: DataFrame,
    settings: NetworkSettings,
) -> NetworkFit:
    def fit_and_save(model_dir: str) -> None:
        fit = fit_network(deals.filter(_TRAIN), _KEY, settings)
        fit.save(model_dir)
        outputs.report(**{f"{name}_history": _history(outputs.spark, fit)})

    return NetworkFit.load(
        _get_or_fit_model_path(outputs, data_dir, name, settings, fit_and_save)
    )


def _load_or_fit_close_network(
    outputs: Outputs, data_dir: str
) -> tuple[DataFrame, NetworkFit]:
    deals = stratified_split(
        filter_priced_deals(read_table(outputs.spark, data_dir, "deals")),
        _KEY,
        "is_closed",
    )
    return deals, _load_or_fit_network(
        outputs, data_dir, "close_network", deals, CLOSE_NETWORK
    )


def _load_or_fit_status_network(
    outputs: Outputs, data_dir: str
) -> tuple[DataFrame, NetworkFit]:
    deals = _split_labelled_deals(outputs.spark, data_dir, test_share=0.25)
    return deals, _load_or_fit_network(
        outputs, data_dir, "status_network", deals, STATUS_NETWORK
    )


def _load_or_fit_status_logistic(
    outputs: Outputs, data_dir: str
) -> tuple[DataFrame, LinearStatusModel]:
    spark = outputs.spark
    deals = _split_labelled_deals(spark, data_dir)

    def fit_and_save(model_dir: str) -> None:
        fit_status_logistic(deals.filter(_TRAIN), _KEY).model().to_terms(
            spark, "status"
        ).write.parquet(model_dir)

    model_dir = _get_or_fit_model_path(
        outputs,
        data_dir,
        "status_logistic",
        (STATUS_LINEAR_FEATURES, LOSS_WEIGHT),
        fit_and_save,
    )
    return deals, LinearStatusModel.from_terms(spark.read.parquet(model_dir), "status")


def train_close_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the neural network to predict whether a deal closes, with early stopping, and score all deals."""
    outputs = Outputs(spark, output_dir)
    deals, fit = _load_or_fit_close_network(outputs, data_dir)
    scores = _publish_scores(outputs, "close_network", fit.model, deals)
    outputs.report(close_network=evaluation.close_report(scores, ["split_name"]))
    return scores


def early_stopping_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the close network and return its learning curve, flagging the round whose weights were saved."""
    _, fit = _load_or_fit_close_network(Outputs(spark, output_dir), data_dir)
    return _history(spark, fit).select(
        "round_no", "train_loss", "val_loss", "train_auc", "val_auc", "is_best"
    )


def network_discount_advice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the close network on historical deals and recommend a discount for every valid open deal."""
    contexts = discounts.valid_contexts(
        repartition_small_input(
            read_table(spark, data_dir, "deal_contexts"), "context_id"
        )
    )
    _, fit = _load_or_fit_close_network(Outputs(spark, output_dir), data_dir)
    recommendations = discounts.recommend_discount(contexts, fit.model, "context_id")
    return recommendations.select(
        "context_id", "n_grid", "list_revenue", *discounts.RECOMMENDATION_COLUMNS
    )


def train_status_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the class-weighted neural network to predict lost, pending or won, and score all labelled deals."""
    outputs = Outputs(spark, output_dir)
    deals, fit = _load_or_fit_status_network(outputs, data_dir)
    scores = _publish_scores(outputs, "status_network", fit.model, deals)
    outputs.report(
        status_network_confusion=evaluation.confusion_matrix(
            scores.filter(_TEST), "status_class"
        ),
        status_network_classes=evaluation.classification_report(
            scores.filter(_TEST), "status_class"
        ),
    )
    return scores


def status_network_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the status network and return its learning curve, flagging the round whose weights were saved."""
    _, fit = _load_or_fit_status_network(Outputs(spark, output_dir), data_dir)
    return _history(spark, fit)


def network_gradient_norms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the status network, then compute the gradient norm of each training batch with the weights frozen."""
    deals, fit = _load_or_fit_status_network(Outputs(spark, output_dir), data_dir)
    return batch_measures(deals.filter(_TRAIN), _KEY, [fit.model]).selectExpr(
        "batch_id",
        "n_rows",
        "loss",
        "grad_norm * n_rows AS grad_norm_sum",
        "grad_norm AS grad_norm_mean",
    )


def continued_training_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, epochs: int = 50
) -> DataFrame:
    """Train the status network, then continue training without class weights and log every batch.

    An epoch is one training round. Returns each batch's loss, gradient norm and correct predictions, computed
    with the end-of-epoch weights and joined to that epoch's metrics.
    """
    outputs = Outputs(spark, output_dir)
    deals, fit = _load_or_fit_status_network(outputs, data_dir)
    train = deals.filter(_TRAIN)
    is_validation = STATUS_NETWORK.validates(_KEY)
    networks = continue_training(fit.model, train, _KEY, STATUS_NETWORK, epochs)
    outputs.model("continued_status_network").publish(networks[-1].save)
    batch_metrics = batch_log(
        train.filter(~is_validation), train.filter(is_validation), _KEY, networks
    )
    batch_metrics = outputs.table("continued_batch_log").replace(batch_metrics)
    epoch_metrics = outputs.table("continued_epoch_log").replace(
        epoch_summary(batch_metrics)
    )
    return join_lookup(batch_metrics, epoch_metrics, ["run_id", "epoch_no"]).drop(
        "run_id"
    )


def network_what_if_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the status network and run baseline, sweep, perturbation and stress scenarios on its test set."""
    outputs = Outputs(spark, output_dir)
    deals, fit = _load_or_fit_status_network(outputs, data_dir)
    return outputs.table("what_if_study").replace(
        scenarios.run_risk_scenarios(deals.filter(_TEST), fit.model, _KEY)
    )


def train_status_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the multinomial logistic model, save it with the ``model_terms`` schema, and score all labelled deals."""
    outputs = Outputs(spark, output_dir)
    deals, model = _load_or_fit_status_logistic(outputs, data_dir)
    scores = _publish_scores(outputs, "status_logistic", model, deals)
    outputs.report(
        status_logistic=evaluation.outcome_report(
            scores, "status_class", ["split_name"]
        ),
        status_logistic_confusion=evaluation.confusion_matrix(
            scores.filter(_TEST), "status_class"
        ),
        status_logistic_classes=evaluation.classification_report(
            scores.filter(_TEST), "status_class"
        ),
        status_logistic_calibration=evaluation.calibration_curve(
            scores.filter(_TEST), "status_class"
        ),
    )
    return scores


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on all labelled deals and return its weights, which are comparable across features."""
    fit = fit_status_logistic(
        labelled_deals(read_table(spark, data_dir, "deals")), _KEY
    )
    rows = [
        (class_id, *term, fit.objective)
        for class_id, weights in fit.weights.items()
        for term in weights.items()
    ]
    return create_local_dataframe(
        spark, rows, "status_class int, feature string, weight double, objective double"
    )


def _build_logistic_feature_space(
    outputs: Outputs, data_dir: str, axes: Sequence[str]
) -> tuple[DataFrame, LinearStatusModel]:
    """Return the feature space and trained model. Without labelled deals, both are empty and fitting is skipped."""
    deals = labelled_deals(read_table(outputs.spark, data_dir, "deals"))
    model = (
        LinearStatusModel({})
        if deals.isEmpty()
        else _load_or_fit_status_logistic(outputs, data_dir)[1]
    )
    return scenarios.build_feature_space(deals, model, axes), model


def logistic_probability_surface(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, points: int = 80
) -> DataFrame:
    """Train the logistic model and compute outcome probabilities over a grid of deal size and discount."""
    feature_space, model = _build_logistic_feature_space(
        Outputs(spark, output_dir), data_dir, scenarios.GRID_AXES
    )
    return scenarios.score_grid(feature_space, model, *scenarios.GRID_AXES, points)


def logistic_decision_cloud(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    points: int = 6000,
) -> DataFrame:
    """Train the logistic model and predict outcomes at random combinations of deal size, discount and quantity."""
    feature_space, model = _build_logistic_feature_space(
        Outputs(spark, output_dir), data_dir, scenarios.CLOUD_AXES
    )
    return scenarios.score_cloud(feature_space, model, scenarios.CLOUD_AXES, points)


def backtest_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of the logistic model, training only on the years before each test year.

    Returns each year's log loss, accuracy, and expected versus realised profit.
    """
    columns = (
        _KEY,
        *STATUS_LINEAR_FEATURES.names,
        STATUS_LINEAR_FEATURES.label,
        "deal_size",
    )
    deals = materialize(
        labelled_deals(read_table(spark, data_dir, "deals")).select(*columns)
    )
    return backtest(deals, lambda train: fit_status_logistic(train, _KEY).model())


def compare_outcome_models(
    spark: SparkSession, data_dir: str, trees: int = NUM_TREES
) -> DataFrame:
    """Train all four models on the same split and compare their won-vs-rest metrics on the test set."""
    deals = _split_labelled_deals(spark, data_dir)
    train = deals.filter(_TRAIN)
    test = deals.filter(_TEST)
    fit_tasks = {
        "close_trees": lambda: fit_close_trees(train, _KEY, trees),
        "close_network": lambda: fit_network(train, _KEY, CLOSE_NETWORK).model,
        "status_network": lambda: fit_network(train, _KEY, STATUS_NETWORK).model,
        "status_logistic": lambda: fit_status_logistic(train, _KEY).model(),
    }
    models = dict(zip(fit_tasks, run_concurrently(spark, *fit_tasks.values())))
    for name, model in models.items():
        # The last output column of every model is the win probability.
        test = model.transform(test).withColumnRenamed(model.outputs[-1], name)
    scores = materialize(
        test.unpivot(["is_closed"], list(models), "model_name", "p_close")
    )
    return evaluation.close_report(scores, ["model_name"]).selectExpr(
        "model_name",
        f"{train.count()}L AS n_train",
        "n_rows AS n_test",
        "auc",
        "accuracy",
        "log_loss",
    )
