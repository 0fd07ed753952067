"""Linear models stored as coefficient tables and scored with column expressions.

Each term is a class, a feature name and a weight. The name is ``intercept``, a numeric feature, or
``<column>_<category>`` for a one-hot indicator; any other name evaluates to 0. Features are not scaled.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.functions.literals import double_sql, name_sql, text_sql
from dealdesk.functions.pricing import LOST, PENDING, WON
from dealdesk.models.base import (
    CLOSE_FEATURES,
    CLOSE_PROBABILITY,
    STATUS_LINEAR_FEATURES,
    OutcomeModel,
)
from dealdesk.operators.encoding import with_category_values
from dealdesk.operators.evaluation import OUTCOME_PROBABILITIES
from dealdesk.operators.sizing import create_local_dataframe, split_codegen

log = logging.getLogger(__name__)

INTERCEPT = "intercept"


class LinearModel(OutcomeModel):
    """Base class for models whose class scores are weighted sums of the features."""

    classes: tuple[int, ...]

    def __init__(self, weights: Mapping[int, Mapping[str, float]]):
        self.weights = {
            class_id: dict(sorted(weights.get(class_id, {}).items()))
            for class_id in self.classes
        }

    @classmethod
    def from_terms(cls, terms_df: DataFrame, model_name: str) -> Self:
        """Load one model from a table of ``model_name``, ``class_id``, ``feature`` and ``weight``."""
        rows = terms_df.filter(F.col("model_name") == model_name).collect()
        if not rows:
            log.warning(
                "There are no terms for the model %s, so all its scores are 0",
                model_name,
            )
        return cls(
            {
                k: {row.feature: row.weight for row in rows if row.class_id == k}
                for k in cls.classes
            }
        )

    def to_terms(self, spark: SparkSession, model_name: str) -> DataFrame:
        """Export the model as a coefficient table readable by :meth:`from_terms`."""
        rows = [
            (model_name, class_id, *term)
            for class_id, terms in self.weights.items()
            for term in terms.items()
        ]
        return create_local_dataframe(
            spark,
            rows,
            "model_name string, class_id int, feature string, weight double",
        )

    def _numeric_terms(self, class_id: int) -> dict[str, float]:
        """Return a class's intercept and numeric weights, keyed by the SQL expression each multiplies."""
        exprs = {
            INTERCEPT: "1D",
            **{name: name_sql(name) for name in self.features.numeric},
        }
        return {
            exprs[name]: weight
            for name, weight in self.weights[class_id].items()
            if name in exprs
        }

    def _category_terms(self, class_id: int, column: str) -> dict[str, float]:
        prefix = f"{column}_"
        terms = self.weights[class_id]
        return {
            name.removeprefix(prefix): weight
            for name, weight in terms.items()
            if name.startswith(prefix)
        }

    def with_scores(self, deals: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a score column per class and return the DataFrame with the new column names."""
        exprs = {
            k: [
                f"{double_sql(w)} * {expr}"
                for expr, w in self._numeric_terms(k).items()
            ]
            for k in self.classes
        }
        lookup_cols = []
        for column in self.features.categorical:
            lookups = {
                f"_term_{k}_{column}": self._category_terms(k, column)
                for k in self.classes
            }
            deals = with_category_values(deals, column, lookups)
            lookup_cols += lookups
            for k, lookup_col in zip(self.classes, lookups):
                exprs[k].append(lookup_col)
        scores = {
            f"_score_{k}": F.expr(" + ".join(terms)) for k, terms in exprs.items()
        }
        return deals.withColumns(scores).drop(*lookup_cols), list(scores)

    def slope(self, class_id: int, feature: str) -> float:
        """Return a class's coefficient for a numeric feature, or 0 for any other feature."""
        return (
            self.weights[class_id].get(feature, 0.0)
            if feature in self.features.numeric
            else 0.0
        )

    @abstractmethod
    def _probabilities_sql(self, scores: Sequence[str]) -> list[str]:
        """Return SQL expressions that convert the class scores to output probabilities."""

    def transform(self, deals: DataFrame) -> DataFrame:
        scored, scores = self.with_scores(deals)
        return scored.withColumns(
            dict(zip(self.outputs, map(F.expr, self._probabilities_sql(scores))))
        ).drop(*scores)

    def transform_at(
        self, deals: DataFrame, feature: str, values: Sequence[float]
    ) -> DataFrame:
        """Predict at each value of ``feature``, scoring the remaining features only once."""
        scored, scores = self.with_scores(
            deals.withColumns({"_actual": F.col(feature), feature: F.lit(0.0)})
        )
        output_cols = {}
        for index, value in enumerate(values):
            shifted = [
                f"({s} + {double_sql(self.slope(k, feature) * value)})"
                for k, s in zip(self.classes, scores)
            ]
            for name, probability in zip(
                self.outputs, self._probabilities_sql(shifted)
            ):
                output_cols[f"{name}_{index}"] = F.expr(probability)
        predictions = split_codegen(scored).withColumns(
            {feature: F.col("_actual"), **output_cols}
        )
        return split_codegen(predictions.drop("_actual", *scores))


class LinearCloseModel(LinearModel):
    """Binary logistic model that predicts whether a deal closes. Only the terms of class 1 are used."""

    features = CLOSE_FEATURES
    outputs = CLOSE_PROBABILITY
    classes = (1,)

    def _probabilities_sql(self, scores: Sequence[str]) -> list[str]:
        return [f"1 / (1 + exp(-{scores[0]}))"]


class LinearStatusModel(LinearModel):
    """Softmax model that predicts whether a deal is lost, pending or won."""

    features = STATUS_LINEAR_FEATURES
    outputs = OUTCOME_PROBABILITIES
    classes = (LOST, PENDING, WON)

    @staticmethod
    def _odds_sql(scores: Sequence[str]) -> list[str]:
        # Subtract the maximum score to avoid overflow in exp.
        return [f"exp({score} - greatest({', '.join(scores)}))" for score in scores]

    def _probabilities_sql(self, scores: Sequence[str]) -> list[str]:
        odds = self._odds_sql(scores)
        return [f"{numerator} / ({' + '.join(odds)})" for numerator in odds]

    def explain(self, deals: DataFrame, key: str) -> DataFrame:
        """Return ``score``, ``odds`` relative to the most likely class, and ``probability`` per deal and class."""
        scored, scores = self.with_scores(deals)
        class_rows = zip(
            map(str, self.classes),
            scores,
            self._odds_sql(scores),
            self._probabilities_sql(scores),
        )
        args_sql = ", ".join(expr for row in class_rows for expr in row)
        return scored.select(
            key,
            F.expr(
                f"stack({len(scores)}, {args_sql}) AS (class_id, score, odds, probability)"
            ),
        )

    def gradient_norms(self, batched_df: DataFrame) -> DataFrame:
        """Compute the L2 gradient norms of the summed and mean log loss per ``batch_id`` of labelled deals."""
        errors, gradients = {}, []
        for class_id, output in zip(self.classes, self.outputs):
            errors[f"_error_{class_id}"] = F.expr(
                f"{output} - int({self.features.label} = {class_id})"
            )
            feature_exprs = list(self._numeric_terms(class_id))
            for column in self.features.categorical:
                categories = map(text_sql, self._category_terms(class_id, column))
                feature_exprs += [
                    f"int(string({name_sql(column)}) = {category})"
                    for category in categories
                ]
            gradients += [f"sum(_error_{class_id} * {expr})" for expr in feature_exprs]
        norm = F.expr(
            f"sqrt(aggregate(array({', '.join(['0D', *gradients])}), 0D, (total, g) -> total + g * g))"
        )
        return (
            self.transform(batched_df)
            .withColumns(errors)
            .groupBy("batch_id")
            .agg(F.count("*").cast("int").alias("n_rows"), norm.alias("grad_norm_sum"))
            .withColumn("grad_norm_mean", F.col("grad_norm_sum") / F.col("n_rows"))
        )
