"""Multinomial logistic regression for deal outcomes, trained with MLlib."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.models.base import STATUS_LINEAR_FEATURES, training_shards
from dealdesk.models.linear import INTERCEPT, LinearStatusModel
from dealdesk.operators.encoding import INPUTS, Encoding, fit_scales_and_counts

LOSS_WEIGHT = 0.5

# Score for a class absent from the training data; yields a probability of exactly 0.
_IMPOSSIBLE_CLASS_SCORE = -1e300
_SHARD_ROWS = (10_000, 2_000_000)


@dataclass(frozen=True)
class LogisticFit:
    """Training result: ``weights`` by observed class and encoded feature name, and the final ``objective`` value."""

    encoding: Encoding
    weights: Mapping[int, Mapping[str, float]]
    objective: float

    def model(self) -> LinearStatusModel:
        """Return an equivalent model for unscaled features by folding the scaling into the weights."""
        unscaled = {
            class_id: {INTERCEPT: _IMPOSSIBLE_CLASS_SCORE}
            for class_id in LinearStatusModel.classes
        }
        for class_id, weights in self.weights.items():
            terms = unscaled[class_id] = dict(weights)
            for name, scale in self.encoding.scales.items():
                terms[name] /= scale.deviation
                terms[INTERCEPT] -= terms[name] * scale.mean
        return LinearStatusModel(unscaled)


def _centre_category_weights(
    coefs: np.ndarray, counts: Mapping[str, Mapping[str, int]], n_rows: int
) -> np.ndarray:
    """Centre each categorical feature's weights, moving their mean into the intercepts (the last column of ``coefs``).

    This preserves the training scores and lowers the L2 penalty, so the exact optimum is centred. The optimiser stops
    well short of it because only the penalty acts in that direction, but it determines how unseen categories score.
    """
    centred = coefs.copy()
    start = coefs.shape[1] - 1 - sum(map(len, counts.values()))
    for category_counts in counts.values():
        block = slice(start, start + len(category_counts))
        start = start + len(category_counts)
        if sum(category_counts.values()) == n_rows:
            mean_weight = coefs[:, block].mean(axis=1, keepdims=True)
            centred[:, block] -= mean_weight
            centred[:, -1:] += mean_weight
    return centred - centred.mean(axis=0)


def _l2_penalty(coefs: np.ndarray) -> float:
    return float(np.square(coefs[:, :-1]).sum() / 2)


def fit_status_logistic(
    train: DataFrame,
    key: str,
    loss_weight: float = LOSS_WEIGHT,
    max_iterations: int = 1000,
) -> LogisticFit:
    """Fit the model by minimising ``loss_weight`` times the summed log loss plus half the sum of squared weights.

    Numeric features are standardised and categorical features one-hot encoded. Intercepts are unpenalised and sum to 0.
    """
    features = STATUS_LINEAR_FEATURES
    with training_shards(
        train, key, [*features.names, features.label], *_SHARD_ROWS
    ) as shards:
        scales, counts = fit_scales_and_counts(
            shards, features.numeric, [*features.categorical, features.label]
        )
        class_counts = {
            int(label): count for label, count in counts.pop(features.label).items()
        }
        encoding = Encoding(
            scales,
            {
                column: list(category_counts)
                for column, category_counts in counts.items()
            },
        )
        names = [*encoding.names, INTERCEPT]
        if len(class_counts) == 1:
            return LogisticFit(
                encoding,
                {k: dict.fromkeys(names, 0.0) for k in class_counts},
                objective=0.0,
            )

        # MLlib minimises mean loss + regParam * L2 penalty, which is our objective divided by this factor.
        loss_scale = loss_weight * sum(class_counts.values())
        label = F.array_position(F.lit(list(class_counts)), F.col(features.label)) - 1
        lr_model = LogisticRegression(
            featuresCol=INPUTS,
            family="multinomial",
            regParam=1 / loss_scale,
            standardization=False,
            maxIter=max_iterations,
        ).fit(encoding.with_vector(shards).select(INPUTS, label.alias("label")))
    coefs = np.column_stack(
        [lr_model.coefficientMatrix.toArray(), lr_model.interceptVector.toArray()]
    )
    centred = _centre_category_weights(coefs, counts, sum(class_counts.values()))
    weights = {
        class_id: dict(zip(names, row))
        for class_id, row in zip(class_counts, centred.tolist())
    }
    objective = (
        lr_model.summary.objectiveHistory[-1] * loss_scale
        - _l2_penalty(coefs)
        + _l2_penalty(centred)
    )
    return LogisticFit(encoding, weights, objective)
