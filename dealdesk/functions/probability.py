"""Expressions that convert model scores to probabilities, predictions and losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealdesk.functions.numeric import clip

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15


def sigmoid(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1.0 / (1.0 + F.exp(-score))


def argmax_class(probability_cols: Sequence[str]) -> Column:
    """Return the index of the column with the highest probability, breaking ties by lowest index."""
    max_prob = F.greatest(*probability_cols)
    return F.coalesce(
        *[
            F.when(F.col(name) == max_prob, index)
            for index, name in enumerate(probability_cols)
        ]
    )


def label_probability(label: Column, probability_cols: Sequence[str]) -> Column:
    """Return the predicted probability of the class at index ``label``."""
    return F.get(F.array(*probability_cols), label)


def row_log_loss(probability: Column) -> Column:
    """Compute per-row log loss from the true class's predicted probability, clipped to keep the loss finite."""
    return -F.log(clip(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY))
