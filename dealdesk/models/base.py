"""The outcome model interface and the feature sets used by the standard models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.probability import DECISION_THRESHOLD, argmax_class
from dealdesk.functions.randomness import SEED, random_bits
from dealdesk.operators.encoding import FeatureSet
from dealdesk.session import cached

CLOSE_PROBABILITY = ("p_close",)

_PRICE_FEATURES = ("quantityordered", "msrp", "priceeach", "discount_pct_clipped")
_EXPOSURE_FEATURES = ("log_deal_size", "price_to_msrp_ratio")

CLOSE_FEATURES = FeatureSet(
    (*_PRICE_FEATURES, "month_id", "year_id"), ("productline",), "is_closed"
)
STATUS_NETWORK_FEATURES = FeatureSet(
    (*_PRICE_FEATURES, *_EXPOSURE_FEATURES, "month_id", "year_id", "qtr_id"),
    ("productline",),
    "status_class",
)
# A linear model cannot learn nonlinear effects, so month is encoded cyclically and year and quarter are categorical.
STATUS_LINEAR_FEATURES = FeatureSet(
    (*_PRICE_FEATURES, *_EXPOSURE_FEATURES, "month_sin", "month_cos"),
    ("productline", "year_id", "qtr_id"),
    "status_class",
)


class OutcomeModel(ABC):
    """A fitted, immutable model and its feature encoding.

    ``outputs`` names its probability columns: ``p_close``, or ``p_lost``, ``p_pending`` and ``p_won``.
    """

    features: FeatureSet
    outputs: tuple[str, ...]

    @abstractmethod
    def transform(self, deals: DataFrame) -> DataFrame:
        """Add the probability columns."""

    def prediction(self) -> Column:
        """Return the predicted class of a transformed row."""
        if self.outputs == CLOSE_PROBABILITY:
            return (F.col("p_close") > DECISION_THRESHOLD).cast("int")
        return argmax_class(self.outputs)

    def transform_at(
        self, deals: DataFrame, feature: str, values: Sequence[float]
    ) -> DataFrame:
        """Score each deal with ``feature`` set to each of a few ``values``, returning the scores in wide format.

        Adds ``<output>_0`` for the first value, ``<output>_1`` for the second, and so on.
        """
        scored = deals.withColumn("_actual", F.col(feature))
        for index, value in enumerate(values):
            scored = self.transform(scored.withColumn(feature, F.lit(float(value))))
            scored = scored.withColumnsRenamed(
                {name: f"{name}_{index}" for name in self.outputs}
            )
        return scored.withColumn(feature, F.col("_actual")).drop("_actual")


def random_shards(
    df: DataFrame,
    key: str,
    n_rows: int,
    fewest_rows: int,
    most_rows: int,
    seed: int = SEED,
) -> DataFrame:
    """Repartition a DataFrame of ``n_rows`` rows into deterministic pseudorandom shards.

    Above ``fewest_rows``, shard count and shard size grow at the same rate until the size reaches ``most_rows``.
    Shard count, row assignment and row order depend only on the data, so training is reproducible on any cluster
    and a lost partition is recomputed identically.
    """
    if n_rows == 0:
        raise ValueError("There are no deals to train on")
    n_shards = math.ceil(max(math.sqrt(n_rows / fewest_rows), n_rows / most_rows))
    keyed = df.withColumn("_lot", random_bits(key, "shard", seed))
    return keyed.repartition(n_shards, "_lot").sortWithinPartitions("_lot").drop("_lot")


@contextmanager
def training_shards(
    train: DataFrame,
    key: str,
    columns: Sequence[Column | str],
    fewest_rows: int,
    most_rows: int,
    seed: int = SEED,
) -> Iterator[DataFrame]:
    """Partition the training data with :func:`random_shards` and cache ``columns`` while a model is fitted."""
    with cached(
        random_shards(train, key, train.count(), fewest_rows, most_rows, seed).select(
            *columns
        )
    ) as shards:
        yield shards
