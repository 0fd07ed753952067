"""Walk-forward backtesting for three-class models: each period is scored by a model trained only on earlier periods."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealdesk.functions.pricing import LOST, PENDING, WON, expected_profit, flag
from dealdesk.functions.probability import row_log_loss
from dealdesk.models.base import OutcomeModel
from dealdesk.operators.evaluation import accuracy, log_loss
from dealdesk.operators.scenarios import with_profit
from dealdesk.operators.sizing import create_local_dataframe
from dealdesk.session import run_concurrently

# Limit concurrency because each fit caches its own training data.
MAX_CONCURRENT_FITS = 3

_LABEL = "status_class"
_METRICS_SCHEMA = (
    "n_train bigint, n_test bigint, log_loss double, prior_log_loss double, accuracy double,"
    " expected_profit double, realised_profit double"
)


def backtest(
    deals: DataFrame,
    fit: Callable[[DataFrame], OutcomeModel],
    period_col: str = "year_id",
) -> DataFrame:
    """Return one metrics row per period after the first, from a model that ``fit`` trains on all earlier labelled deals.

    ``prior_log_loss`` is the baseline loss from predicting the class priors of the training deals.
    ``realised_profit`` uses actual outcomes, while ``expected_profit`` uses predicted probabilities.
    Deals with a null period are excluded. ``deals`` is scanned for every period, so it should be materialized.
    """
    period, label = F.col(period_col), F.col(_LABEL)
    counts = (
        deals.dropna(subset=period_col).groupBy(period_col, _LABEL).count().collect()
    )
    realised_profit = expected_profit(
        flag(label == WON), flag(label == PENDING), F.col("deal_size")
    )

    def evaluate_period(test_period: object) -> tuple:
        class_counts = sum(
            (
                Counter({outcome: n_rows})
                for p, outcome, n_rows in counts
                if p < test_period
            ),
            Counter(),
        )
        class_priors = F.lit(
            [
                class_counts[outcome] / class_counts.total()
                for outcome in (LOST, PENDING, WON)
            ]
        )
        model = fit(deals.filter(period < test_period))
        metrics = with_profit(model.transform(deals.filter(period == test_period))).agg(
            F.count("*"),
            log_loss(_LABEL),
            F.avg(row_log_loss(class_priors[label])),
            accuracy(_LABEL),
            F.sum("expected_profit"),
            F.sum(realised_profit),
        )
        return test_period, class_counts.total(), *metrics.first()

    tasks = [
        partial(evaluate_period, test_period)
        for test_period in sorted({row[period_col] for row in counts})[1:]
    ]
    rows = run_concurrently(deals.sparkSession, *tasks, at_once=MAX_CONCURRENT_FITS)
    return create_local_dataframe(
        deals.sparkSession,
        rows,
        f"{deals.select(period_col).schema.toDDL()}, {_METRICS_SCHEMA}",
    )
