"""Test exact ROC AUC on range-partitioned synthetic scores against a brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealdesk.operators.evaluation import roc_auc
from tests.helpers import physical_plan


def test_roc_auc_is_exact_with_single_scan_and_no_joins(spark, as_if_large):
    scored_df = spark.range(900, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) AS model",
        "greatest(id % 101, 30) / 101D AS p",
        "id % 101 + id % 37 > 70 AS won",
    )
    auc_df = roc_auc(scored_df, F.col("won"), "p", ["model"])
    scored_pdf = scored_df.fillna(0).toPandas()
    plan, expected = physical_plan(auc_df), {}
    assert "Join" not in plan and plan.count("Range (0, 900") == 1
    for model, group in scored_pdf.groupby("model"):
        score_diffs = np.subtract.outer(
            group.p[group.won].to_numpy(), group.p[~group.won].to_numpy()
        )
        expected[model or None] = pytest.approx(
            (*score_diffs.shape, (np.sign(score_diffs).mean() + 1) / 2), abs=1e-12
        )
    assert {row.model: row[1:] for row in auc_df.collect()} == expected
