"""Compare trees trained on binned row blocks with MLlib's gradient-boosted trees, using synthetic deals."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from dealdesk.models import tree_examples, trees
from dealdesk.models.base import CLOSE_FEATURES, training_shards
from dealdesk.models.trees import fit_close_trees
from tests.helpers import physical_plan

N_TREES = 5


@pytest.fixture(scope="module", params=[3_000, 30_000])
def deals(request, spark):
    """Generate deals with row counts below and above the sample size used to compute bin edges."""
    return spark.range(request.param, numPartitions=2).selectExpr(
        "id AS deal_id",
        "concat('line ', id % 5) AS productline",
        "int(id % 53) AS quantityordered",
        "1 + pmod(hash(id, 1), 20000) / 100 AS msrp",
        "1 + pmod(hash(id, 2), 20000) / 100 AS priceeach",
        "double(id % 61 - 10) AS discount_pct_clipped",
        "int(id % 12 + 1) AS month_id",
        "2024 AS year_id",
        "int(id % 61 + msrp / 4 + IF(id % 5 = 2, 30, 0) > pmod(hash(id, 3), 140)) AS is_closed",
    )


@pytest.fixture(scope="module")
def pipeline(deals):
    stages = [
        StringIndexer(
            inputCol="productline",
            outputCol="line",
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCol="line", outputCol="indicators"),
        VectorAssembler(
            inputCols=[*CLOSE_FEATURES.numeric, "indicators"], outputCol="features"
        ),
        GBTClassifier(
            labelCol="is_closed", maxIter=N_TREES, maxDepth=3, stepSize=0.1, seed=42
        ),
    ]
    with training_shards(deals, "deal_id", deals.columns, *trees._SHARD_ROWS) as shards:
        return Pipeline(stages=stages).fit(shards)


@pytest.fixture(
    scope="module", params=[0, trees._MOST_MLLIB_ROWS], ids=["as_if_large", "small"]
)
def model(request, deals):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "_MOST_MLLIB_ROWS", request.param)
        for name, limit in {
            "_PIECE_ROWS": 900,
            "_FEWEST_TASK_ROWS": 10_000,
            "_UNCACHED_TREES": 2,
        }.items():
            patch.setattr(tree_examples, name, limit)
        return fit_close_trees(deals, "deal_id", N_TREES)


def test_binned_tree_predictions_match_mllib(deals, model, pipeline):
    unseen_deals = deals.withColumn("msrp", F.col("msrp") + 0.005).replace(
        "line 0", "Unseen"
    )
    scored = model.transform(deals.union(unseen_deals))
    assert "ArrowEvalPython" in physical_plan(scored)
    probs = (
        pipeline.transform(scored)
        .select("p_close", vector_to_array("probability")[1].alias("expected"))
        .toPandas()
    )
    assert np.allclose(probs.p_close, probs.expected, rtol=0, atol=1e-12)


def test_transform_rejects_null_numeric_feature(deals, model):
    with pytest.raises(PythonException, match="missing or NaN"):
        model.transform(
            deals.limit(1).withColumn("msrp", F.lit(None).cast("double"))
        ).collect()


def test_feature_importances_match_mllib(model, pipeline):
    names = [*CLOSE_FEATURES.numeric, *[f"productline_line {i}" for i in range(5)]]
    expected = dict(
        zip(names, pipeline.stages[-1].featureImportances.toArray(), strict=True)
    )
    assert model.feature_importances() == pytest.approx(expected, abs=1e-10)
