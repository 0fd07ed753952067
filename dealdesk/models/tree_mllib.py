"""Train gradient-boosted trees with MLlib and convert them to the ``Tree`` format used for storage and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame

from dealdesk.models.base import CLOSE_FEATURES
from dealdesk.models.tree_blocks import Split, Tree
from dealdesk.session import get_shared_dir


def _convert_mllib_tree(
    model: DecisionTreeRegressionModel, weight: float, n_lines: int
) -> Tree:
    """Convert an MLlib tree to a ``Tree``, remapping feature indices from indicators-first to indicators-last."""
    levels, nodes, n_features = (
        [],
        [model._java_obj.rootNode()],
        n_lines + len(CLOSE_FEATURES.numeric),
    )
    for _ in range(model.depth):
        splits, next_level = [], []
        for node_idx, node in enumerate(nodes):
            children = [node, node]
            if node.numDescendants():
                split = node.split()
                children = [node.leftChild(), node.rightChild()]
                feature = split.featureIndex() - n_lines
                gain = node.gain() * node.impurityStats().count()
                if feature < 0 and split.leftCategories()[0] == 1:
                    children.reverse()
                splits.append(
                    Split(
                        node_idx,
                        feature % n_features,
                        0.0 if feature < 0 else split.threshold(),
                        gain,
                    )
                )
            next_level += children
        levels.append(splits)
        nodes = next_level
    return Tree(levels, [weight * node.prediction() for node in nodes])


def fit_mllib_trees(
    shards: DataFrame, lines: Sequence[str], **settings: object
) -> list[Tree]:
    """Fit a ``GBTClassifier`` with the given settings and return its converted trees."""
    # MLlib truncates the lineage of its intermediate predictions only if a checkpoint directory is set.
    get_shared_dir(shards.sparkSession)
    indexer = StringIndexerModel.from_labels(
        lines, "productline", "_line", handleInvalid="keep"
    )
    # The encoder drops the last category, which is the index for unseen product lines.
    encoder = OneHotEncoder(inputCol="_line", outputCol="_indicators").fit(
        indexer.transform(shards)
    )
    assembler = VectorAssembler(
        inputCols=["_indicators", *CLOSE_FEATURES.numeric], outputCol="_inputs"
    )
    classifier = GBTClassifier(
        featuresCol="_inputs", labelCol=CLOSE_FEATURES.label, **settings
    )
    ensemble = classifier.fit(
        PipelineModel([indexer, encoder, assembler]).transform(shards)
    )
    return [
        _convert_mllib_tree(tree, weight, len(lines))
        for tree, weight in zip(ensemble.trees, ensemble.treeWeights)
    ]
