"""Convert trees trained on binned rows to MLlib models via MLlib's persistence format."""

import json
from collections.abc import Iterator, Mapping, Sequence
from typing import Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from cardsieve.models.binned import Routes, Split
from cardsieve.models.learners import TreeModel
from cardsieve.session import work_folder

_TREE_MODEL_CLASSES = {
    GBTClassificationModel: "regression.DecisionTreeRegressionModel",
    RandomForestClassificationModel: "classification.DecisionTreeClassificationModel",
}

_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""


class TreeNode(Protocol):
    """A binary tree node. Node n has children 2n and 2n + 1, and leaves have no split."""

    split: Split | None
    gain: float

    def summary(self) -> tuple[float, float, list[float], int]:
        """Return the node's prediction, impurity, impurity statistics and row count."""


def get_routes(tree: Mapping[int, TreeNode]) -> Routes:
    return {node_id: node.split[:3] for node_id, node in tree.items() if node.split}


def to_mllib_model(
    spark: SparkSession,
    model_class: type[TreeModel],
    trees: Sequence[Mapping[int, TreeNode]],
    weights: Sequence[float],
    num_features: int,
    tree_params: dict,
    ensemble_params: dict,
) -> TreeModel:
    """Convert weighted trees to an MLlib binary classifier with ``num_features`` features."""

    def build_metadata(class_name: str, params: dict, **extra_fields) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": class_name.split(".")[-1],
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": num_features,
            "numClasses": 2,
        }
        return json.dumps(metadata | extra_fields)

    folder = work_folder(spark, "trees")
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree)
    ]
    spark.createDataFrame(node_rows, _NODE_SCHEMA, verifySchema=False).write.parquet(
        f"{folder}/data"
    )
    tree_metadata = build_metadata(_TREE_MODEL_CLASSES[model_class], tree_params)
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    tree_metadata_df = spark.createDataFrame(
        tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.write.parquet(f"{folder}/treesMetadata")
    params = tree_params | ensemble_params
    model_metadata = build_metadata(
        f"classification.{model_class.__name__}", params, numTrees=len(trees)
    )
    model_metadata_df = spark.createDataFrame(
        [(model_metadata,)], "value string"
    ).repartition(1)
    model_metadata_df.write.text(f"{folder}/metadata")
    return model_class.load(folder)


def _serialize_nodes(tree: Mapping[int, TreeNode]) -> Iterator[tuple]:
    """Yield node records with MLlib's depth-first IDs, assigned by sorting paths from the root."""
    mllib_ids = {node_id: index for index, node_id in enumerate(sorted(tree, key=bin))}
    for node_id, node in tree.items():
        split = (
            (node.split.slot, [node.split.threshold], -1)
            if node.split
            else (-1, [], -1)
        )
        child_ids = mllib_ids.get(2 * node_id, -1), mllib_ids.get(2 * node_id + 1, -1)
        yield mllib_ids[node_id], *node.summary(), node.gain, *child_ids, split
