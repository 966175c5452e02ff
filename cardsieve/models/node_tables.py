"""Vectorised batch scoring for large tree ensembles.

MLlib evaluates all trees for one row at a time. Hundreds of trees do not fit in the CPU cache, so
cache misses dominate. This module instead evaluates one tree at a time over a whole Arrow batch.
The probabilities match MLlib's up to floating-point summation error.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.learners import TreeModel
from cardsieve.session import work_folder


@dataclass(frozen=True)
class NodeTable:
    """The nodes of a tree ensemble as flat arrays. Only threshold splits are supported.

    ``children`` holds each node's right child followed by its left child; leaves point to
    themselves. ``values`` has one row for a boosted model (each node's margin contribution) and
    two for a random forest (each node's class probabilities).
    """

    roots: list[int]
    depth: int
    slots: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: TreeModel) -> "NodeTable":
        """Save a model and read its nodes back, as PySpark only exposes them in the saved files."""
        model_dir = work_folder(spark, "trees")
        model.save(model_dir)
        return cls.read(spark, model, model_dir)

    @classmethod
    def read(cls, spark: SparkSession, model: TreeModel, model_dir: str) -> "NodeTable":
        """Read the nodes of a model saved in ``model_dir``."""
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            "treeID", "nodeData.*"
        )
        columns = {
            "slot": F.greatest("split.featureIndex", F.lit(0)),
            "threshold": F.coalesce(
                F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)
            ),
            "legit": F.get("impurityStats", 0),
            "fraud": F.get("impurityStats", 1),
        }
        table = nodes_df.withColumns(columns).drop("split", "impurityStats").toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        nodes = {name: table[name].to_numpy() for name in table.column_names}

        roots = np.flatnonzero(nodes["id"] == 0)
        children = np.stack([nodes["rightChild"], nodes["leftChild"]])
        children = (
            roots[nodes["treeID"]] + np.where(children < 0, nodes["id"], children)
        ).T
        depth, level = 0, roots
        while len(level := children[level[nodes["leftChild"][level] >= 0]].ravel()):
            depth += 1
        if isinstance(model, GBTClassificationModel):
            values = np.stack(
                [nodes["prediction"] * np.take(model.treeWeights, nodes["treeID"])]
            )
        else:
            values = np.stack([nodes["legit"], nodes["fraud"]])
            np.divide(values, values.sum(axis=0), out=values, where=values > 0)
        feature_indices = nodes["slot"].astype(np.intp)
        return cls(
            roots.tolist(),
            depth,
            feature_indices,
            nodes["threshold"],
            children.ravel(),
            values,
        )

    def probability(
        self, input_col: str, one_hot_sizes: tuple[int | None, ...]
    ) -> Column:
        """Return the fraud probability for an array column of an encoding's ``tree_inputs``."""
        is_boosted = len(self.values) == 1

        def score_batch(batch: pa.Array) -> pa.Array:
            columns = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(one_hot_sizes))
                .T
            )
            features = [
                column if size is None else column == np.arange(size)[:, None]
                for column, size in zip(columns, one_hot_sizes)
            ]
            sums = self._leaf_sums(np.vstack(features))
            return pa.array(sums[0] if is_boosted else sums[1] / sums.sum(axis=0))

        score = F.arrow_udf(score_batch, "double")(input_col)
        return 1 - 1 / (1 + F.exp(2 * score)) if is_boosted else score

    def _leaf_sums(self, features: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values over all trees. The input has shape (features, rows)."""
        row_indices = np.arange(features.shape[1])
        offsets = self.slots * len(row_indices)
        sums = np.zeros((len(self.values), len(row_indices)))
        for root in self.roots:
            node_ids = np.array([root])
            # All indices are in range, and 'wrap' is faster than the bounds-checking mode.
            for _ in range(self.depth):
                feature_values = features.take(
                    offsets.take(node_ids, mode="wrap") + row_indices, mode="wrap"
                )
                goes_left = feature_values <= self.thresholds.take(
                    node_ids, mode="wrap"
                )
                node_ids = self.children.take(2 * node_ids + goes_left, mode="wrap")
            sums += self.values.take(node_ids, axis=1, mode="wrap")
        return sums
