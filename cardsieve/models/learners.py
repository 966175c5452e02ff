"""The three MLlib learners, their hyperparameters, and their training set."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.models.encoding import Encoding
from cardsieve.operators.balance import Balance, class_weight, filter_labelled
from cardsieve.operators.frames import with_codegen_barrier
from cardsieve.operators.sampling import SEED
from cardsieve.session import checkpoint_frame

TreeModel = GBTClassificationModel | RandomForestClassificationModel

# Tree learners run one job per tree level, so scheduling overhead would dominate small tasks. Task
# size grows with the square root of the row count, capped so that the binned rows fit in memory.
FIRST_TASK_ROWS = 2_500
MAX_ROWS_PER_TASK = 500_000

# Declaring both classes saves MLlib a scan and gives two probabilities even if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, restricted to the label and feature columns to prevent data leakage."""

    rows: DataFrame
    balance: Balance

    @classmethod
    def as_stored(
        cls, df: DataFrame, label_col: str, features: tuple[str, ...]
    ) -> "TrainingSet":
        """Build a training set without repartitioning, which is sufficient for least squares."""
        balance = Balance.of(df, label_col)
        if balance.labelled_rows == 0:
            raise UnusableInputError("Cannot train: no row is labelled 0 or 1.")
        labelled_df = filter_labelled(df, label_col).select(
            F.col(label_col).alias("label"), *features
        )
        return cls(with_codegen_barrier(labelled_df), balance)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label_col: str,
        features: tuple[str, ...],
        id_cols: Sequence[str],
    ) -> "TrainingSet":
        """Build an evenly partitioned, deterministically ordered and checkpointed training set.

        MLlib samples each tree's rows by position, so partitioning and order affect the model.
        Both are derived from a row hash and are independent of the cluster; ``id_cols``
        distinguishes duplicate rows. The checkpoint protects against executor loss and avoids
        recomputing features on every training pass.
        """
        stored = cls.as_stored(df, label_col, (*features, *id_cols))
        row_hash = F.xxhash64(*stored.rows.columns)
        partitioned_df = stored.rows.repartition(
            stored.partitions, row_hash
        ).sortWithinPartitions(row_hash)
        return cls(checkpoint_frame(partitioned_df.drop(*id_cols)), stored.balance)

    @property
    def partitions(self) -> int:
        """The number of partitions that ``of`` creates."""
        row_count = self.balance.labelled_rows
        return math.ceil(
            max(math.sqrt(row_count / FIRST_TASK_ROWS), row_count / MAX_ROWS_PER_TASK)
        )

    def with_places(self, encoding: Encoding) -> "TrainingSet":
        """Join the category indices a tree vector needs, then reorder deterministically via ``of``."""
        if not encoding.joined_places:
            return self
        indexed_df = encoding.with_places(
            self.rows.withColumn("_row", F.monotonically_increasing_id())
        )
        return self.of(
            indexed_df,
            "label",
            tuple(indexed_df.drop("label", "_row").columns),
            ["_row"],
        )

    def examples(
        self, vector: Column, fraud_weight: float, legit_weight: float = 1.0
    ) -> DataFrame:
        """Select the ``features``, ``label`` and ``weight`` columns that MLlib expects."""
        return self.rows.select(
            vector.alias("features"),
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            class_weight("label", fraud_weight, legit_weight).alias("weight"),
        )


@dataclass(frozen=True)
class LinearLearner:
    """Ridge regression on the 0/1 label: a cheap baseline whose score is not a probability."""

    penalty: float = 0.001
    max_iterations: int = 20

    def fit(self, training: TrainingSet, encoding: Encoding) -> LinearRegressionModel:
        """Fit on the sparse feature vector with L-BFGS, regardless of its dimension.

        MLlib standardises the features internally without densifying them.
        """
        estimator = LinearRegression(
            regParam=self.penalty, maxIter=self.max_iterations, solver="l-bfgs"
        )
        train_df = encoding.with_sparse_vector(training.rows, "features")
        return estimator.fit(train_df.select("features", "label"))


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest with balanced class weights."""

    trees: int = 100
    depth: int = 10
    row_share: float = 1.0
    seed: int = SEED
    bins: int = 32

    def fit(
        self, training: TrainingSet, vector: Column
    ) -> RandomForestClassificationModel:
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            subsamplingRate=self.row_share,
            maxBins=self.bins,
            weightCol="weight",
            seed=self.seed,
        )
        balance = training.balance
        return estimator.fit(
            training.examples(vector, balance.fraud_weight, balance.legit_weight)
        )


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with logistic loss.

    ``min_leaf_rows`` prevents a tree from overfitting to individual, heavily weighted fraud rows.
    """

    trees: int
    depth: int = 6
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = SEED

    def fit(
        self, training: TrainingSet, vector: Column, fraud_weight: float
    ) -> GBTClassificationModel:
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            weightCol="weight",
            seed=self.seed,
        )
        # Without legit rows the class ratio is 0, which would give every row zero weight.
        train_df = training.examples(vector, fraud_weight or 1.0)
        # Checkpoint to truncate the lineage, which is serialised for each of the many short jobs.
        return estimator.fit(checkpoint_frame(train_df))


def with_probability(
    df: DataFrame, model: TreeModel, features_col: str, output_col: str
) -> DataFrame:
    """Add a tree model's fraud probability for ``features_col`` as ``output_col``."""
    param_map = {
        model.featuresCol: features_col,
        model.probabilityCol: output_col,
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return model.transform(df, param_map).withColumn(
        output_col, vector_to_array(F.col(output_col))[1]
    )
