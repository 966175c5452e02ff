"""A tree ensemble trained on the eight payment features and persisted with its encoding."""

from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import DEFAULT_THRESHOLD
from cardsieve.models import versions
from cardsieve.models.encoding import (
    Encoding,
    fit_boosted_encoding,
    fit_forest_encoding,
)
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
    TreeModel,
    with_probability,
)
from cardsieve.sources import files

MODEL_FILE = "model.json"

_MODEL_CLASSES = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}


@dataclass(frozen=True)
class PaymentModel:
    """A feature encoding and the 'forest' or 'boosted' ensemble trained on it."""

    kind: str
    encoding: Encoding
    trees: TreeModel

    @classmethod
    def fit_forest(
        cls, training: TrainingSet, learner: RandomForestLearner
    ) -> "PaymentModel":
        """Fit the encoding and a class-weighted random forest."""
        encoding = fit_forest_encoding(training.rows)
        training = training.with_places(encoding)
        return cls(
            "forest", encoding, learner.fit(training, encoding.tree_vector(scaled=True))
        )

    @classmethod
    def fit_boosted(
        cls,
        training: TrainingSet,
        learner: GradientBoostingLearner,
        fraud_weight: float,
    ) -> "PaymentModel":
        """Fit the encoding and gradient-boosted trees, weighting fraud rows by ``fraud_weight``."""
        encoding = fit_boosted_encoding(training.rows)
        training = training.with_places(encoding)
        trees = learner.fit(training, encoding.tree_vector(scaled=True), fraud_weight)
        return cls("boosted", encoding, trees)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the ``score`` (fraud probability) and ``prediction`` columns."""
        vector = self.encoding.tree_vector(scaled=True)
        encoded_df = self.encoding.with_columns(features_df, {"_vector": vector})
        scored_df = with_probability(encoded_df, self.trees, "_vector", "score").drop(
            "_vector"
        )
        return scored_df.withColumn(
            "prediction", (F.col("score") > DEFAULT_THRESHOLD).cast("int")
        )

    def top_features(self, count: int) -> list[tuple[str, float]]:
        """Return the top ``count`` features by gain-based importance, breaking ties by name."""
        gains = self.trees.featureImportances.toArray().tolist()
        importances = Counter()
        for name, gain in zip(self.encoding.tree_slot_names(), gains):
            importances[name] += gain
        return sorted(importances.items(), key=lambda item: (-item[1], item[0]))[:count]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, atomically replacing the current version."""
        with versions.new_version(spark, model_dir) as version_dir:
            self.trees.save(f"{version_dir}/trees")
            self.encoding.save(spark, version_dir)
            files.write_document(
                spark, f"{version_dir}/{MODEL_FILE}", {"kind": self.kind}
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PaymentModel":
        """Load the current model version from ``model_dir``."""
        model_dir = versions.current(spark, model_dir, "A trained payment model")
        kind = files.read_json(spark, f"{model_dir}/{MODEL_FILE}")["kind"]
        return cls(
            kind,
            Encoding.load(spark, model_dir),
            _MODEL_CLASSES[kind].load(f"{model_dir}/trees"),
        )
