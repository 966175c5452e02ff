"""Training, scoring and persistence for the three card models, which share one encoding."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.verdicts import DEFAULT_THRESHOLD, MODELS, Thresholds
from cardsieve.models import versions
from cardsieve.models.early_stopping import EarlyStopping, BoostingRound
from cardsieve.models.encoding import Encoding, fit_card_encoding
from cardsieve.models.forest import fit_forest
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LinearLearner,
    TrainingSet,
    TreeModel,
)
from cardsieve.models.node_tables import NodeTable
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.features import (
    CARD_CATEGORICAL,
    CARD_FEATURES,
    CARD_NUMERIC,
    with_card_features,
)
from cardsieve.operators.frames import with_codegen_barrier
from cardsieve.operators.sampling import split_by_transaction
from cardsieve.operators.thresholds import CALIBRATED_MODELS, calibrated_thresholds
from cardsieve.session import checkpoint_frame, run_concurrently
from cardsieve.sources import files

LABEL = "is_fraud"
METADATA_FILE = "metadata.json"

_SAVED_MODELS_DESCRIPTION = "A set of trained card models"
_MODEL_CLASSES = {
    "lr": LinearRegressionModel,
    "rf": RandomForestClassificationModel,
    "xgb": GBTClassificationModel,
}


@dataclass(frozen=True)
class CardTrainingConfig:
    """Training configuration for the three card models."""

    linear: LinearLearner = LinearLearner()
    forest: RandomForestLearner = RandomForestLearner(row_share=0.8)
    boosting: GradientBoostingLearner = GradientBoostingLearner(trees=300)
    stopping: EarlyStopping = EarlyStopping()


@dataclass(frozen=True)
class CardData:
    """Labelled training and validation sets, with the encoding fitted on the training set."""

    training: TrainingSet
    validation: DataFrame
    encoding: Encoding

    @classmethod
    def of(cls, cards_df: DataFrame) -> "CardData":
        """Split stored card transactions into training and validation sets and add features."""
        features_df = with_card_features(split_cards(cards_df))
        is_validation = F.col("split") == "validation"
        validation_df = features_df.filter(is_validation).repartition("row_id")
        training, validation_df = run_concurrently(
            cards_df.sparkSession,
            lambda: TrainingSet.of(
                features_df.filter(~is_validation), LABEL, CARD_FEATURES, ["row_id"]
            ),
            lambda: checkpoint_frame(
                validation_df.select(F.col(LABEL).alias("label"), *CARD_FEATURES)
            ),
        )
        return cls(training, validation_df, fit_card_encoding(training.rows))

    def boost(
        self, config: CardTrainingConfig
    ) -> tuple[GBTClassificationModel, list[BoostingRound]]:
        """Fit the boosted model with early stopping and return it with its learning curve."""
        training = self.training.with_places(self.encoding)
        validation_df = self.encoding.with_places(self.validation)
        return config.stopping.fit(
            config.boosting, training, validation_df, self.encoding
        )


def split_cards(cards_df: DataFrame) -> DataFrame:
    """Assign each labelled card transaction to the training or validation split."""
    return split_by_transaction(filter_labelled(cards_df, LABEL))


def timed(step: Callable[[], object]) -> tuple[object, float]:
    """Run ``step`` and return its result and the elapsed time in seconds."""
    start = time.perf_counter()
    return step(), time.perf_counter() - start


@dataclass(frozen=True)
class CardModels:
    """Fitted card models. The linear model uses the sparse vector; trees use the tree vector."""

    encoding: Encoding
    models: dict
    metadata: dict = field(default_factory=dict)
    node_tables: dict[TreeModel, NodeTable] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def fit(
        cls, cards_df: DataFrame, config: CardTrainingConfig = CardTrainingConfig()
    ) -> "CardModels":
        """Train the three models concurrently, then calibrate thresholds on the validation set."""
        data = CardData.of(cards_df)
        training, encoding = data.training, data.encoding
        steps = (
            lambda: config.linear.fit(training, encoding),
            lambda: fit_forest(config.forest, training, encoding),
            lambda: data.boost(config)[0],
        )
        timed_steps = (partial(timed, step) for step in steps)
        models, durations = zip(*run_concurrently(cards_df.sparkSession, *timed_steps))
        fitted = cls(encoding, dict(zip(MODELS, models)))
        scored_df = fitted.score_features(data.validation, CALIBRATED_MODELS)
        thresholds = calibrated_thresholds(scored_df, "label")
        metadata = {
            "lr_threshold": thresholds.lr,
            "xgb_threshold": thresholds.xgb,
            "feature_count": encoding.width,
            "train_rows": training.balance.labelled_rows,
            "train_fraud_rows": training.balance.fraud_rows,
            "train_legit_rows": training.balance.legit_rows,
            "training_partitions": training.partitions,
            "fraud_weight": training.balance.pos_weight,
            "boosted_trees": fitted.models["xgb"].getNumTrees,
            "training_seconds": {
                name: round(seconds, 2) for name, seconds in zip(MODELS, durations)
            },
            "numeric_features": list(CARD_NUMERIC),
            "categorical_features": list(CARD_CATEGORICAL),
        }
        return replace(fitted, metadata=metadata)

    @property
    def thresholds(self) -> Thresholds:
        """The calibrated thresholds, or ``DEFAULT_THRESHOLD`` if metadata is missing."""
        return _thresholds_from_metadata(self.metadata)

    def score(self, cards_df: DataFrame) -> DataFrame:
        """Add features and the three model scores to a batch or streaming DataFrame."""
        return self.score_features(with_card_features(cards_df))

    def score_features(
        self, df: DataFrame, model_names: Sequence[str] = MODELS
    ) -> DataFrame:
        """Add a ``<model>_score`` column per model to a DataFrame that already has features."""
        input_cols, one_hot_sizes = zip(*self.encoding.tree_inputs())
        df = with_codegen_barrier(
            self.encoding.with_columns(df, {"_inputs": F.array(*input_cols)})
        )
        for name in model_names:
            model = self.models[name]
            if isinstance(model, LinearRegressionModel):
                dot_product = self.encoding.weighted_sum(
                    model.coefficients.toArray().tolist()
                )
                score_cols = {f"{name}_score": dot_product + model.intercept}
                df = self.encoding.with_columns(df, score_cols)
            else:
                if model not in self.node_tables:
                    self.node_tables[model] = NodeTable.of(df.sparkSession, model)
                probability = self.node_tables[model].probability(
                    "_inputs", one_hot_sizes
                )
                df = df.withColumn(f"{name}_score", probability)
        return df.drop("_inputs")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically replace the models saved in ``folder``."""
        with versions.new_version(spark, folder) as version_path:
            save_tasks = (
                partial(self.models[name].save, f"{version_path}/{name}")
                for name in MODELS
            )
            run_concurrently(spark, *save_tasks)
            self.encoding.save(spark, version_path)
            files.write_document(
                spark, f"{version_path}/{METADATA_FILE}", self.metadata
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, need_metadata: bool = True
    ) -> "CardModels":
        """Load the models saved in ``folder``. Metadata is optional for live scoring."""
        folder = versions.current(spark, folder, _SAVED_MODELS_DESCRIPTION)
        should_read_metadata = need_metadata or files.exists(
            spark, f"{folder}/{METADATA_FILE}"
        )
        metadata = _read_metadata(spark, folder) if should_read_metadata else {}
        encoding = Encoding.load(spark, folder)
        load_tasks = (
            partial(_MODEL_CLASSES[name].load, f"{folder}/{name}") for name in MODELS
        )
        models = dict(zip(MODELS, run_concurrently(spark, *load_tasks)))
        node_tables = {
            model: NodeTable.read(spark, model, f"{folder}/{name}")
            for name, model in models.items()
            if isinstance(model, TreeModel)
        }
        return cls(encoding, models, metadata, node_tables)


def _read_metadata(spark: SparkSession, folder: str) -> dict:
    files.require_path(
        spark, f"{folder}/{METADATA_FILE}", "The metadata of trained card models"
    )
    return files.read_json(spark, f"{folder}/{METADATA_FILE}")


def _thresholds_from_metadata(metadata: dict) -> Thresholds:
    return Thresholds(
        **{m: metadata.get(f"{m}_threshold", DEFAULT_THRESHOLD) for m in MODELS}
    )


def load_thresholds(spark: SparkSession, folder: str) -> Thresholds:
    """Read the thresholds of saved card models without loading the models."""
    return _thresholds_from_metadata(
        _read_metadata(
            spark, versions.current(spark, folder, _SAVED_MODELS_DESCRIPTION)
        )
    )
