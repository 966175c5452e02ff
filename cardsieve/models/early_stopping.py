"""Early stopping for gradient boosting, based on validation PR AUC.

MLlib can only stop on the loss, the first time it fails to improve, and cannot resume training a
fitted model. ``stepwise.Booster`` therefore trains and evaluates a few trees at a time until early
stopping triggers. The ensemble is then truncated to its best round.

Small training sets, and configurations that subsample rows or features, fall back to MLlib. In that
case a small ensemble is trained first, and the full one only if early stopping has not triggered.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.encoding import Encoding
from cardsieve.models.learners import GradientBoostingLearner, TrainingSet
from cardsieve.models.stepwise import Booster
from cardsieve.operators.curves import exact_auc
from cardsieve.session import stored

ROUNDS_AT_ONCE = 20


class BoostingRound(NamedTuple):
    """A point on the learning curve, including the best round so far."""

    round_no: int
    validation_pr_auc: float
    best_round: int


@dataclass(frozen=True)
class EarlyStopping:
    """Stop training after ``patience`` rounds without improvement."""

    patience: int = 20
    first_horizon: int = 60
    small_rows: int = 10_000

    def horizons(self, max_trees: int) -> list[int]:
        """Return the number of trees for each MLlib training attempt, regardless of data size."""
        return sorted({min(self.first_horizon, max_trees), max_trees})

    def fit(
        self,
        learner: GradientBoostingLearner,
        training: TrainingSet,
        validation_df: DataFrame,
        encoding: Encoding,
    ) -> tuple[GBTClassificationModel, list[BoostingRound]]:
        """Return the best round's model and the learning curve. ``validation_df`` needs a label."""
        uses_subsampling = (learner.row_share, learner.feature_share) != (1, 1)
        if uses_subsampling or training.balance.labelled_rows <= self.small_rows:
            return self._fit_in_attempts(
                learner, training, validation_df, encoding.tree_vector()
            )
        with closing(Booster(learner, training, validation_df, encoding)) as booster:
            curve = self.learning_curve(booster.pr_areas())
            return booster.model(curve[-1].best_round), curve

    def _fit_in_attempts(
        self,
        learner: GradientBoostingLearner,
        training: TrainingSet,
        validation_df: DataFrame,
        features_col: Column,
    ) -> tuple[GBTClassificationModel, list[BoostingRound]]:
        eval_df = validation_df.select(features_col.alias("features"), "label")
        fraud_weight = training.balance.pos_weight
        for num_trees in self.horizons(learner.trees):
            model = replace(learner, trees=num_trees).fit(
                training, features_col, fraud_weight
            )
            curve = self.learning_curve(staged_average_precision(model, eval_df))
            if self._exhausted(curve[-1]):
                break
        return (
            truncate_ensemble(validation_df.sparkSession, model, curve[-1].best_round),
            curve,
        )

    def learning_curve(self, pr_aucs: Iterable[float]) -> list[BoostingRound]:
        """Return the rounds up to early stopping. A new best requires a strictly higher PR AUC."""
        curve, best_round = [], 1
        for round_no, pr_auc in enumerate(pr_aucs, start=1):
            if curve and pr_auc > curve[best_round - 1].validation_pr_auc:
                best_round = round_no
            curve.append(BoostingRound(round_no, pr_auc, best_round))
            if self._exhausted(curve[-1]):
                break
        return curve

    def _exhausted(self, last_round: BoostingRound) -> bool:
        return last_round.round_no - last_round.best_round >= self.patience


def staged_average_precision(
    model: GBTClassificationModel, eval_df: DataFrame, at_once: int = ROUNDS_AT_ONCE
) -> Iterator[float]:
    """Yield the exact average precision after each round, or 0 if there are no fraud rows.

    Rounds are evaluated lazily in batches of ``at_once``. Each batch starts from the materialised
    margins of the previous one, so each tree scores each row at most once.
    """
    rounds = list(enumerate(zip(model.trees, model.treeWeights)))
    df = eval_df.withColumn("margins", F.array(F.lit(0.0)))
    for batch_start in range(0, len(rounds), at_once):
        contributions = []
        for tree_id, (tree, weight) in rounds[batch_start : batch_start + at_once]:
            df = tree.setPredictionCol(f"tree_{tree_id}").transform(df)
            contributions.append(F.col(f"tree_{tree_id}") * weight)
        _, *margins = accumulate(contributions, initial=F.element_at("margins", -1))
        df = df.select("features", "label", F.array(*margins).alias("margins"))
        df = stored(df, "margins")
        staged_df = df.select(F.posexplode("margins").alias("step", "score"), "label")
        # Round so that floating-point noise from distributed sums does not count as an improvement.
        pr_auc_by_step = dict(
            exact_auc(staged_df, "step").select("step", F.round("pr_auc", 12)).collect()
        )
        yield from (pr_auc_by_step.get(step, 0.0) for step in range(len(contributions)))


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model of the first ``num_trees`` trees. PySpark does not wrap this constructor."""
    java_model = model._java_obj
    truncated_java_model = (
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
            model.numFeatures,
        )
    )
    return GBTClassificationModel(truncated_java_model)
