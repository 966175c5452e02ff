"""Convert the three models' scores to predictions and ensemble votes.

The models are 'lr' (linear regression), 'rf' (random forest) and 'xgb' (boosted trees); each
has its score in a column ``<model>_score``.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.numbers import nan_to_null

MODELS = ("lr", "rf", "xgb")
LIVE_LABEL = "actual_is_fraud"

# Agreement labels, indexed by the number of fraud votes (0 to 3).
AGREEMENT_LEVELS = ("all_legit", "one_fraud", "two_fraud", "all_fraud")

# Decision threshold for uncalibrated models.
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Thresholds:
    """Per-model decision thresholds for predicting fraud."""

    lr: float = DEFAULT_THRESHOLD
    rf: float = DEFAULT_THRESHOLD
    xgb: float = DEFAULT_THRESHOLD

    def of(self, model: str) -> float:
        """Return the threshold for the named model."""
        return getattr(self, model)


# Production model thresholds, used to evaluate stored scores.
DEPLOYED_THRESHOLDS = Thresholds(lr=0.10, xgb=0.60)


def model_score(model: str) -> Column:
    """Return a model's score column, with NaN replaced by null."""
    return nan_to_null(F.col(f"{model}_score"))


def meets_threshold(score: Column, threshold: float | Column) -> Column:
    """Check whether a score is at or above the threshold; false for null scores."""
    return F.coalesce(score >= threshold, F.lit(False))


def predicts_fraud(model: str, thresholds: Thresholds) -> Column:
    """Check whether a model predicts fraud. Random forest uses argmax, so ties are legitimate."""
    if model == "rf":
        return F.coalesce(model_score(model) > thresholds.rf, F.lit(False))
    return meets_threshold(model_score(model), thresholds.of(model))


def fraud_votes(thresholds: Thresholds) -> Column:
    """Count how many of the three models predict fraud."""
    return sum(predicts_fraud(model, thresholds).cast("int") for model in MODELS)


def agreement_level(vote_count: Column) -> Column:
    """Return the agreement label for a fraud vote count."""
    return F.get(F.lit(list(AGREEMENT_LEVELS)), vote_count)


def prediction_columns(thresholds: Thresholds) -> dict[str, Column]:
    """Build the ``<model>_prediction`` columns: 1 for predicted fraud, else 0."""
    return {
        f"{model}_prediction": predicts_fraud(model, thresholds).cast("int")
        for model in MODELS
    }


def correctness_columns(thresholds: Thresholds) -> dict[str, Column]:
    """Build the ``<model>_correct`` columns: 1 if the prediction matches the label, else 0."""
    return {
        f"{model}_correct": predicts_fraud(model, thresholds)
        .cast("int")
        .eqNullSafe(F.col(LIVE_LABEL))
        .cast("int")
        for model in MODELS
    }
