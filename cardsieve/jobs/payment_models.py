"""Train and apply the models that use the eight payment features."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.models.card_models import timed
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
)
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators import evaluation, features, sampling
from cardsieve.operators.balance import Balance, filter_labelled
from cardsieve.operators.features import PAYMENT_FEATURES
from cardsieve.operators.frames import records
from cardsieve.operators.ordering import top_rows
from cardsieve.schemas import PAYMENT
from cardsieve.session import run_concurrently, work_folder
from cardsieve.sinks.tables import create_table
from cardsieve.sources import files, tables

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"
TOP_FEATURES = 5
PREVIEW_ROWS = 5

PAYMENT_FOREST_PARAMS = RandomForestLearner()
PAYMENT_BOOSTING_PARAMS = GradientBoostingLearner(
    trees=100, rate=0.1, row_share=0.8, feature_share=0.8
)
CARD_BOOSTING_PARAMS = GradientBoostingLearner(
    trees=150, rate=0.08, row_share=0.85, feature_share=0.85
)


@dataclass(frozen=True)
class TrainingResult:
    """A saved model, its training summary, and a lazily evaluated DataFrame of scores."""

    model: PaymentModel
    summary: dict
    scored: DataFrame


def _build_training_set(df: DataFrame, *id_cols: str) -> TrainingSet:
    training_set = TrainingSet.of(df, "label", PAYMENT_FEATURES, id_cols)
    log.info("Training on %s", training_set.balance)
    return training_set


def _save_model_and_summary(
    model: PaymentModel,
    folder: str,
    training_set: TrainingSet,
    test_df: DataFrame,
    settings: dict,
) -> dict:
    """Save the model and a summary of its test set metrics to the same folder."""
    spark = test_df.sparkSession
    scores_df = model.score(test_df).select("label", "score", "prediction")

    def compute_metrics() -> dict:
        stored_df = create_table(scores_df, work_folder(spark, "test-scores"))
        return evaluation.scorer_metrics(stored_df, "label", "score", "prediction")

    metrics, _ = run_concurrently(
        spark, compute_metrics, lambda: model.save(spark, folder)
    )
    summary = {
        "model": model.kind,
        "settings": settings,
        "train_rows": training_set.balance.labelled_rows,
        "train_fraud_rows": training_set.balance.fraud_rows,
        "training_partitions": training_set.partitions,
        **metrics,
        "top_features": [name for name, _ in model.top_features(TOP_FEATURES)],
    }
    files.write_document(spark, f"{folder}/{SUMMARY_FILE}", summary)
    log.info("Saved the model in %s: %s", folder, summary)
    return summary


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == split)


def train_forest(
    spark: SparkSession,
    payments: str,
    model_folder: str,
    forest: RandomForestLearner = PAYMENT_FOREST_PARAMS,
) -> TrainingResult:
    """Train a class-weighted random forest on complete payments with an 80/20 train/test split."""
    complete_df = features.filter_complete_payments(
        tables.read_payments(spark, payments)
    )
    split_df = sampling.split_randomly(complete_df, PAYMENT.names, "test")
    features_df = filter_labelled(features.with_payment_features(split_df), "label")
    log.info("Complete payments: %s", Balance.of(features_df, "label").require_fraud())
    training_set = _build_training_set(
        _filter_split(features_df, "train"), "transaction_id", tables.ROW_IN_FILE
    )
    model, seconds = timed(lambda: PaymentModel.fit_forest(training_set, forest))
    settings = asdict(forest) | {"training_seconds": round(seconds, 2)}
    summary = _save_model_and_summary(
        model, model_folder, training_set, _filter_split(features_df, "test"), settings
    )
    return TrainingResult(model, summary, model.score(features_df))


def _train_boosted_model(
    training_set: TrainingSet,
    test_df: DataFrame,
    folder: str,
    boosting: GradientBoostingLearner,
    fraud_weight: float,
) -> tuple[PaymentModel, dict]:
    model, seconds = timed(
        lambda: PaymentModel.fit_boosted(training_set, boosting, fraud_weight)
    )
    run_info = {"fraud_weight": fraud_weight, "training_seconds": round(seconds, 2)}
    return model, _save_model_and_summary(
        model, folder, training_set, test_df, asdict(boosting) | run_info
    )


def train_boosted(
    spark: SparkSession,
    payments: str,
    model_folder: str,
    boosting: GradientBoostingLearner = PAYMENT_BOOSTING_PARAMS,
) -> TrainingResult:
    """Train boosted trees on stored payments, holding out exactly a fifth of each label."""
    label = F.col("is_fraud").cast("int")
    payments_df = tables.read_payments(spark, payments).withColumn("label", label)
    balance = Balance.of(payments_df, "label").require_fraud()
    # Payments have no unique key. Duplicate rows get the same random value, so file position
    # only breaks ties between them at the split boundary.
    split_keys = [PAYMENT.names, [tables.FILE_POSITION]]
    split_df = sampling.split_stratified(payments_df, "label", split_keys, balance)
    features_df = features.with_payment_features(split_df)
    training_set = _build_training_set(
        _filter_split(features_df, "train"), "transaction_id", tables.ROW_IN_FILE
    )
    weight = training_set.balance.pos_weight
    model, summary = _train_boosted_model(
        training_set, _filter_split(features_df, "test"), model_folder, boosting, weight
    )
    return TrainingResult(model, summary, model.score(features_df))


def train_boosted_on_cards(
    spark: SparkSession,
    cards: str,
    held_out_cards: str | None,
    model_folder: str,
    category_map: str | None = None,
    boosting: GradientBoostingLearner = CARD_BOOSTING_PARAMS,
) -> TrainingResult:
    """Train gradient-boosted trees on all card fraud rows and a sample of legitimate rows.

    Summary metrics are computed on ``held_out_cards``. If it is not set, the test set is empty.
    """
    category_groups = tables.read_category_map(spark, category_map)
    cards_df = tables.read_cards(spark, cards, "The training table")
    held_out_df = (
        tables.read_cards(spark, held_out_cards)
        if held_out_cards
        else cards_df.limit(0)
    )
    sampled_df = sampling.downsample_legit(cards_df, "is_fraud")
    test_df = features.map_cards_to_payment_features(held_out_df, category_groups)
    training_set = _build_training_set(
        features.map_cards_to_payment_features(sampled_df, category_groups), "row_id"
    )
    weight = round(training_set.balance.require_fraud().capped_pos_weight, 2)
    model, summary = _train_boosted_model(
        training_set, test_df, model_folder, boosting, weight
    )
    return TrainingResult(model, summary, model.score(test_df))


def first_flagged(scored_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` flagged rows from ``score_foreign_table``, ordered by ``row_id``."""
    return top_rows(
        scored_df.filter(F.col("predicted_fraud") == 1), [F.col("row_id")], limit
    )


def score_foreign_table(
    spark: SparkSession, table: str, model_folder: str, output: str
) -> tuple[DataFrame, dict]:
    """Score an external CSV or Parquet table, write to ``output``, and return scores and a report.

    The report includes quality metrics only if the table has both fraud and legitimate labels.
    """
    features_df = features.map_external_to_payment_features(
        tables.read_table(spark, table, what="The table to score")
    )
    scored_df = (
        PaymentModel.load(spark, model_folder)
        .score(features_df)
        .withColumnsRenamed({"score": "risk_score", "prediction": "predicted_fraud"})
        .select(
            "row_id",
            "amount",
            "merchant_category",
            "hour_of_day",
            "target_label",
            "risk_score",
            "predicted_fraud",
        )
    )
    stored_df, seconds = timed(lambda: create_table(scored_df, output))
    prediction_balance, label_balance, preview = run_concurrently(
        spark,
        lambda: Balance.of(stored_df, "predicted_fraud"),
        lambda: Balance.of(stored_df, "target_label"),
        lambda: records(first_flagged(stored_df)),
    )
    report = {
        "rows": prediction_balance.labelled_rows,
        "flagged_rows": prediction_balance.fraud_rows,
        "flagged_pct": prediction_balance.fraud_pct,
        "ms_per_row": 1000 * seconds / max(prediction_balance.labelled_rows, 1),
        "first_flagged": preview,
    }
    if label_balance.fraud_rows and label_balance.legit_rows:
        columns = ("target_label", "risk_score", "predicted_fraud")
        report["quality"] = evaluation.scorer_metrics(stored_df, *columns)
    log.info("Scored %s: %s", table, report)
    return stored_df, report
