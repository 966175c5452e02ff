"""End-to-end pipelines: ingest, train, evaluate, replay and score."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import MissingInputError
from cardsieve.jobs import card_models, ingest, payment_models
from cardsieve.jobs.reports import COMPARISON_FILE
from cardsieve.models import versions
from cardsieve.models.card_models import CardTrainingConfig
from cardsieve.models.learners import GradientBoostingLearner
from cardsieve.sources import files, tables
from cardsieve.streaming import replay, scoring
from cardsieve.streaming.running import StreamConfig, RunningTotals

log = logging.getLogger(__name__)


def _ingest_cards(
    spark: SparkSession, source: tables.LineSource, output: str
) -> dict[str, str]:
    table_paths = ingest.ingest_cards(spark, source, f"{output}/tables")
    if "train" not in table_paths:
        raise MissingInputError("The delivery has no dataset 'train' to learn from.")
    return table_paths


def run(
    spark: SparkSession,
    source: tables.LineSource,
    output: str,
    run_time: str | None = None,
    settings: CardTrainingConfig = CardTrainingConfig(),
    files_per_batch: int | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Run the card pipeline from raw files to live scores in ``output``; return the predictions.

    Both streams resume from their checkpoints. If ``retrain`` is false, the previous run's models
    are reused, so that all predictions in the table come from the same set of models.
    """
    model_dir, topic, predictions_path = (
        f"{output}/{name}" for name in ("models", "topic", "predictions")
    )
    if retrain or not versions.is_saved(spark, model_dir):
        table_paths = _ingest_cards(spark, source, output)
        card_models.train(spark, table_paths["train"], model_dir, settings)
        if "test" in table_paths:
            card_models.evaluate(
                spark, table_paths["test"], model_dir, f"{output}/{COMPARISON_FILE}"
            )

    producer_log = f"{output}/producer_log"
    stream_config = StreamConfig(drain=True, files_per_batch=files_per_batch)
    replay.replay_cards(
        spark, source, topic, producer_log, stream_config, run_time
    ).awaitTermination()
    if files.exists(spark, topic):
        scoring.score_cards(
            spark, topic, model_dir, predictions_path, stream_config
        ).awaitTermination()
    return tables.read_or_empty(spark, predictions_path, scoring.PREDICTION_SCHEMA)


def run_payments(
    spark: SparkSession,
    source: tables.LineSource,
    output: str,
    run_time: str | None = None,
    category_map: str | None = None,
    boosting: GradientBoostingLearner = payment_models.CARD_BOOSTING_PARAMS,
    files_per_batch: int | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Run the payment pipeline from raw card files to alerts in ``output``; return all scores.

    The eight-feature model is trained on the 'train' files and scores the 'test' records as they
    are replayed as payments. Alerts go to ``output/live/flagged``. Resuming works as in ``run``.
    """
    model_dir, topic, live_dir = (
        f"{output}/{name}" for name in ("model", "topic", "live")
    )
    if retrain or not versions.is_saved(spark, model_dir):
        table_paths = _ingest_cards(spark, source, output)
        payment_models.train_boosted_on_cards(
            spark,
            table_paths["train"],
            table_paths.get("test"),
            model_dir,
            category_map,
            boosting,
        )

    producer_log = f"{output}/producer_log"
    stream_config = StreamConfig(drain=True, files_per_batch=files_per_batch)
    replay_query = replay.replay_payments(
        spark, source, topic, producer_log, stream_config, run_time, category_map
    )
    replay_query.awaitTermination()
    if files.exists(spark, topic):
        scoring.score_payments(
            spark, topic, model_dir, live_dir, stream_config
        ).awaitTermination()
    log.info(
        "In all: %s",
        RunningTotals(spark, producer_log).current()
        | RunningTotals(spark, live_dir).current(),
    )
    return tables.read_or_empty(
        spark, f"{live_dir}/scores", scoring.PAYMENT_SCORE_SCHEMA
    )
