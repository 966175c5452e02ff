"""Queries that run a streaming job over all available data in a table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.verdicts import LIVE_LABEL, MODELS
from cardsieve.operators import messages
from cardsieve.operators.features import PAYMENT_FEATURES
from cardsieve.plans.catalog import Catalog
from cardsieve.plans.training.queries import saved_card_models, saved_payment_model
from cardsieve.schemas import ENRICHED_PAYMENT
from cardsieve.session import work_folder
from cardsieve.sources.tables import read_or_empty
from cardsieve.sources.topics import resolve_topic
from cardsieve.streaming import merging, monitors, resends, routing, scoring
from cardsieve.streaming.running import DRAIN


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    table: str,
    *inputs: str,
) -> str:
    """Run a streaming job over a table until it finishes and return its new output directory."""
    output_dir = work_folder(spark, job.__name__)
    job(
        spark, Catalog(spark, data_dir).path(table), *inputs, output_dir, DRAIN
    ).awaitTermination()
    return output_dir


def stream_parse_flat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card topic into a typed table, dropping malformed messages."""
    return spark.read.parquet(
        _run_stream_to_completion(routing.land_cards, spark, data_dir, "card_messages")
    )


def stream_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live payments that break the alert rule, with their derived fields."""
    return spark.read.parquet(
        _run_stream_to_completion(
            routing.flag_payments, spark, data_dir, "payment_messages"
        )
    )


def stream_enriched_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all live payments, publish them to a downstream topic and read them back."""
    topic = _run_stream_to_completion(
        routing.republish_payments, spark, data_dir, "payment_messages"
    )
    envelopes_df = resolve_topic(topic).read(spark)
    return messages.from_envelopes(envelopes_df, ENRICHED_PAYMENT).drop("received_at")


def stream_fraud_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer log lines that report a fraudulent transaction."""
    return spark.read.parquet(
        _run_stream_to_completion(
            routing.follow_fraud_lines, spark, data_dir, "service_logs"
        )
    )


def stream_score_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live card message with the three saved models' scores and predictions."""
    model_dir = saved_card_models(Catalog(spark, data_dir))
    table_path = _run_stream_to_completion(
        scoring.score_cards, spark, data_dir, "card_messages", model_dir
    )
    purchase_cols = (
        "trans_date_trans_time",
        "amt",
        "merchant",
        "category",
        "city",
        "state",
    )
    prediction_cols = (
        f"{model}_{suffix}"
        for model in MODELS
        for suffix in ("score", "prediction", "correct")
    )
    predictions_df = read_or_empty(spark, table_path, scoring.PREDICTION_SCHEMA)
    return predictions_df.select(
        "message_id", "transaction_id", *purchase_cols, LIVE_LABEL, *prediction_cols
    )


def stream_score_single_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live payment with its features and the saved boosted model's prediction."""
    model_dir = saved_payment_model(Catalog(spark, data_dir))
    output_dir = _run_stream_to_completion(
        scoring.score_payments, spark, data_dir, "payment_messages", model_dir
    )
    outcome_cols = ("is_fraud", "fraud_probability", "flagged_fraud")
    scores_df = spark.read.parquet(f"{output_dir}/scores")
    return scores_df.select(
        "message_id", "transaction_id", *PAYMENT_FEATURES, *outcome_cols
    )


def stream_live_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of sent, fraud and legitimate transactions in the producer log."""
    metrics_dir = _run_stream_to_completion(
        monitors.count_traffic, spark, data_dir, "service_logs"
    )
    return monitors.read_metrics(spark, metrics_dir, monitors.TRAFFIC_METRICS_SCHEMA)


def stream_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final transaction and fraud totals for each level of model agreement."""
    metrics_dir = _run_stream_to_completion(
        monitors.tally_agreement, spark, data_dir, "scored_txns"
    )
    return monitors.read_metrics(spark, metrics_dir, monitors.AGREEMENT_METRICS_SCHEMA)


def stream_send_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card topic's message rate and fraud rate per ten-second window."""
    table_path = _run_stream_to_completion(
        monitors.track_send_rate, spark, data_dir, "card_messages"
    )
    return monitors.send_rate_table(spark, table_path).read()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall per purchase date, including late-arriving rows."""
    table_path = _run_stream_to_completion(
        monitors.track_daily_quality, spark, data_dir, "scored_txns"
    )
    return monitors.daily_quality_table(spark, table_path).read()


def unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories, genders and states in live traffic that training never saw."""
    train_path = Catalog(spark, data_dir).path("card_train")
    table_path = _run_stream_to_completion(
        monitors.watch_unseen_values, spark, data_dir, "card_messages", train_path
    )
    return monitors.unseen_values_table(spark, table_path).read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by transaction, no matter how late a duplicate arrives."""
    return spark.read.parquet(
        _run_stream_to_completion(resends.pass_once, spark, data_dir, "card_messages")
    )


def stream_dedupe_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with IDs kept in state for one day, marking messages as 'passed' or 'late'."""
    output_dir = _run_stream_to_completion(
        resends.pass_once_within, spark, data_dir, "card_messages"
    )
    return resends.read_outcomes(spark, output_dir)


def stream_upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each transaction's latest scores and count how many times it was scored."""
    table_path = _run_stream_to_completion(
        merging.upsert_scores, spark, data_dir, "scored_txns"
    )
    return merging.latest_scores_table(spark, table_path).read()
