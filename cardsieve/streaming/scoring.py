"""Score live messages with saved models. Parsing, features and inference share one query plan."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.functions.times import utc_now
from cardsieve.models.card_models import CardModels
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators import logs, monitoring
from cardsieve.operators.features import with_payment_features
from cardsieve.schemas import FLAG, INT, LONG, NUMBER, SCORED, TEXT, build_schema
from cardsieve.sinks.tables import append_batch, record_latest_batch
from cardsieve.streaming.routing import card_stream, payment_stream
from cardsieve.streaming.running import (
    ENDLESS,
    SCORING_SECONDS,
    StreamConfig,
    RunningTotals,
    held,
)

log = logging.getLogger(__name__)

# Schema of the prediction table. Excludes card number, name and date of birth.
PREDICTION_SCHEMA = StructType(
    build_schema(message_id=LONG).fields
    + SCORED.fields
    + build_schema(
        **dict.fromkeys(monitoring.PREDICTIONS + monitoring.CORRECT, INT),
        fraud_votes=INT,
        agreement=TEXT,
    ).fields
)

# Columns exposed for a scored payment.
PAYMENT_SCORE_SCHEMA = build_schema(
    message_id=LONG,
    transaction_id=TEXT,
    amount=NUMBER,
    hour_of_day=INT,
    is_night_int=INT,
    geo_risk_score=NUMBER,
    lat=NUMBER,
    lon=NUMBER,
    merchant_category=TEXT,
    amount_bucket=TEXT,
    is_fraud=FLAG,
    fraud_probability=NUMBER,
    flagged_fraud=FLAG,
)


def _report_batch_metrics(
    totals: RunningTotals, batch_id: int, processed: int, flagged: int
) -> None:
    cumulative = totals.add(batch_id, {"processed": processed, "flagged": flagged})
    log.info(
        "Batch %d: %d processed, %d flagged; in all %s",
        batch_id,
        processed,
        flagged,
        cumulative,
    )


def score_cards(
    spark: SparkSession,
    topic: str,
    model_folder: str,
    table: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Score card messages with all three models and append to a table partitioned by batch."""
    models = CardModels.load(spark, model_folder, need_metadata=False)
    scored_df = monitoring.with_verdicts(
        models.score(card_stream(spark, topic, schedule)), models.thresholds
    )
    predictions_df = scored_df.withColumns(
        {"xgb_score": F.round("xgb_score", 4), "prediction_timestamp": utc_now()}
    ).select(*(name for name in PREDICTION_SCHEMA.names if name != "batch_id"))
    totals = RunningTotals(spark, table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            counts_df = batch_df.agg(F.count("*"), F.count_if(F.col("fraud_votes") > 0))
            processed, flagged = counts_df.first()
            if processed:
                append_batch(batch_df, table, batch_id)
                record_latest_batch(spark, table, batch_id)
        _report_batch_metrics(totals, batch_id, processed, flagged)

    return schedule.start(
        predictions_df.writeStream.foreachBatch(write_batch), table, SCORING_SECONDS
    )


def score_payments(
    spark: SparkSession,
    topic: str,
    model_folder: str,
    output: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Score every payment with one model and write to three folders under ``output``.

    ``flagged`` holds the full flagged payments for auditing, ``scores`` holds the features and
    fraud probability of all payments, and ``log`` holds one verdict line per payment.
    """
    model = PaymentModel.load(spark, model_folder)
    scored_df = (
        model.score(with_payment_features(payment_stream(spark, topic, schedule)))
        .withColumnRenamed("score", "fraud_probability")
        .withColumns(
            {"flagged_fraud": F.col("prediction") == 1, "scored_by": F.lit(model.kind)}
        )
        .drop("prediction", "label")
    )
    pii_columns = ("user_id", "card_number", "location")
    totals = RunningTotals(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            append_batch(batch_df.drop(*pii_columns), f"{output}/scores", batch_id)
            append_batch(
                batch_df.filter(F.col("flagged_fraud")), f"{output}/flagged", batch_id
            )
            append_batch(
                logs.format_verdict_lines(batch_df),
                f"{output}/log",
                batch_id,
                text=True,
            )
            processed, flagged = batch_df.agg(
                F.count("*"), F.count_if("flagged_fraud")
            ).first()
        _report_batch_metrics(totals, batch_id, processed, flagged)

    return schedule.start(
        scored_df.writeStream.foreachBatch(write_batch), output, SCORING_SECONDS
    )
