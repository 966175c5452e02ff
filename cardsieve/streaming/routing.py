"""Stateless streams that parse, enrich or filter rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators import logs, messages
from cardsieve.operators.features import enrich_payments
from cardsieve.schemas import CARD_MESSAGE, ENRICHED_PAYMENT
from cardsieve.sinks.tables import append_batch
from cardsieve.sources import tables
from cardsieve.sources.topics import resolve_topic
from cardsieve.streaming.running import (
    ENDLESS,
    LANDING_SECONDS,
    MONITOR_SECONDS,
    StreamConfig,
)


def card_stream(
    spark: SparkSession, topic: str, schedule: StreamConfig, *fields: str
) -> DataFrame:
    """Stream typed messages from a card topic. Pass ``fields`` to skip parsing the others."""
    envelopes_df = resolve_topic(topic).stream(spark, schedule.files_per_batch)
    return messages.read_card_messages(envelopes_df, fields or CARD_MESSAGE.names)


def payment_stream(
    spark: SparkSession, topic: str, schedule: StreamConfig
) -> DataFrame:
    """Stream typed messages from a payment topic."""
    return messages.read_payment_messages(
        resolve_topic(topic).stream(spark, schedule.files_per_batch)
    )


def land_cards(
    spark: SparkSession, topic: str, table: str, schedule: StreamConfig = ENDLESS
) -> StreamingQuery:
    """Append every valid card message to a typed table."""
    return schedule.append(card_stream(spark, topic, schedule), table, LANDING_SECONDS)


def flag_payments(
    spark: SparkSession, topic: str, table: str, schedule: StreamConfig = ENDLESS
) -> StreamingQuery:
    """Append the payments that trigger the alert rule to a table, with their derived fields."""
    enriched_df = enrich_payments(payment_stream(spark, topic, schedule))
    flagged_df = enriched_df.filter(F.col("flagged_fraud")).select(
        "message_id", *ENRICHED_PAYMENT.names
    )
    return schedule.append(flagged_df, table, LANDING_SECONDS)


def republish_payments(
    spark: SparkSession,
    topic: str,
    enriched_topic: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Publish every payment with its derived fields to a second topic."""
    enriched_df = enrich_payments(payment_stream(spark, topic, schedule))
    envelopes_df = messages.to_envelopes(enriched_df, ENRICHED_PAYMENT, "message_id")
    writer = resolve_topic(enriched_topic).writer(envelopes_df)
    return schedule.start(writer, enriched_topic, LANDING_SECONDS, shared=True)


def follow_fraud_lines(
    spark: SparkSession,
    log_source: tables.LineSource,
    table: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Append the producer's fraud log lines to a table as new log files arrive."""
    stream = tables.stream_log_lines(spark, log_source, schedule.files_per_batch)
    if stream.number is None:
        return schedule.append(
            logs.filter_fraud_lines(stream.frame), table, MONITOR_SECONDS
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            logs.filter_fraud_lines(stream.numbered(batch_df, batch_id)),
            table,
            batch_id,
        )

    return schedule.start(
        stream.frame.writeStream.foreachBatch(write_batch), table, MONITOR_SECONDS
    )
