"""Replay delivered card files as live messages to feed known data to the scoring streams."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.operators import cleaning, logs, messages
from cardsieve.schemas import CARD_MESSAGE, PAYMENT
from cardsieve.sinks.tables import append_batch
from cardsieve.sources import tables
from cardsieve.sources.topics import resolve_topic
from cardsieve.streaming.running import (
    DRAIN,
    SCORING_SECONDS,
    StreamConfig,
    RunningTotals,
    held,
)

log = logging.getLogger(__name__)

# Replay only held-out data, so that models are not evaluated on their training set.
REPLAYED_DATASET = "test"

_REPORT_FORMAT = (
    "Sent %(sent)d messages, %(frauds)d fraud (%(share).2f%%). The log parser will not count"
    " %(unread_lines)d of them: refunds, and ids outside its alphabet."
)


def _replay(
    spark: SparkSession,
    source: tables.LineSource,
    topic: str,
    log_folder: str,
    schedule: StreamConfig,
    build_messages: Callable[[DataFrame], DataFrame],
    schema: StructType,
    label_col: str,
    amount_col: str,
) -> StreamingQuery:
    if not isinstance(source, str) and REPLAYED_DATASET in source:
        source = {REPLAYED_DATASET: source[REPLAYED_DATASET]}
    stream = tables.stream_card_lines(
        spark, source, schedule.files_per_batch, not schedule.drain
    )
    destination = resolve_topic(topic)
    totals = RunningTotals(spark, log_folder)
    is_fraud = F.col(label_col).cast("boolean")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(
            build_messages(
                cleaning.parse_raw_records(stream.numbered(batch_df, batch_id))
            )
        ) as messages_df:
            destination.publish(
                messages.to_envelopes(messages_df, schema, "line_id"), batch_id
            )
            log_lines_df = logs.format_sent_lines(messages_df, is_fraud, amount_col)
            append_batch(log_lines_df, log_folder, batch_id, text=True)
            sent_count, fraud_count = messages_df.agg(
                F.count("*"), F.count_if(is_fraud)
            ).first()
            unmatched_count = log_lines_df.filter(
                ~logs.matches_sent_pattern(F.col("line"))
            ).count()
        metrics = totals.add(
            batch_id,
            {
                "sent": sent_count,
                "frauds": fraud_count,
                "unread_lines": unmatched_count,
            },
        )
        log.info(
            _REPORT_FORMAT,
            metrics | {"share": 100 * metrics["frauds"] / max(metrics["sent"], 1)},
        )

    replay_df = stream.frame.filter(F.col("dataset") == REPLAYED_DATASET)
    return schedule.start(
        replay_df.writeStream.foreachBatch(publish_batch), log_folder, SCORING_SECONDS
    )


def replay_cards(
    spark: SparkSession,
    source: tables.LineSource,
    topic: str,
    log_folder: str,
    schedule: StreamConfig = DRAIN,
    run_time: str | None = None,
) -> StreamingQuery:
    """Publish each held-out record as a flat card message, and log a line for it."""
    now = run_time or datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")

    def build_messages(records_df: DataFrame) -> DataFrame:
        return messages.card_messages(records_df, now)

    return _replay(
        spark,
        source,
        topic,
        log_folder,
        schedule,
        build_messages,
        CARD_MESSAGE,
        "actual_is_fraud",
        "amt",
    )


def replay_payments(
    spark: SparkSession,
    source: tables.LineSource,
    topic: str,
    log_folder: str,
    schedule: StreamConfig = DRAIN,
    run_time: str | None = None,
    category_map: str | None = None,
    restamp: bool = False,
) -> StreamingQuery:
    """Publish each held-out record as a nested payment, using the run time if ``restamp`` is set."""
    now = run_time or datetime.now(UTC).isoformat(timespec="seconds")
    category_groups = tables.read_category_map(spark, category_map)

    def build_messages(records_df: DataFrame) -> DataFrame:
        return messages.payment_messages(records_df, category_groups, now, restamp)

    return _replay(
        spark,
        source,
        topic,
        log_folder,
        schedule,
        build_messages,
        PAYMENT,
        "is_fraud",
        "amount",
    )
