"""Streaming metrics over incoming messages, logs and scores.

Each is a streaming aggregate, so hot keys are partially aggregated before the shuffle. There are
no watermarks: late rows are always counted, and state is one small row per window, day or value.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.functions.verdicts import DEPLOYED_THRESHOLDS, LIVE_LABEL, Thresholds
from cardsieve.operators import evaluation, logs, monitoring, profiles
from cardsieve.operators.features import CARD_CATEGORICAL
from cardsieve.operators.frames import records
from cardsieve.schemas import SCORED
from cardsieve.session import checkpoint_frame
from cardsieve.sinks.keyed import LatestValues
from cardsieve.sources import files, tables
from cardsieve.streaming.routing import card_stream
from cardsieve.streaming.running import ENDLESS, MONITOR_SECONDS, StreamConfig

log = logging.getLogger(__name__)

METRICS_FILE = "current.json"
TRAFFIC_METRICS_SCHEMA = (
    "total_seen bigint, fraud_count bigint, legit_count bigint, fraud_rate double"
)
AGREEMENT_METRICS_SCHEMA = (
    "agreement string, row_count bigint, fraud_rows bigint, is_disagreement boolean"
)


def read_metrics(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest metrics using ``TRAFFIC_METRICS_SCHEMA`` or ``AGREEMENT_METRICS_SCHEMA``."""
    return spark.read.json(f"{folder}/{METRICS_FILE}", schema, multiLine=True)


def _publish_metrics(
    metrics_df: DataFrame, folder: str, schedule: StreamConfig
) -> StreamingQuery:
    """Overwrite a JSON file with a fixed-size aggregate after every batch."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = records(batch_df)
        files.write_document(metrics_df.sparkSession, f"{folder}/{METRICS_FILE}", rows)
        log.info("After batch %d: %s", batch_id, rows)

    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return schedule.start(writer, folder, MONITOR_SECONDS)


def _start_upsert_stream(
    metrics_df: DataFrame, upsert_batch, table: str, schedule: StreamConfig
) -> StreamingQuery:
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return schedule.start(writer, table, MONITOR_SECONDS)


def count_traffic(
    spark: SparkSession,
    log_source: tables.LineSource,
    folder: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Publish counts of sent, fraudulent and legitimate transactions as log files are rotated."""
    lines_df = tables.stream_log_lines(
        spark, log_source, schedule.files_per_batch
    ).frame
    return _publish_metrics(logs.traffic_counters(lines_df), folder, schedule)


def tally_agreement(
    spark: SparkSession,
    scored: str,
    folder: str,
    schedule: StreamConfig = ENDLESS,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
) -> StreamingQuery:
    """Publish agreement counts for the three models as new scores arrive."""
    scored_df = tables.stream_table(spark, scored, SCORED, schedule.files_per_batch)
    return _publish_metrics(
        monitoring.agreement_tally(scored_df, thresholds), folder, schedule
    )


def send_rate_table(spark: SparkSession, path: str) -> LatestValues:
    """Return the table maintained by ``track_send_rate``."""
    return LatestValues.keyed_by(spark, path, "window_start")


def track_send_rate(
    spark: SparkSession, topic: str, table: str, schedule: StreamConfig = ENDLESS
) -> StreamingQuery:
    """Upsert the card topic's message rate and fraud rate per window into ``send_rate_table``."""
    rates_df = monitoring.send_rate(card_stream(spark, topic, schedule, LIVE_LABEL))
    return _start_upsert_stream(
        rates_df, send_rate_table(spark, table).upsert, table, schedule
    )


def daily_quality_table(spark: SparkSession, path: str) -> LatestValues:
    """Return the table maintained by ``track_daily_quality``."""
    return LatestValues.keyed_by(spark, path, "txn_date", "model")


def track_daily_quality(
    spark: SparkSession,
    scored: str,
    table: str,
    schedule: StreamConfig = ENDLESS,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
) -> StreamingQuery:
    """Upsert precision and recall per model and transaction date into ``daily_quality_table``."""
    scored_df = tables.stream_table(spark, scored, SCORED, schedule.files_per_batch)
    daily_metrics_df = evaluation.daily_quality(scored_df, thresholds)
    return _start_upsert_stream(
        daily_metrics_df, daily_quality_table(spark, table).upsert, table, schedule
    )


def unseen_values_table(spark: SparkSession, path: str) -> LatestValues:
    """Return the table maintained by ``watch_unseen_values``."""
    return LatestValues.keyed_by(spark, path, *profiles.VALUE_KEY)


def watch_unseen_values(
    spark: SparkSession,
    topic: str,
    training_cards: str,
    table: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Upsert live categories, genders and states not seen in training into ``unseen_values_table``.

    Messages are counted per value first, so the anti join processes each value once per batch.
    """
    known_values_df = checkpoint_frame(
        profiles.known_values(tables.read_cards(spark, training_cards))
    )
    target_table = unseen_values_table(spark, table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = target_table.upsert(
            batch_df.join(known_values_df, profiles.VALUE_KEY, "left_anti"), batch_id
        )
        if unseen_count := unseen_df.count():
            log.warning(
                "Batch %d has %d values that training never saw", batch_id, unseen_count
            )

    value_counts_df = profiles.live_values(
        card_stream(spark, topic, schedule, *CARD_CATEGORICAL)
    )
    return _start_upsert_stream(value_counts_df, upsert_batch, table, schedule)
