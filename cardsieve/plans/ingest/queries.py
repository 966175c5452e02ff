"""Queries that ingest, replay and validate source data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve import schemas
from cardsieve.jobs import ingest
from cardsieve.operators import cleaning, messages
from cardsieve.operators.frames import create_small_frame
from cardsieve.plans.catalog import Catalog
from cardsieve.session import work_folder
from cardsieve.sources.topics import resolve_topic
from cardsieve.streaming import merging, replay
from cardsieve.streaming.running import DRAIN

# Records without a timestamp fall back to a fixed run time, so replays are deterministic.
CARD_RUN_TIME = "2025-01-01 00:00:00"
PAYMENT_RUN_TIME = "2025-01-01T00:00:00+00:00"


def ingest_card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw card files and return the union of the typed, deduplicated output tables."""
    lines_path = Catalog(spark, data_dir).path("card_csv_lines")
    output_paths = ingest.ingest_cards(spark, lines_path, work_folder(spark, "cards"))
    clean_dfs = [
        spark.read.schema(schemas.CLEAN_CARD).parquet(path)
        for path in output_paths.values()
    ]
    return (
        reduce(DataFrame.union, clean_dfs)
        if clean_dfs
        else create_small_frame(spark, [], schemas.CLEAN_CARD)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of each source file's records."""
    return cleaning.audit_files(Catalog(spark, data_dir).card_lines())


def ingest_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw lines as a stream and return the clean card records with occurrence counts."""
    lines_path = Catalog(spark, data_dir).path("card_csv_lines")
    table_path = work_folder(spark, "merged")
    merging.merge_cards(spark, lines_path, table_path, DRAIN).awaitTermination()
    return merging.read_merged_cards(spark, table_path)


def append_payments_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append payments to a partitioned table and return row, fraud and amount totals per date."""
    source_path = Catalog(spark, data_dir).path("payment_history")
    table = ingest.append_payments(
        spark, source_path, work_folder(spark, "tables"), "payments"
    )
    return ingest.summarize_payments_by_date(spark, table)


def _read_topic_messages(
    spark: SparkSession, topic: str, schema: StructType
) -> DataFrame:
    messages_df = messages.from_envelopes(resolve_topic(topic).read(spark), schema)
    return messages_df.withColumnRenamed("message_id", "line_id").drop("received_at")


def replay_flat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test records as flat card messages and read them back from the topic."""
    lines_path = Catalog(spark, data_dir).path("card_csv_lines")
    replay_dir = work_folder(spark, "replay")
    topic = f"{replay_dir}/topic"
    log_path = f"{replay_dir}/log"
    replay.replay_cards(
        spark, lines_path, topic, log_path, run_time=CARD_RUN_TIME
    ).awaitTermination()
    return _read_topic_messages(spark, topic, schemas.CARD_MESSAGE)


def replay_nested_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test records as nested payment messages and read them back from the topic."""
    catalog = Catalog(spark, data_dir)
    replay_dir = work_folder(spark, "replay")
    replay.replay_payments(
        spark,
        catalog.path("card_csv_lines"),
        f"{replay_dir}/topic",
        f"{replay_dir}/log",
        run_time=PAYMENT_RUN_TIME,
        category_map=catalog.path("category_map"),
    ).awaitTermination()
    return _read_topic_messages(spark, f"{replay_dir}/topic", schemas.PAYMENT)


def validate_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment message's schema validation result and quarantine invalid messages."""
    topic = Catalog(spark, data_dir).path("payment_messages")
    return ingest.quarantine_payments(spark, topic, work_folder(spark, "quarantine"))
