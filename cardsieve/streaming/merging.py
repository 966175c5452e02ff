"""Streaming upserts that maintain one current row per transaction in a keyed table.

With one key per transaction, cardinality is too high for streaming state. Instead, each batch
is deduplicated by key and merged using an order-independent rule.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators import cleaning, monitoring
from cardsieve.schemas import SCORED
from cardsieve.sinks.keyed import KeyedTable
from cardsieve.sources import tables
from cardsieve.streaming.running import ENDLESS, LANDING_SECONDS, StreamConfig


def latest_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``upsert_scores``."""
    return KeyedTable(spark, path, monitoring.latest_scores)


def upsert_scores(
    spark: SparkSession, scored: str, table: str, schedule: StreamConfig = ENDLESS
) -> StreamingQuery:
    """Upsert each transaction's latest scores into ``latest_scores_table``."""
    scored_df = tables.stream_table(spark, scored, SCORED, schedule.files_per_batch)
    writer = monitoring.score_updates(scored_df).writeStream
    upsert_batch = latest_scores_table(spark, table).upsert
    return schedule.start(writer.foreachBatch(upsert_batch), table, LANDING_SECONDS)


def _deduplicated_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, cleaning.first_copies)


def merge_cards(
    spark: SparkSession,
    source: tables.LineSource,
    table: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Merge incoming card lines into a deduplicated table. Read it with ``read_merged_cards``."""
    stream = tables.stream_card_lines(
        spark, source, schedule.files_per_batch, not schedule.drain
    )
    target_table = _deduplicated_table(spark, table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = cleaning.parse_typed_records(stream.numbered(batch_df, batch_id))
        target_table.upsert(
            records_df.withColumn("copies", F.lit(1).cast("bigint")), batch_id
        )

    return schedule.start(
        stream.frame.writeStream.foreachBatch(upsert_batch), table, LANDING_SECONDS
    )


def read_merged_cards(spark: SparkSession, table: str) -> DataFrame:
    """Read the complete card records from a merged table.

    The table also retains incomplete first occurrences, so later duplicates cannot replace them.
    """
    return _deduplicated_table(spark, table).read().filter(cleaning.is_complete())
