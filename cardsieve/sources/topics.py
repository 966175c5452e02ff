"""Message topics backed by Kafka or by a folder of Parquet files.

Both read and write message envelopes with ``message_id``, ``received_at`` and a JSON ``payload``.
"""

import uuid
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.times import to_utc_ntz, utc_now
from cardsieve.schemas import ENVELOPE
from cardsieve.sinks.tables import append_batch
from cardsieve.sources import files
from cardsieve.sources.tables import read_or_empty, stream_table

# Offsets are only unique within a partition, so the partition goes in the high bits of the ID.
_OFFSET_BITS = 48

# Spark local property holding the streaming query ID, which is stable for a given checkpoint.
_QUERY_ID = "sql.streaming.queryId"


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic with one folder per producer. Publishing is exactly-once."""

    path: str

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream existing and new messages from the start of the topic."""
        return stream_table(
            spark, self.path, ENVELOPE, files_per_batch, partitioned=False
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_or_empty(spark, self.path, ENVELOPE)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""
        return messages_df.writeStream.foreachBatch(self.publish)

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of messages. Outside a stream, each call is a new producer.

        The first producer's message IDs are preserved. Those of other producers are hashed with
        the producer ID, so they stay unique when the same records are sent again.
        """
        spark = messages_df.sparkSession
        first_producer_path = f"{self.path}/_first_producer.json"
        producer_id = spark.sparkContext.getLocalProperty(_QUERY_ID) or str(
            uuid.uuid4()
        )
        if not files.exists(spark, first_producer_path):
            files.write_document(spark, first_producer_path, producer_id)
        if files.read_json(spark, first_producer_path) != producer_id:
            messages_df = messages_df.withColumn(
                "message_id", F.xxhash64(F.lit(producer_id), "message_id")
            )
        envelopes_df = messages_df.select(
            "message_id", utc_now().alias("received_at"), "payload"
        )
        append_batch(envelopes_df, f"{self.path}/producer={producer_id}", batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Replayed batches produce duplicates."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream messages from the earliest offset. ``maxOffsetsPerTrigger`` limits batch size."""
        return self.envelopes(
            spark.readStream.format("kafka").options(**self._reading).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.envelopes(
            spark.read.format("kafka").options(**self._reading).load()
        )

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            self.records(messages_df)
            .writeStream.format("kafka")
            .options(**self._writing)
        )

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        self.records(messages_df).write.format("kafka").options(**self._writing).save()

    @staticmethod
    def envelopes(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to message envelopes."""
        partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
        return records_df.select(
            (partition_bits + F.col("offset")).alias("message_id"),
            to_utc_ntz(F.col("timestamp")).alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )

    @staticmethod
    def records(messages_df: DataFrame) -> DataFrame:
        """Convert envelopes to Kafka records, keyed by message ID for even partitioning."""
        key = F.col("message_id").cast("string")
        return messages_df.select(key.alias("key"), F.col("payload").alias("value"))

    @property
    def _reading(self) -> dict[str, str]:
        subscription_options = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription_options,
            **self.options,
        }

    @property
    def _writing(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }


def resolve_topic(location: str) -> FolderTopic | KafkaTopic:
    """Return a Kafka topic for ``kafka://host:port/name?option=value``, otherwise a folder topic."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location)
    return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
