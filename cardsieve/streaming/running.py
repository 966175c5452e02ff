"""Triggers, checkpoints and running totals for streaming queries."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.errors import JobError
from cardsieve.sources import files

# Default trigger intervals, in seconds, for landing, scoring and monitoring streams.
LANDING_SECONDS = 10
SCORING_SECONDS = 5
MONITOR_SECONDS = 3

_WRITER_FILE = "_writer.json"
_BATCH_OUTPUT_PATTERNS = ("_totals.json", "_spark_metadata", "changes", "batch_id=*")


def _bind_output_to_checkpoint(
    spark: SparkSession, output: str, checkpoint: str
) -> None:
    """Bind an output to a single checkpoint by storing the same token in both.

    Batch ids start at 0 for every checkpoint. With a different checkpoint, sinks would mistake
    new batches for retries of batches already written and skip them.
    """
    checkpoint_token_path, output_token_path = (
        f"{folder}/{_WRITER_FILE}" for folder in (checkpoint, output)
    )
    if not files.exists(spark, checkpoint_token_path):
        files.write_document(spark, checkpoint_token_path, {"writer": uuid.uuid4().hex})
    token = files.read_json(spark, checkpoint_token_path)
    output_token = files.exists(spark, output_token_path) and files.read_json(
        spark, output_token_path
    )
    has_output = any(
        files.exists(spark, f"{output}/{pattern}") for pattern in _BATCH_OUTPUT_PATTERNS
    )
    is_resuming = files.exists(spark, f"{checkpoint}/metadata") and output_token in (
        False,
        token,
    )
    if has_output and not is_resuming:
        raise JobError(
            f"{output} was written by a stream with another checkpoint than {checkpoint}."
            " Resume that one, or name a new output."
        )
    if output_token != token:
        files.write_document(spark, output_token_path, token)


@dataclass(frozen=True)
class StreamConfig:
    """Settings to run a stream indefinitely at an interval, or until caught up with ``drain``.

    By default the checkpoint is stored inside the stream's output. Its name is fixed, so any
    later restart finds it, and it is deleted along with the output.
    """

    drain: bool = False
    seconds: float | None = None
    files_per_batch: int | None = None
    checkpoint: str | None = None

    def start(
        self,
        writer: DataStreamWriter,
        output: str,
        default_seconds: int,
        shared: bool = False,
    ) -> StreamingQuery:
        """Start a stream that writes to ``output``, or resume it from its checkpoint.

        Only a ``shared`` output, such as a topic, may have been written by another stream.
        """
        if self.checkpoint is None and output.startswith("kafka:"):
            raise JobError("A stream that writes to Kafka needs a checkpoint location.")
        checkpoint = self.checkpoint or f"{output}/_checkpoint"
        if not shared:
            _bind_output_to_checkpoint(SparkSession.active(), output, checkpoint)
        writer = writer.option("checkpointLocation", checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True).start()
        interval_ms = round(1000 * (self.seconds or default_seconds))
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()

    def append(self, df: DataFrame, table: str, default_seconds: int) -> StreamingQuery:
        """Start appending to a Snappy Parquet table through Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").options(
            path=table, compression="snappy"
        )
        return self.start(writer, table, default_seconds)


ENDLESS = StreamConfig()
DRAIN = StreamConfig(drain=True)


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch within the context, so that it is computed once for multiple outputs."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class RunningTotals:
    """A stream's running totals, stored in a JSON file. Updates are idempotent on batch retry."""

    spark: SparkSession
    folder: str

    def current(self) -> dict:
        """Return the totals after the latest batch."""
        return self._stored()["totals"]

    def before(self, batch_id: int) -> dict:
        """Return the totals from before a batch, even if that batch has already run."""
        state = self._stored()
        return state["before"] if state["batch_id"] == batch_id else state["totals"]

    def add(self, batch_id: int, counts: dict[str, int], **gauges) -> dict:
        """Add a batch's counts, overwrite the ``gauges``, and return the updated totals."""
        previous = self.before(batch_id)
        totals = (
            previous
            | {name: previous.get(name, 0) + n for name, n in counts.items()}
            | gauges
        )
        state = {"batch_id": batch_id, "totals": totals, "before": previous}
        files.write_document(self.spark, self._path, state)
        return totals

    @property
    def _path(self) -> str:
        return f"{self.folder}/_totals.json"

    def _stored(self) -> dict:
        if files.exists(self.spark, self._path):
            return files.read_json(self.spark, self._path)
        return {"batch_id": None, "totals": {}}
