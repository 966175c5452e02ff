"""Parquet table writers: create, overwrite, append and per-micro-batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cardsieve.errors import JobError
from cardsieve.sources import files

COMMIT_MARKER = "_SUCCESS"
ARCHIVE_MARKER = "_ARCHIVED"
LATEST_BATCHES_FILE = "_newest.json"
MAX_LATEST_BATCHES = 32


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode(mode).option(success_marker_option, True)


def _stored(df: DataFrame, path: str, mode: str) -> DataFrame:
    _writer(df, mode).parquet(path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Create a Snappy Parquet table and read it back. Fails if the path already exists."""
    if files.exists(df.sparkSession, path):
        raise JobError(f"{path} exists already; name a new location.")
    return _stored(df, path, "errorifexists")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Snappy Parquet table and read it back."""
    return _stored(df, path, "overwrite")


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Snappy Parquet table without modifying existing files.

    Rows are rebalanced by the partition columns first, so each load adds a few large files per
    partition instead of one per task. Adaptive query execution splits skewed partitions.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    _writer(df, "append").parquet(
        path, partitionBy=list(partition_by), compression="snappy"
    )


def batch_folder(path: str, batch_id: int) -> str:
    """Return the folder for a micro-batch. Readers see ``batch_id`` as a partition column."""
    return f"{path}/batch_id={batch_id}"


def batch_of(folder: str) -> int:
    """Parse the batch ID from a batch folder path."""
    return int(folder.rsplit("=", 1)[1])


def record_latest_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Add a written batch to the latest-batches manifest, so readers can skip a full listing."""
    manifest_path = f"{path}/{LATEST_BATCHES_FILE}"
    batch_ids = (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else []
    )
    files.write_document(
        spark, manifest_path, sorted({*batch_ids, batch_id})[-MAX_LATEST_BATCHES:]
    )


def append_batch(df: DataFrame, path: str, batch_id: int, text: bool = False) -> None:
    """Idempotently write one micro-batch to its own folder, as Parquet or text.

    Spark replays the last batch after a failure. A partially written folder is overwritten,
    while a committed one is skipped, because a downstream stream would treat new file names
    as new rows. Batch IDs are only unique within one checkpoint, so ``StreamConfig`` allows
    only one stream per output.
    """
    folder = batch_folder(path, batch_id)
    if files.exists(df.sparkSession, f"{folder}/{COMMIT_MARKER}"):
        return
    if text:
        _writer(df, "overwrite").text(folder)
    else:
        _writer(df, "overwrite").parquet(folder, compression="snappy")
