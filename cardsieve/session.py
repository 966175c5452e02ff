"""Spark session setup and shared storage for checkpoints and intermediate files."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Default Spark config for the CLI. The master and executor sizes are left to spark-submit.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Each broadcast allocates a full block, and boosting creates thousands of small broadcasts.
    "spark.broadcast.blockSize": "512k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    Afterwards ``checkpoint()`` works, also inside MLlib's tree learners.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardsieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
        return spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    return checkpoint_dir


def application_folder(spark: SparkSession) -> str:
    """Return this Spark application's path within the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/cardsieve/{spark.sparkContext.applicationId}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path within the shared directory."""
    return f"{application_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so its rows and partitions survive executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Like a checkpoint, the result survives executor loss. It is also compressed, supports column
    pruning and gives the optimizer size statistics.
    """
    spark = frame.sparkSession
    path = work_folder(spark, purpose)
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
