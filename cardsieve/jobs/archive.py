"""Move older scoring batches from the live table to a date-partitioned archive."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.errors import JobError
from cardsieve.operators.monitoring import FRAUD_BATCHES
from cardsieve.schemas import SCORED, TEXT, build_schema
from cardsieve.sinks.tables import ARCHIVE_MARKER, append_table, batch_folder
from cardsieve.sources import files, tables

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = StructType([*SCORED, *build_schema(scored_date=TEXT)])

_PENDING_COMMIT_FILE = "_handover.json"


def _commit_staged_load(spark: SparkSession, archive: str) -> None:
    """Publish the last staged load's files and mark its batches as archived. Idempotent."""
    manifest_path = f"{archive}/{_PENDING_COMMIT_FILE}"
    if not (
        manifest := files.exists(spark, manifest_path)
        and files.read_json(spark, manifest_path)
    ):
        return
    for staged_file in files.matching(
        spark, f"{archive}/{manifest['staged']}/scored_date=*/part-*"
    ):
        files.publish(
            spark, staged_file, "/".join([archive, *staged_file.split("/")[-2:]])
        )
    for batch_id in manifest["batches"]:
        marker_path = f"{batch_folder(manifest['live'], batch_id)}/{ARCHIVE_MARKER}"
        files.write_document(spark, marker_path, {"archive": archive})
    files.write_document(spark, manifest_path, {})


def archive_scores(
    spark: SparkSession, live: str, archive: str, keep_batches: int = FRAUD_BATCHES
) -> list[int]:
    """Archive all but the latest batches of the scored table, partitioned by scoring date.

    Rows are staged inside the archive and then committed. A run interrupted before the commit
    has no visible effect, and an interrupted commit is completed by the next run. Do not run
    concurrently. Once archived, a batch is excluded from the live table by a marker file; no
    files are deleted, and ``tables.archived_folders`` lists the directories that can be expired.
    """
    if keep_batches < 1:
        raise JobError("At least one batch must stay live.")
    files.require_path(spark, live, "The scored table")
    _commit_staged_load(spark, archive)
    batch_ids = tables.live_batches(spark, live)
    retained_ids = tables.latest_nonempty_batches(spark, live, batch_ids, keep_batches)
    ids_to_archive = [
        batch_id
        for batch_id in batch_ids
        if retained_ids and batch_id < retained_ids[0]
    ]
    # Do not mark empty batch directories, since a write may still be in progress.
    if not (
        ids_to_archive := ids_to_archive
        and tables.latest_nonempty_batches(
            spark, live, ids_to_archive, len(ids_to_archive)
        )
    ):
        return []
    reader = spark.read.options(basePath=live, mergeSchema=True)
    scores_df = reader.parquet(
        *(batch_folder(live, batch_id) for batch_id in ids_to_archive)
    )
    scored_date = F.col("prediction_timestamp").cast("date").cast("string")
    archive_df = scores_df.withColumns(
        {"batch_id": F.col("batch_id").cast("long"), "scored_date": scored_date}
    )
    manifest = {
        "staged": f"_staged/{uuid.uuid4().hex}",
        "live": live,
        "batches": ids_to_archive,
    }
    append_table(
        archive_df, f"{archive}/{manifest['staged']}", partition_by=["scored_date"]
    )
    files.write_document(spark, f"{archive}/{_PENDING_COMMIT_FILE}", manifest)
    _commit_staged_load(spark, archive)
    log.info(
        "Archived %d batches up to %d in %s",
        len(ids_to_archive),
        ids_to_archive[-1],
        archive,
    )
    return ids_to_archive


def read_all_scores(spark: SparkSession, live: str, archive: str) -> DataFrame:
    """Read all scored rows with their ``store`` ('live' or 'archive') and ``scored_date``."""
    scored_date = F.col("prediction_timestamp").cast("date").cast("string")
    scores_by_store = {
        "live": tables.read_live_scores(spark, live).withColumn(
            "scored_date", scored_date
        ),
        "archive": tables.read_or_empty(spark, archive, ARCHIVE_SCHEMA),
    }
    live_df, archive_df = (
        df.withColumn("store", F.lit(name)) for name, df in scores_by_store.items()
    )
    return live_df.union(archive_df).select(*SCORED.names, "store", "scored_date")
