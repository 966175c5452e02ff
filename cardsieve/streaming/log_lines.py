"""Stream plain text logs into a table of parsed lines with stable line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.errors import UnusableInputError
from cardsieve.operators import logs
from cardsieve.schemas import LONG, NUMBER, TEXT, build_schema
from cardsieve.sinks.tables import append_batch, batch_folder, overwrite_table
from cardsieve.sources import lines, tables
from cardsieve.streaming.running import (
    ENDLESS,
    MONITOR_SECONDS,
    StreamConfig,
    RunningTotals,
)

PARSED_LOG_LINE = build_schema(
    service=TEXT,
    line_no=LONG,
    stamp=TEXT,
    message=TEXT,
    kind=TEXT,
    label=TEXT,
    transaction_id=TEXT,
    amount=NUMBER,
)

# The read position in each service's log after a batch.
_PROGRESS_SCHEMA = build_schema(
    service=TEXT, lines_read=LONG, last_file=TEXT, last_size=LONG
)


def _progress_folder(table: str, batch_id: int) -> str:
    return batch_folder(f"{table}/_progress", batch_id)


def _check_files_unchanged(
    log_source: tables.LineSource, progress_df: DataFrame
) -> None:
    """Raise if the last file read for any service has since changed size."""
    folders = [log_source] if isinstance(log_source, str) else list(log_source.values())
    reader = progress_df.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    sizes_df = reader.load(folders).select(
        F.col("_metadata.file_path").alias("last_file"), "length"
    )
    if (
        modified_row := progress_df.join(sizes_df, "last_file")
        .filter("length != last_size")
        .first()
    ):
        raise UnusableInputError(
            f"{modified_row.last_file} grew after it was read. Roll logs into new, complete files."
        )


def _advance_progress(progress_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
    """Return each service's updated progress and its line ID to line number offset (``shift``)."""
    line_id = F.col("line_id")
    previous_count = F.coalesce("lines_read", F.lit(0))
    batch_stats_df = numbered_df.groupBy("service").agg(
        F.count("*").alias("new_lines"),
        F.min(line_id).alias("first_id"),
        F.min_by("file_path", line_id).alias("first_file"),
        F.max_by(F.struct("file_path", "file_size"), line_id).alias("last"),
    )
    return progress_df.join(batch_stats_df, "service", "full").select(
        "service",
        (previous_count + F.coalesce("new_lines", F.lit(0))).alias("lines_read"),
        F.coalesce("last.file_path", "last_file").alias("last_file"),
        F.coalesce("last.file_size", "last_size").alias("last_size"),
        (previous_count + 1 - F.col("first_id")).alias("shift"),
        (
            lines.natural_sort_key("first_file") < lines.natural_sort_key("last_file")
        ).alias("out_of_order"),
        "first_file",
    )


def follow_logs(
    spark: SparkSession,
    log_source: tables.LineSource,
    table: str,
    schedule: StreamConfig = ENDLESS,
) -> StreamingQuery:
    """Parse rotated text logs and append the relevant lines to a table, numbered per service.

    ``log_source`` is one folder per service, or a parent with subfolders named after services.
    Each service's files are ordered by name. To avoid skipping or renumbering lines, the query
    fails if a file grows after it was read or arrives out of order.
    """
    stream = lines.stream_log_files(spark, log_source, schedule.files_per_batch)
    totals = RunningTotals(spark, table)

    def load_and_validate_progress(batch_id: int) -> DataFrame:
        progress_df = tables.read_or_empty(
            spark, _progress_folder(table, batch_id), _PROGRESS_SCHEMA
        )
        if batch_id >= 0:
            _check_files_unchanged(log_source, progress_df)
        return progress_df

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = stream.numbered(batch_df, batch_id)
        updated_progress_df = _advance_progress(
            load_and_validate_progress(batch_id - 1), numbered_df
        )
        progress_df = overwrite_table(
            updated_progress_df, _progress_folder(table, batch_id)
        )
        if out_of_order_row := progress_df.filter("out_of_order").first():
            raise UnusableInputError(
                f"{out_of_order_row.first_file} came after a later file of its log."
            )
        service_lines_df = numbered_df.join(progress_df, "service").select(
            "service", (F.col("line_id") + F.col("shift")).alias("line_no"), "line"
        )
        append_batch(logs.parse_lines(service_lines_df), table, batch_id)
        totals.add(batch_id, {}, last_batch=batch_id)

    load_and_validate_progress(totals.current().get("last_batch", -1))
    return schedule.start(
        stream.frame.writeStream.foreachBatch(process_batch), table, MONITOR_SECONDS
    )
