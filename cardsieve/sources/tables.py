"""Readers for tables stored as Parquet or as CSV with a header row."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from cardsieve import schemas
from cardsieve.errors import MissingInputError, UnusableInputError
from cardsieve.functions.times import to_utc_ntz
from cardsieve.operators.categories import default_category_map
from cardsieve.operators.frames import create_small_frame
from cardsieve.operators.monitoring import filter_latest_batches
from cardsieve.sinks.tables import (
    ARCHIVE_MARKER,
    LATEST_BATCHES_FILE,
    batch_folder,
    batch_of,
)
from cardsieve.sources import files, lines

log = logging.getLogger(__name__)

# Either the path to a Parquet table of lines, or text file paths keyed by dataset or service.
LineSource = str | Mapping[str, str]

FILE_POSITION = "_file_position"
ROW_IN_FILE = "_row_in_file"


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column
) -> DataFrame:
    """Select and cast the schema's columns, ignoring name case. Failed casts become null."""
    input_fields = {field.name.lower(): field for field in df.schema}
    if missing := [name for name in schema.names if name not in input_fields]:
        raise UnusableInputError(
            f"Columns {missing} are missing; the input has {df.columns}."
        )

    def conform_column(field: StructField) -> Column | str:
        input_field = input_fields[field.name]
        if (input_field.name, input_field.dataType) == (field.name, field.dataType):
            return field.name
        value = F.col(input_field.name)
        if isinstance(input_field.dataType, TimestampType):
            value = to_utc_ntz(value)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema), *extra_cols)


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    if name.endswith((".parquet", ".pq")):
        return False
    return name.endswith((".csv", ".csv.gz")) or files.exists(spark, f"{path}/*.csv*")


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings to skip schema inference, adding ``row_id`` if it is missing."""
    df = spark.read.csv(path, header=True, escape='"')
    if "row_id" in map(str.lower, df.columns):
        return df
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    numbered_df = lines.with_line_numbers(
        lines.with_file_metadata(df.select(F.struct(*columns).alias("c")))
    )
    return numbered_df.select(F.col("line_id").alias("row_id"), "c.*")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    what: str = "The input",
) -> DataFrame:
    """Read a Parquet or CSV file or folder, conforming it to ``schema`` if given."""
    files.require_path(spark, path, what)
    df = (
        _read_csv(spark, path)
        if _is_csv_source(spark, path)
        else spark.read.parquet(path)
    )
    return conform_to_schema(df, schema) if schema else df


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's output table, or return an empty DataFrame if no batch is written yet."""
    if not files.exists(spark, path):
        return create_small_frame(spark, [], schema)
    try:
        return conform_to_schema(spark.read.parquet(path), schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_small_frame(spark, [], schema)


def read_cards(
    spark: SparkSession, path: str, what: str = "The card table"
) -> DataFrame:
    """Read a card export or an ingested table, with a unique ``row_id``.

    Row numbers in raw files may be missing or duplicated, so ingested rows are
    identified by their source ``line_id``.
    """
    cards_df = read_table(spark, path, what=what)
    if "line_id" in cards_df.columns:
        cards_df = cards_df.withColumn("row_id", F.col("line_id"))
    return conform_to_schema(cards_df, schemas.CARD)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read payments, adding the row index and a (path, index) hash to distinguish duplicates."""
    files.require_path(spark, path, "The payment table")
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        FILE_POSITION
    )
    row_index = F.col("_metadata.row_index").alias(ROW_IN_FILE)
    return conform_to_schema(
        spark.read.parquet(path), schemas.PAYMENT, position_hash, row_index
    )


def read_category_map(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the category group lookup table, or return the default if no path is given."""
    if path is None:
        return default_category_map(spark)
    return read_table(spark, path, schemas.CATEGORY_MAP, "The category map")


def read_card_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read raw card lines. Datasets with no files are skipped with a warning."""
    if isinstance(source, str):
        return read_table(spark, source, schemas.CARD_LINE, "The table of card lines")
    existing_paths = {
        name: path for name, path in source.items() if files.exists(spark, path)
    }
    for name in source.keys() - existing_paths.keys():
        log.warning("No %s files at %s", name, source[name])
    if not existing_paths:
        raise MissingInputError(f"No card files found at {', '.join(source.values())}")
    return lines.read_card_files(spark, existing_paths)


def read_log_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read log lines, or return an empty DataFrame if there are no logs yet."""
    if isinstance(source, str):
        return read_or_empty(spark, source, schemas.LOG_LINE)
    existing_paths = {
        name: path for name, path in source.items() if files.exists(spark, path)
    }
    if not existing_paths:
        return create_small_frame(spark, [], schemas.LOG_LINE)
    return lines.read_log_files(spark, existing_paths)


def read_batches(spark: SparkSession, path: str, batch_ids: Sequence[int]) -> DataFrame:
    """Read the given batch partitions of the scored table without listing or opening others."""
    if not batch_ids:
        return create_small_frame(spark, [], schemas.SCORED)
    reader = spark.read.schema(schemas.SCORED).option("basePath", path)
    return reader.parquet(
        *(batch_folder(path, batch_id) for batch_id in batch_ids)
    ).select(*schemas.SCORED.names)


def archived_folders(spark: SparkSession, path: str) -> list[str]:
    """List the batch folders that have been archived and are safe to expire."""
    markers = files.matching(spark, f"{path}/batch_id=*/{ARCHIVE_MARKER}")
    return [marker.rsplit("/", 1)[0] for marker in markers]


def live_batches(spark: SparkSession, path: str) -> list[int]:
    """Return the scored table's unarchived batch IDs in ascending order."""
    folders = set(files.matching(spark, f"{path}/batch_id=*")) - set(
        archived_folders(spark, path)
    )
    return sorted(map(batch_of, folders))


def read_live_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the unarchived batches of the scored table."""
    return read_batches(spark, path, live_batches(spark, path))


def latest_nonempty_batches(
    spark: SparkSession, path: str, batch_ids: list[int], count: int
) -> list[int]:
    """Return the last ``count`` non-empty batches, scanning ascending ``batch_ids`` from the end."""
    lookback = count
    while True:
        ids_df = (
            read_batches(spark, path, batch_ids[-lookback:])
            .select("batch_id")
            .distinct()
        )
        nonempty_ids = sorted(row.batch_id for row in ids_df.collect())
        if len(nonempty_ids) >= count or lookback >= len(batch_ids):
            return nonempty_ids[-count:]
        lookback *= 2


def read_latest_scores(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Read the batches of the scored table with the highest IDs.

    The live scorer maintains a manifest of its latest batches. The table's folders are only
    listed if that manifest is missing or too short.
    """
    manifest_path = f"{path}/{LATEST_BATCHES_FILE}"
    manifest_ids = (
        files.read_json(spark, manifest_path)
        if files.exists(spark, manifest_path)
        else []
    )
    if len(manifest_ids) >= batches:
        return read_batches(spark, path, manifest_ids[-batches:])
    if listed_ids := sorted(map(batch_of, files.matching(spark, f"{path}/batch_id=*"))):
        return read_batches(
            spark, path, latest_nonempty_batches(spark, path, listed_ids, batches)
        )
    return filter_latest_batches(read_or_empty(spark, path, schemas.SCORED), batches)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    partitioned: bool = True,
) -> DataFrame:
    """Stream existing and new rows from a Parquet file or folder.

    If ``partitioned`` is set, partition columns are read from folder names like ``batch_id=7``.
    """
    files.require_path(spark, path, "The input")
    # Spark moves a partition column to the end of the schema once it is discovered. This breaks
    # a stream that started on an empty table unless the column was already last.
    ordered_fields = sorted(schema, key=lambda field: field.name == "batch_id")
    reader = spark.readStream.schema(StructType(ordered_fields))
    if not partitioned or files.is_file(spark, path):
        reader = reader.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.names)


def stream_card_lines(
    spark: SparkSession,
    source: LineSource,
    files_per_batch: int | None = None,
    unbounded: bool = False,
) -> lines.LineStream:
    """Stream raw card lines."""
    if isinstance(source, str):
        return lines.LineStream(
            stream_table(spark, source, schemas.CARD_LINE, files_per_batch)
        )
    return lines.stream_card_files(spark, source, files_per_batch, unbounded)


def stream_log_lines(
    spark: SparkSession, source: LineSource, files_per_batch: int | None = None
) -> lines.LineStream:
    """Stream log lines."""
    if isinstance(source, str):
        return lines.LineStream(
            stream_table(spark, source, schemas.LOG_LINE, files_per_batch)
        )
    return lines.stream_log_files(spark, source, files_per_batch)
