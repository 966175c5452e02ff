"""Read card files and service logs as DataFrames of numbered lines.

Spark splits a large file across many tasks, and no task knows its line numbers. They are derived
from the row count of each split, so the lines themselves are never sorted. A second scan might
split the files differently, so they are scanned once and later steps read the materialized copy.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.operators.cleaning import (
    COLUMN_ORDER_ID,
    parse_column_order,
    with_column_orders,
)
from cardsieve.operators.frames import collection_literal
from cardsieve.operators.ordering import with_range_band, with_running_totals
from cardsieve.schemas import CARD_LINE, LOG_LINE
from cardsieve.session import stored
from cardsieve.sources import files

# Each header layout adds a separate parsing branch to the query plan.
MAX_HEADERS = 100

# A streaming line ID is the batch ID followed by this many bits for the offset within the batch.
_BITS_PER_BATCH = 40


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file and split columns that ``with_line_numbers`` needs to a file scan."""
    file_cols = {
        name: F.col(f"_metadata.{name}")
        for name in ("file_name", "file_path", "file_size")
    }
    return df.withColumns(file_cols | {"_split": F.col("_metadata.file_block_start")})


def natural_sort_key(path: Column | str) -> Column:
    """Return a natural sort key for paths, so that part-9 precedes part-10."""
    padded = F.regexp_replace(path, "[0-9]+", "0" * 19 + "$0")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")


def with_line_numbers(
    df: DataFrame, first_id: int = 0, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``line_no`` (1-based within each file) and ``line_id`` (sequential across files).

    Files are ordered by ``leading_cols`` and then by path.
    """
    df = stored(df.withColumn("_tick", F.monotonically_increasing_id()), "lines")
    file_keys = [*leading_cols, "file_path"]
    row_count = F.col("size")
    sort_cols = [
        *map(F.col, leading_cols),
        natural_sort_key("file_path"),
        F.col("file_path"),
        F.col("_split"),
    ]
    splits = df.groupBy(*file_keys, "_split").agg(
        F.count("*").alias("size"), F.min("_tick").alias("first_tick")
    )
    splits = with_running_totals(
        with_range_band(splits, sort_cols), {"so_far": row_count}, sort_cols
    )
    file_running_total = F.sum(row_count).over(
        Window.partitionBy(*file_keys).orderBy("_split")
    )
    base_offset = -row_count - F.col("first_tick")
    offset_cols = (file_running_total + base_offset + 1).alias("_to_no"), (
        F.col("so_far") + base_offset
    ).alias("_to_id")
    offsets = stored(splits.select(*file_keys, "_split", *offset_cols), "line-offsets")
    id_offset = F.coalesce(
        "_to_id", F.raise_error("A stored line belongs to no counted split.")
    )
    return (
        df.join(offsets, [*file_keys, "_split"], "left")
        .withColumn("line_no", F.col("_tick") + F.col("_to_no"))
        .withColumn("line_id", F.col("_tick") + id_offset + first_id)
        .drop("_split", "_tick", "_to_no", "_to_id")
    )


def _load_tagged_text(
    load: Callable[[str], DataFrame], paths: Mapping[str, str], tag_col: str
) -> DataFrame:
    dfs = (
        with_file_metadata(load(path)).withColumn(tag_col, F.lit(name))
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, dfs).withColumnRenamed("value", "line")


def _batch_text_reader(spark: SparkSession) -> Callable[[str], DataFrame]:
    return spark.read.option("recursiveFileLookup", True).text


def _stream_text_reader(
    spark: SparkSession, files_per_batch: int | None
) -> Callable[[str], DataFrame]:
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text


def _to_card_lines(text: DataFrame, batch_id: int = 0) -> DataFrame:
    """Number the card lines and attach the column order parsed from each file's header."""
    lines = with_line_numbers(text, batch_id << _BITS_PER_BATCH, ["dataset"])
    header = (
        F.when(F.lower("line").contains("amt"), F.col("line"))
        .otherwise("")
        .alias("header")
    )
    headers = lines.filter(F.col("line_no") == 1).select("dataset", "file_path", header)
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file_path"))
        .limit(MAX_HEADERS + 1)
        .collect()
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise UnusableInputError(
            f"The files have over {MAX_HEADERS} headers, one in {distinct_headers[-1][1]}; load them apart."
        )
    column_orders = sorted({parse_column_order(row.header) for row in distinct_headers})
    if len(column_orders) <= 1:
        return with_column_orders(lines.select(*CARD_LINE.names), column_orders)
    order_id_by_header = {
        row.header: column_orders.index(parse_column_order(row.header))
        for row in distinct_headers
    }
    order_id = collection_literal(order_id_by_header, "map<string, int>")[
        F.col("header")
    ].alias(COLUMN_ORDER_ID)
    file_order_ids = stored(headers.select("dataset", "file_path", order_id), "headers")
    lines = lines.join(file_order_ids, ["dataset", "file_path"]).select(
        *CARD_LINE.names, COLUMN_ORDER_ID
    )
    return with_column_orders(lines, column_orders)


def _to_log_lines(text: DataFrame, batch_id: int = 0) -> DataFrame:
    return with_line_numbers(text, batch_id << _BITS_PER_BATCH, ["service"])


def read_card_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from CSV files with headers, given a file, directory or glob per dataset."""
    return _to_card_lines(
        _load_tagged_text(_batch_text_reader(spark), paths, "dataset")
    )


def read_log_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from plain-text log files, given a file, directory or glob per service."""
    return _to_log_lines(
        _load_tagged_text(_batch_text_reader(spark), paths, "service")
    ).select(*LOG_LINE.names)


@dataclass(frozen=True)
class LineStream:
    """A stream of lines. For text file sources, line IDs are assigned per micro-batch."""

    frame: DataFrame
    number: Callable[[DataFrame, int], DataFrame] | None = None

    def numbered(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a micro-batch as numbered lines. Later batches get higher line IDs."""
        return self.number(batch_df, batch_id) if self.number else batch_df


def _reject_single_file(spark: SparkSession, path: str) -> None:
    if files.is_file(spark, path):
        raise UnusableInputError(
            f"{path} is a single file, which cannot be followed as it grows. Name a folder into"
            " which new, complete files are rolled."
        )


def stream_log_files(
    spark: SparkSession,
    paths: Mapping[str, str] | str,
    files_per_batch: int | None = None,
) -> LineStream:
    """Stream rotated log files, given a directory per service or their common parent directory.

    Spark reads each file once, so a file must be complete when it appears.
    """
    read_stream = _stream_text_reader(spark, files_per_batch)
    for path in [paths] if isinstance(paths, str) else paths.values():
        files.require_path(spark, path, "The log")
        _reject_single_file(spark, path)
    if not isinstance(paths, str):
        return LineStream(
            _load_tagged_text(read_stream, paths, "service"), _to_log_lines
        )
    service_dir = F.replace(
        F.split_part("file_path", F.lit("/"), F.lit(-2)), F.lit("+"), F.lit("%2B")
    )
    text = with_file_metadata(read_stream(paths)).withColumn(
        "service", F.url_decode(service_dir)
    )
    return LineStream(text.withColumnRenamed("value", "line"), _to_log_lines)


def stream_card_files(
    spark: SparkSession,
    paths: Mapping[str, str],
    files_per_batch: int | None = None,
    unbounded: bool = False,
) -> LineStream:
    """Stream new CSV files. Single-file paths are rejected if the stream is ``unbounded``."""
    for dataset, path in paths.items():
        files.require_path(spark, path, f"The {dataset} delivery")
        if unbounded:
            _reject_single_file(spark, path)
    return LineStream(
        _load_tagged_text(
            _stream_text_reader(spark, files_per_batch), paths, "dataset"
        ),
        _to_card_lines,
    )
