"""Parse raw CSV lines into typed, deduplicated card transactions."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cardsieve.functions.numbers import decimal_number, whole_number
from cardsieve.functions.text import is_filled
from cardsieve.operators.frames import computed_once, alias_columns, deduplicate_by_key
from cardsieve.schemas import CARD, NUMBER, TEXT

# The high-cardinality column comes first, since Spark sorts fastest on the first key's prefix.
TRANSACTION_KEY = ("trans_num", "dataset")

COLUMN_ORDER_ID = "cell_order_no"

_CORRUPT_RECORD = "_ragged_line"
_COLUMN_ORDERS_KEY = "cell_orders"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}


def is_record() -> Column:
    """Return whether a line is a data record rather than a header or a blank line."""
    return (F.col("line_no") > 1) & is_filled(F.col("line"))


def parse_column_order(header: str) -> tuple[str, ...]:
    """Map header fields to card columns, using placeholders for unknown or duplicate names.

    An unknown first field is treated as the row ID. A header without an amount column is
    considered unusable, so the default column order is returned.
    """
    names = [name.strip("\ufeff \t").lower() for name in next(csv.reader([header]), [])]
    if "amt" not in names:
        return tuple(CARD.names)
    if names[0] not in CARD.names and "row_id" not in names:
        names[0] = "row_id"
    return tuple(
        name if name in CARD.names and names.index(name) == index else f"_other_{index}"
        for index, name in enumerate(names)
    )


def with_column_orders(
    lines_df: DataFrame, column_orders: Sequence[Sequence[str]]
) -> DataFrame:
    """Store column orders as metadata. If there are several, ``COLUMN_ORDER_ID`` selects one per line."""
    return lines_df.withMetadata(
        "line", {_COLUMN_ORDERS_KEY: [",".join(order) for order in column_orders]}
    )


def _parse_csv_lines(
    lines_df: DataFrame, column_order: Sequence[str], keep_cols: Sequence[Column | str]
) -> DataFrame:
    column_order = [*column_order, _CORRUPT_RECORD]
    parsed = F.from_csv(
        "line", ", ".join(f"`{name}` string" for name in column_order), _CSV_OPTIONS
    )
    fields = (
        (
            f"_cells.{name}"
            if name in column_order
            else F.lit(None).cast("string").alias(name)
        )
        for name in [*CARD.names, _CORRUPT_RECORD]
    )
    return computed_once(lines_df, "_cells", parsed).select(*keep_cols, *fields)


def _with_raw_fields(lines_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    serialized_orders = lines_df.schema["line"].metadata.get(_COLUMN_ORDERS_KEY, [])
    column_orders = [order.split(",") for order in serialized_orders] or [CARD.names]
    if len(column_orders) == 1:
        return _parse_csv_lines(lines_df, column_orders[0], keep_cols)
    parsed_dfs = (
        _parse_csv_lines(
            lines_df.filter(F.col(COLUMN_ORDER_ID) == order_id), order, keep_cols
        )
        for order_id, order in enumerate(column_orders)
    )
    return reduce(DataFrame.union, parsed_dfs)


def parse_raw_records(lines_df: DataFrame) -> DataFrame:
    """Parse the 21 fields of each record as strings. Empty and missing fields are null."""
    return _with_raw_fields(lines_df.filter(is_record()), "line_id", "dataset").drop(
        _CORRUPT_RECORD
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == NUMBER:
        return decimal_number(raw_value)
    return whole_number(raw_value, field.dataType.simpleString())


def parse_typed_records(lines_df: DataFrame) -> DataFrame:
    """Parse records into the card schema. Strings are unchanged; invalid numbers become null."""
    numeric_cols = {
        field.name: _cast_field(field) for field in CARD if field.dataType != TEXT
    }
    return parse_raw_records(lines_df).withColumns(numeric_cols)


def is_complete() -> Column:
    """Return whether a typed record has the amount and timestamp that every model requires."""
    return F.col("amt").isNotNull() & F.col("trans_date_trans_time").isNotNull()


def first_copies(records: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the first record ingested and summing ``copies`` if present."""
    sum_cols = [name for name in records.columns if name == "copies"]
    return deduplicate_by_key(
        records, TRANSACTION_KEY, F.min_by, F.col("line_id"), sum_cols
    )


def clean_cards(lines_df: DataFrame) -> DataFrame:
    """Keep the first record of each transaction, then drop incomplete records."""
    return first_copies(parse_typed_records(lines_df)).filter(is_complete())


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's duplicate, incomplete and retained records, and how many are malformed.

    Lines are parsed once. One aggregation groups them both by file and by transaction, and a
    second attributes each transaction to the file where it first appears.
    """
    parsed_df = _with_raw_fields(
        lines_df, "line_id", "dataset", "file_name", is_record().alias("record")
    )
    flagged_df = parsed_df.withColumn("amt", decimal_number(F.col("amt"))).select(
        "line_id",
        "dataset",
        "file_name",
        "trans_num",
        "record",
        (F.col("record") & F.col(_CORRUPT_RECORD).isNotNull()).alias("ragged"),
        F.struct("file_name", is_complete().alias("complete")).alias("origin"),
    )
    grouped_df = flagged_df.groupingSets(
        [("dataset", "file_name"), TRANSACTION_KEY], "dataset", "file_name", "trans_num"
    ).agg(
        F.count_if("record").alias("records"),
        F.count_if("ragged").alias("ragged"),
        F.min_by("origin", F.when(F.col("record"), F.col("line_id"))).alias("first"),
    )
    is_file_group = F.col("file_name").isNotNull()
    raw_count = F.sum(F.when(is_file_group, F.col("records")))
    distinct_count = F.count_if(~is_file_group)
    valid_count = F.count_if(~is_file_group & F.col("first.complete"))
    return (
        grouped_df.filter(is_file_group | (F.col("records") > 0))
        .groupBy(
            "dataset", F.coalesce("file_name", "first.file_name").alias("credited")
        )
        .agg(
            *alias_columns(
                {
                    "raw_records": raw_count,
                    "duplicate_records": raw_count - distinct_count,
                    "missing_value_records": distinct_count - valid_count,
                    "kept_records": valid_count,
                    "ragged_records": F.sum(F.when(is_file_group, F.col("ragged"))),
                }
            )
        )
        .withColumnRenamed("credited", "file_name")
    )
