"""Ingest raw card files, payments and logs into tables."""

import hashlib
import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions.numbers import finite
from cardsieve.functions.times import iso_time
from cardsieve.operators import cleaning, logs, messages
from cardsieve.session import run_concurrently
from cardsieve.sinks.tables import append_table, create_table, overwrite_table
from cardsieve.sources import tables
from cardsieve.sources.topics import resolve_topic

log = logging.getLogger(__name__)

DATASETS = ("train", "test")
UNKNOWN_DATE = "unknown"


def _dataset_dir_name(dataset: str) -> str:
    """Return a dataset's directory name. Names come from the data, so unsafe ones are hashed."""
    is_safe_name = re.fullmatch(r"[a-z0-9_-]{1,64}", dataset)
    return f"cards_{dataset if is_safe_name else hashlib.sha256(dataset.encode()).hexdigest()}"


def ingest_cards(
    spark: SparkSession,
    source: tables.LineSource,
    output: str,
    expected: Sequence[str] = DATASETS,
) -> dict[str, str]:
    """Overwrite one typed, deduplicated table per dataset, and return the table paths.

    A missing dataset only logs a warning: its existing table is kept and the others are ingested.
    """
    lines_df = tables.read_card_lines(spark, source)
    raw_counts = dict(
        lines_df.groupBy("dataset").agg(F.count_if(cleaning.is_record())).collect()
    )
    for dataset in sorted(set(expected) - raw_counts.keys()):
        log.warning("The delivery has no dataset %r; going on without it", dataset)

    def write_dataset(dataset: str) -> str:
        path = f"{output}/{_dataset_dir_name(dataset)}"
        overwrite_table(
            cleaning.clean_cards(lines_df.filter(F.col("dataset") == dataset)), path
        )
        log.info(
            "Dataset %r: %d raw records, cleaned into %s",
            dataset,
            raw_counts[dataset],
            path,
        )
        return path

    datasets = sorted(raw_counts)
    return dict(
        zip(
            datasets,
            run_concurrently(
                spark, *(partial(write_dataset, name) for name in datasets)
            ),
        )
    )


def audit_cards(
    spark: SparkSession, source: tables.LineSource, output: str
) -> DataFrame:
    """Write a new audit table summarizing the ingestion results for each source file."""
    return create_table(
        cleaning.audit_files(tables.read_card_lines(spark, source)), output
    )


def ingest_logs(
    spark: SparkSession, log_source: tables.LineSource, output: str
) -> DataFrame:
    """Write a new table of parsed log lines, with the details of each sent transaction."""
    return create_table(
        logs.parse_lines(tables.read_log_lines(spark, log_source)), output
    )


def append_payments(spark: SparkSession, source: str, base: str, table: str) -> str:
    """Append a batch of payments to the table ``base/table``, partitioned by UTC event date."""
    payments_df = tables.read_table(spark, source, schemas.PAYMENT, "The payment load")
    event_date = iso_time(F.col("timestamp")).cast("date").cast("string")
    output_df = payments_df.withColumn(
        "event_date", F.coalesce(event_date, F.lit(UNKNOWN_DATE))
    )
    append_table(output_df, f"{base}/{table}", partition_by=["event_date"])
    log.info("Appended %s to %s/%s", source, base, table)
    return f"{base}/{table}"


def summarize_payments_by_date(spark: SparkSession, table: str) -> DataFrame:
    """Return row count, fraud count and total amount per date for an ``append_payments`` table."""
    return (
        spark.read.schema("amount double, is_fraud boolean, event_date string")
        .parquet(table)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_fraud").alias("fraud_rows"),
            F.coalesce(F.sum(finite(F.col("amount"))), F.lit(0.0)).alias(
                "total_amount"
            ),
        )
    )


def quarantine_payments(spark: SparkSession, topic: str, quarantine: str) -> DataFrame:
    """Quarantine messages that violate the payment schema, and return all validation results."""
    envelopes_df = resolve_topic(topic).read(spark)
    invalid_df = messages.validate_payments(envelopes_df).filter(~F.col("is_valid"))
    quarantined_df = create_table(
        invalid_df.select(*schemas.ENVELOPE.names, "problems"), quarantine
    )
    log.info(
        "Quarantined %d payment messages in %s", quarantined_df.count(), quarantine
    )
    # Derive the validation results from the quarantine table to avoid parsing payloads twice.
    errors_df = quarantined_df.select("message_id", "problems")
    return envelopes_df.join(errors_df, "message_id", "left").select(
        "message_id",
        F.col("problems").isNull().alias("is_valid"),
        F.coalesce("problems", F.lit("")).alias("problems"),
    )
