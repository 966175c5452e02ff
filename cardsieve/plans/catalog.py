"""Access to the tables in a data folder and the models trained on them."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.operators.messages import read_card_messages
from cardsieve.session import application_folder
from cardsieve.sources import files, tables


@dataclass(frozen=True)
class Catalog:
    """A data folder containing one Parquet file or directory ``<name>.parquet`` per table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def cards(self, table: str = "card_train") -> DataFrame:
        return tables.read_cards(self.spark, self.path(table))

    def card_lines(self) -> DataFrame:
        return tables.read_card_lines(self.spark, self.path("card_csv_lines"))

    def card_envelopes(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.path("card_messages"), schemas.ENVELOPE
        )

    def card_messages(self) -> DataFrame:
        return read_card_messages(self.card_envelopes())

    def payments(self) -> DataFrame:
        return tables.read_table(
            self.spark, self.path("payment_history"), schemas.PAYMENT
        )

    def external(self) -> DataFrame:
        return tables.read_table(self.spark, self.path("external_txns"))

    def ledger(self) -> DataFrame:
        return tables.read_table(self.spark, self.path("wallet_ledger"), schemas.LEDGER)

    def scored(self) -> DataFrame:
        return tables.read_table(self.spark, self.path("scored_txns"), schemas.SCORED)

    def newest_scored(self, num_batches: int) -> DataFrame:
        return tables.read_latest_scores(
            self.spark, self.path("scored_txns"), num_batches
        )

    def logs(self) -> DataFrame:
        return tables.read_log_lines(self.spark, self.path("service_logs"))

    def category_map(self) -> DataFrame:
        return tables.read_category_map(self.spark, self.path("category_map"))

    def model_folder(self, name: str, *training_tables: str) -> str:
        """Return the path where this application saves a model trained on ``training_tables``.

        The path hashes each table's size and modification time, so a stale model is never reused.
        """
        versions = []
        for path in map(self.path, training_tables):
            files.require_path(self.spark, path, "The training table")
            size = files.size_in_bytes(self.spark, path)
            modified_at = files.modified_at(self.spark, path)
            versions.append((path, size, modified_at))
        digest = hashlib.sha256(repr(versions).encode()).hexdigest()[:16]
        return f"{application_folder(self.spark)}/models/{name}-{digest}"
