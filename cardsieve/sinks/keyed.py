"""Upserts on plain Parquet tables, with one current row per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.errors import MissingInputError
from cardsieve.operators.frames import deduplicate_by_key
from cardsieve.sinks.tables import append_batch, batch_folder, batch_of, overwrite_table
from cardsieve.sources import files

UPDATED_IN = "updated_in_batch"

_INDEX_FILE = "_index.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table made of a snapshot and the changes from later micro-batches.

    Keys are spread across all files, so copy-on-write would rewrite the whole table for
    every batch. Here the cost of an upsert is proportional to its batch, and changes are
    compacted into a new snapshot once they reach half the size of the current one.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each batch
    is written to its own folder, so replaying it is idempotent. A small index tracks the
    current folders, so readers never list the superseded ones.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    compact_every: int = 20
    max_pending_batches: int = 1000

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Merge one micro-batch into the table and return the written changes."""
        return self._store_changes(self.merge(df), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_dirs, change_dirs = self._current_folders()
        if not snapshot_dirs + change_dirs:
            raise MissingInputError(f"No batch has been stored at {self.path} yet")
        df = self.spark.read.option("recursiveFileLookup", True).parquet(
            *snapshot_dirs, *change_dirs
        )
        return df if len(snapshot_dirs + change_dirs) == 1 else self.merge(df)

    def compact(self) -> None:
        """Compact all changes into a new snapshot that can be read without a shuffle."""
        _, change_dirs = self._current_folders()
        if change_dirs:
            latest_batch_id = batch_of(change_dirs[-1])
            append_batch(
                KeyedTable.read(self), f"{self.path}/snapshots", latest_batch_id
            )
            self._write_index({"snapshots": [latest_batch_id], "changes": []})

    def superseded_folders(self) -> list[str]:
        """List the folders that readers no longer use. The table never deletes them itself."""
        return sorted(
            folder
            for subdir, batch_ids in self._index().items()
            for folder in files.matching(self.spark, f"{self.path}/{subdir}/batch_id=*")
            if batch_of(folder) < min(batch_ids, default=self._covered() + 1)
        )

    def _store_changes(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        # Rewrite replayed batches: a streaming aggregate only commits its state when evaluated.
        written_df = overwrite_table(
            changes_df, batch_folder(f"{self.path}/changes", batch_id)
        )
        if batch_id > self._covered():
            index = self._index()
            self._write_index(
                index | {"changes": sorted({*index["changes"], batch_id})}
            )
        if (batch_id + 1) % self.compact_every == 0 and self._worth_compacting():
            self.compact()
        return written_df

    def _worth_compacting(self) -> bool:
        snapshot_dirs, change_dirs = self._current_folders()
        if len(change_dirs) >= self.max_pending_batches:
            return True
        snapshot_bytes, change_bytes = (
            sum(files.size_in_bytes(self.spark, d) for d in dirs)
            for dirs in (snapshot_dirs, change_dirs)
        )
        return 2 * change_bytes >= snapshot_bytes

    def _index(self) -> dict[str, list[int]]:
        if files.exists(self.spark, f"{self.path}/{_INDEX_FILE}"):
            return files.read_json(self.spark, f"{self.path}/{_INDEX_FILE}")
        return {"snapshots": [], "changes": []}

    def _write_index(self, index: dict[str, list[int]]) -> None:
        files.write_document(self.spark, f"{self.path}/{_INDEX_FILE}", index)

    def _covered(self) -> int:
        """Return the last batch ID included in the snapshot, or -1 if there is no snapshot."""
        return max(self._index()["snapshots"], default=-1)

    def _current_folders(self) -> tuple[list[str], list[str]]:
        index = self._index()
        snapshot_dirs, change_dirs = (
            [
                batch_folder(f"{self.path}/{subdir}", batch_id)
                for batch_id in index[subdir]
            ]
            for subdir in ("snapshots", "changes")
        )
        return snapshot_dirs, change_dirs


class LatestValues(KeyedTable):
    """A keyed table that keeps the latest row per key from an update-mode streaming aggregate."""

    @classmethod
    def keyed_by(cls, spark: SparkSession, path: str, *keys: str) -> "LatestValues":
        """Return the table at ``path``, keyed by the given columns."""
        return cls(
            spark,
            path,
            lambda df: deduplicate_by_key(df, keys, F.max_by, F.col(UPDATED_IN)),
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch that is already aggregated to one row per key."""
        versioned_df = df.withColumn(UPDATED_IN, F.lit(batch_id).cast("bigint"))
        return self._store_changes(versioned_df, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop(UPDATED_IN)
