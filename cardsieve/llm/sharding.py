"""Sharding with fixed virtual slots, using only DataFrame functions.

Each record hashes to a stable slot. A small, versioned map assigns slots to shards, so
rebalancing updates the map and moves whole slots instead of redistributing every record. Only
per-slot totals are collected to the driver.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.errors import JobError
from cardsieve.llm.frames import to_utf8_bytes
from cardsieve.operators.frames import collection_literal
from cardsieve.sources import files

NUM_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: slot ``i`` belongs to shard ``owners[i]``."""

    version: int
    shards: int
    owners: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``; older versions remain readable."""
        path = _slot_map_path(folder, f"{self.version:06d}")
        if files.exists(spark, path):
            raise JobError(
                f"Version {self.version} of the slot map exists already in {folder}."
            )
        files.write_document(spark, path, asdict(self))

    @staticmethod
    def load(
        spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version (the latest by default), or return None if it does not exist."""
        paths = files.matching(
            spark, _slot_map_path(folder, f"{version:06d}" if version else "*")
        )
        return SlotMap(**files.read_json(spark, paths[-1])) if paths else None


def _slot_map_path(folder: str, version: str) -> str:
    return f"{folder}/slot-map-{version}.json"


def with_slot(docs: DataFrame, slots: int = NUM_SLOTS) -> DataFrame:
    """Add ``virtual_slot`` and ``size``, the text's UTF-8 length (0 if null) plus a separator byte.

    The slot is a hash of both ID and text, so duplicate texts and rows with shared or null IDs
    are spread across all slots. Only rows that match on both are guaranteed to share a slot.
    """
    slot = F.pmod(F.xxhash64("doc_id", to_utf8_bytes()), F.lit(slots)).cast("int")
    return docs.withColumns(
        {"virtual_slot": slot, "size": F.length(to_utf8_bytes()).cast("long") + 1}
    )


def compute_slot_loads(slotted: DataFrame, slots: int) -> tuple[list[int], list[int]]:
    """Return the total bytes and row count of each slot."""
    sizes, row_counts = [0] * slots, [0] * slots
    totals = slotted.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, count in totals.collect():
        sizes[slot], row_counts[slot] = size, count
    return sizes, row_counts


def rebalance_slot_map(
    sizes: Sequence[int],
    num_shards: int,
    previous: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return a map that balances bytes across shards with few changes to ``previous``.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most to
    the least loaded shard until the gap is at most ``tolerance`` times the mean load, or no move
    helps. If nothing changes, ``previous`` is returned.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    owners = list(previous.owners) if previous else [num_shards] * len(sizes)
    loads = [0] * num_shards
    for slot, owner in enumerate(owners):
        if owner < num_shards:
            loads[owner] += sizes[slot]
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    unassigned_slots = [
        slot for slot, owner in enumerate(owners) if owner >= num_shards
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        if sizes[slot]:
            owners[slot] = shard = load_heap[0][1]
            loads[shard] += sizes[slot]
            heapq.heapreplace(load_heap, (loads[shard], shard))
        else:
            owners[slot] = slot % num_shards
    _balance_shard_loads(owners, sizes, loads, tolerance * sum(sizes) / num_shards)
    if previous and (previous.shards, previous.owners) == (num_shards, owners):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, num_shards, owners)


def _balance_shard_loads(
    owners: list[int], sizes: Sequence[int], loads: list[int], allowed_gap: float
) -> None:
    """Move slots from the most to the least loaded shard, updating ``owners`` and ``loads`` in place.

    Each move picks the slot that brings either shard closest to the mean load.
    """
    slots_by_shard = [[] for _ in loads]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        slots_by_shard[owners[slot]].append((size, slot))
    source_shards = set(range(len(loads)))
    mean = sum(loads) / len(loads)
    while source_shards:
        source = max(source_shards, key=loads.__getitem__)
        target = loads.index(min(loads))
        if (gap := loads[source] - loads[target]) <= allowed_gap:
            return
        ideal_size = min(loads[source] - mean, mean - loads[target])
        index = bisect_left(slots_by_shard[source], (ideal_size, 0))
        candidates = slots_by_shard[source][max(index - 1, 0) : index + 1]
        size, slot = min(candidates, key=lambda entry: abs(entry[0] - ideal_size))
        if size >= gap:
            source_shards.remove(source)
            continue
        slots_by_shard[source].remove((size, slot))
        insort(slots_by_shard[target], (size, slot))
        owners[slot], loads[source], loads[target] = (
            target,
            loads[source] - size,
            loads[target] + size,
        )


def assign_shards(
    slotted: DataFrame, num_shards: int, map_folder: str, slots: int = NUM_SLOTS
) -> DataFrame:
    """Add ``shard`` and ``position`` (contiguous from 0 per shard) to rows from ``with_slot``.

    The latest map in ``map_folder`` is rebalanced for these rows and ``num_shards``, and saved as
    a new version if it changed; an empty folder gets version 1. Positions are computed per slot,
    so no task sorts a whole shard. All rows are kept, with duplicates at adjacent positions.
    Empty input produces no rows, and unassigned slots are then distributed round-robin.
    """
    spark = slotted.sparkSession
    previous = SlotMap.load(spark, map_folder)
    if previous and len(previous.owners) != slots:
        raise JobError(
            f"The map in {map_folder} has {len(previous.owners)} slots, not {slots}."
        )
    sizes, row_counts = compute_slot_loads(slotted, slots)
    slot_map = rebalance_slot_map(sizes, num_shards, previous)
    if slot_map is not previous:
        slot_map.save(spark, map_folder)

    shard_row_counts = [0] * num_shards
    slot_offsets = []
    for owner, count in zip(slot_map.owners, row_counts):
        slot_offsets.append(shard_row_counts[owner])
        shard_row_counts[owner] += count
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    slot_offset = F.get(collection_literal(slot_offsets, "array<long>"), "virtual_slot")
    shard = F.get(collection_literal(slot_map.owners, "array<int>"), "virtual_slot")
    return slotted.withColumns(
        {"shard": shard, "position": slot_offset + F.row_number().over(slot_window) - 1}
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by position."""
    partitioned = sharded.repartition(
        "shard", F.floor(F.col("position") / rows_per_file)
    )
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)
