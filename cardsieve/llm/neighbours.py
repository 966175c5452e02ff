"""Unit-to-unit and unit-to-class bigram counts as Spark tables, where units are integer IDs.

Each row packs many counts. Bigrams are partitioned once into *shards* by the unit whose context
they describe, then split by the neighbour's *block*, a range of consecutive unit IDs. Counting
contexts then joins each row to the class assignments of a single block. As the data grows, shards
and blocks increase in number rather than in size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsieve.llm import arrays
from cardsieve.llm.frames import coalesce_by_cores, broadcast_if_small, map_batches
from cardsieve.session import stored

BLOCK_UNITS = 1 << 14
# A neighbour precedes the unit, follows it, or is a repeat of the same unit.
BEFORE, AFTER, REPEAT, SIDES = range(4)
_TOKENS_PER_BATCH = 1 << 20


def pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle non-negative integers and compress them with zstd."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = (
        values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )
    header = np.array([width, len(values)], "<u4").tobytes()
    return header + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack_integers(payload: bytes) -> np.ndarray:
    """Decode the integers encoded by ``pack_integers``."""
    width, count = np.frombuffer(payload, "<u4", 2).tolist()
    byte_planes = np.frombuffer(
        pa.decompress(payload[8:], width * count, "zstd"), np.uint8
    )
    value_bytes = np.column_stack(list(byte_planes.reshape(width, count)))
    return value_bytes.view(f"<u{width}").ravel().astype(np.int64)


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Delta-encode sorted keys and pack them with their counts."""
    return [pack_integers(np.diff(keys, prepend=0)), pack_integers(counts)]


def unpack_counts(payload: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the keys and counts encoded by ``pack_counts``."""
    return np.cumsum(unpack_integers(payload[0])), unpack_integers(payload[1])


def _split_by_key_range(
    keys: np.ndarray, counts: np.ndarray, range_size: int
) -> tuple[np.ndarray, list]:
    """Split sorted keys into ranges and return each non-empty range's ID and packed counts."""
    range_ids = keys // range_size
    starts = np.flatnonzero(arrays.changes(range_ids))
    parts = zip(
        np.split(keys - range_ids * range_size, starts)[1:],
        np.split(counts, starts)[1:],
    )
    return range_ids[starts], [pack_counts(*part) for part in parts]


def _rebatch_arrays(
    parts: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays along their last axis into batches of about ``batch_size``."""
    buffer, buffered_size = [], 0
    for part in parts:
        buffer.append(part)
        if (buffered_size := buffered_size + part.shape[-1]) >= batch_size:
            batch = np.concatenate(buffer, axis=-1)
            buffer = []
            buffered_size = 0
            yield batch
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def _group_by_shard(batches: Iterator[pa.RecordBatch]):
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return groupby(rows, itemgetter("shard"))


@dataclass(frozen=True)
class BigramShards:
    """Partitioning of bigrams by unit. The first ``hot`` units are salted across all shards."""

    units: int
    hot: int
    tokens: int

    @property
    def blocks(self) -> int:
        return -(-self.units // BLOCK_UNITS)

    @property
    def _count(self) -> int:
        return max(-(-self.tokens // _TOKENS_PER_BATCH), self.blocks)

    @property
    def _places(self) -> int:
        """The number of unit slots per shard."""
        return self.hot + max(self.units - self.hot, 0) // self._count + 1

    def deal(self, sequences: Iterable[np.ndarray]) -> Iterator[tuple]:
        """Yield bigram counts as (shard, counts) columns.

        Each sequence must begin and end with unit 0.
        """
        shape = self._count, self._places, SIDES, self.units

        def encode_keys(
            unit_ids: np.ndarray, side, neighbour_ids: np.ndarray
        ) -> np.ndarray:
            is_hot = unit_ids < self.hot
            cold_index = unit_ids - self.hot
            shard = np.where(is_hot, unit_ids + neighbour_ids, cold_index) % self._count
            local_index = np.where(
                is_hot, unit_ids, self.hot + cold_index // self._count
            )
            return np.ravel_multi_index(
                (shard, local_index, side, neighbour_ids), shape
            )

        def encode_bigrams(units: np.ndarray) -> np.ndarray:
            left, right = units[:-1], units[1:]
            differs = left != right
            forward_keys = encode_keys(left, np.where(differs, AFTER, REPEAT), right)
            return np.concatenate(
                [forward_keys, encode_keys(right[differs], BEFORE, left[differs])]
            )

        for keys in _rebatch_arrays(
            map(encode_bigrams, sequences), 2 * _TOKENS_PER_BATCH
        ):
            yield _split_by_key_range(
                *np.unique(keys, return_counts=True), self._places * SIDES * self.units
            )

    def _merge(self, batches: Iterator[pa.RecordBatch]):
        range_size = self._places * SIDES * BLOCK_UNITS
        for shard, rows in _group_by_shard(batches):
            parts = (np.stack(unpack_counts(row["counts"])) for row in rows)
            for keys, counts in _rebatch_arrays(parts, _TOKENS_PER_BATCH):
                unit_side_keys, neighbour_ids = np.divmod(keys, self.units)
                keys = (
                    neighbour_ids // BLOCK_UNITS * range_size
                    + unit_side_keys * BLOCK_UNITS
                    + neighbour_ids % BLOCK_UNITS
                )
                order = np.argsort(keys)
                starts = np.flatnonzero(arrays.changes(keys := keys[order]))
                blocks, merged = _split_by_key_range(
                    keys[starts], np.add.reduceat(counts[order], starts), range_size
                )
                yield [shard] * len(blocks), blocks, merged

    def neighbours(self, partial_counts: DataFrame) -> DataFrame:
        """Merge the output of ``deal`` by shard and materialize it as (shard, block, counts)."""
        partitioned = partial_counts.repartition("shard").sortWithinPartitions("shard")
        schema = "shard long, block long, counts array<binary>"
        return stored(map_batches(partitioned, self._merge, schema), "neighbours")

    def _count_contexts(self, num_classes: int, batches: Iterator[pa.RecordBatch]):
        width = SIDES * num_classes
        counts = np.zeros(self._places * width, np.int64)
        hot_counts, cold_counts = np.split(counts, [self.hot * width])
        for shard, rows in _group_by_shard(batches):
            for row in rows:
                keys, bigram_counts = unpack_counts(row["counts"])
                neighbour_classes = np.frombuffer(row["classes"], np.uint8)[
                    keys & (BLOCK_UNITS - 1)
                ]
                np.add.at(
                    counts,
                    keys // BLOCK_UNITS * num_classes + neighbour_classes,
                    bigram_counts,
                )
            cells = np.flatnonzero(cold_counts)
            units = self.hot + cells // width * self._count + shard
            yield _split_by_key_range(
                units * width + cells % width, cold_counts[cells], BLOCK_UNITS * width
            )
            cold_counts[:] = 0
        cells = np.flatnonzero(hot_counts)
        yield _split_by_key_range(cells, hot_counts[cells], BLOCK_UNITS * width)

    def contexts(
        self, neighbours: DataFrame, assignment: DataFrame, num_classes: int
    ) -> DataFrame:
        """Return partial (block, counts) rows that sum to each block's counts by unit, side and class.

        ``assignment`` has one (block, classes) row per block, with one byte per unit.
        """
        joined = coalesce_by_cores(
            neighbours.join(broadcast_if_small(assignment, BLOCK_UNITS), "block")
        )
        count_contexts = partial(self._count_contexts, num_classes)
        return map_batches(joined, count_contexts, "block long, counts array<binary>")
