"""Labelled rows cached as blocks of bin indices for iterative learners.

Each row uses about one byte per feature, regardless of how many one-hot slots that feature has in
the tree feature vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.models.encoding import Encoding
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
)
from cardsieve.models.passes import promptly
from cardsieve.session import shared_folder

EDGE_SAMPLE_ROWS = 10_000
BATCHES_PER_BLOCK = 12
STEPS_PER_CHECKPOINT = 10

# Blocks are already pickled. A serialized storage level would make the JVM copy them on every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Binned rows are small, so each task processes several partitions of the training set.
PARTITIONS_PER_TASK = 5

# Gains of at least this fraction of the best gain are treated as ties.
TIE_FACTOR = 1 - 1e-9

# (bin indices by feature and row, fraud label per row, current margin per row)
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps node ID to its split feature and right-child bin range. Node n has children 2n and 2n + 1.
Routes = dict[int, tuple[int, int, int]]


class Split(NamedTuple):
    """A split that sends rows right if ``low <= bin < high``, i.e. ``vector[slot] > threshold``."""

    input: int
    low: int
    high: int
    slot: int
    threshold: float


def goes_right(bins: np.ndarray, low: int, high: int) -> np.ndarray:
    """Return a mask of rows in the right child, which is one bin or all bins from ``low`` up."""
    return bins == low if high == low + 1 else bins >= low


@dataclass(frozen=True)
class Bins:
    """The input features of a tree model, their bin edges and all candidate splits."""

    inputs: list[Column]
    edges: list[np.ndarray]
    splits: list[Split]
    slots: int

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        encoding: Encoding,
        learner: GradientBoostingLearner | RandomForestLearner,
        fraud_weight: float,
    ) -> "Bins":
        """Fit one bin per known category, and weighted quantile bins for numeric features."""
        columns, category_counts = zip(*encoding.tree_inputs())
        inputs = [
            column.cast("double").alias(f"input_{n}")
            for n, column in enumerate(columns)
        ]
        balance = training.balance
        fraction = min(
            max(learner.bins**2, EDGE_SAMPLE_ROWS) / balance.labelled_rows, 1.0
        )
        sample_df = _sample_for_binning(
            training.rows.select("label", *inputs), fraction, learner.seed
        )
        labels, *values = np.array(sample_df.collect(), dtype=float).T
        weights = np.where(labels == 1, fraud_weight, 1.0)
        total_weight = fraction * (
            balance.fraud_rows * fraud_weight + balance.legit_rows
        )
        max_bins, edges, splits, slot = (
            min(learner.bins, balance.labelled_rows),
            [],
            [],
            0,
        )
        for feature_idx, num_categories in enumerate(category_counts):
            if num_categories is None:
                thresholds = _compute_bin_edges(
                    values[feature_idx], weights, total_weight, max_bins
                )
                splits += (
                    Split(feature_idx, n, len(thresholds) + 1, slot, threshold)
                    for n, threshold in enumerate(thresholds, 1)
                )
                slot += 1
            else:
                thresholds = [
                    category_idx + 0.5 for category_idx in range(num_categories)
                ]
                splits += (
                    Split(feature_idx, n, n + 1, slot + n, 0.5)
                    for n in range(num_categories)
                )
                slot += num_categories
            edges.append(np.array(thresholds))
        return cls(inputs, edges, splits, slot)

    @property
    def widths(self) -> list[int]:
        return [len(thresholds) + 1 for thresholds in self.edges]

    @property
    def places(self) -> np.ndarray:
        """Four offsets per split into the concatenated bins of all features.

        The offsets are (feature start, right-child start, right-child end, feature end).
        """
        starts = np.cumsum([0, *self.widths])
        offsets = [
            (starts[n], starts[n] + low, starts[n] + high, starts[n + 1])
            for n, low, high, *_ in self.splits
        ]
        return np.array(offsets, dtype=int).reshape(-1, 4)

    def blocks(self, rows: DataFrame, num_partitions: int) -> RDD[Block]:
        """Bin all rows into blocks with zero margins, preserving row order in each partition."""
        edges = self.edges
        dtype = np.min_scalar_type(max(self.widths))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
                labels, *values = (
                    c.to_numpy() for c in pa.Table.from_batches(block_batches).columns
                )
                codes = np.array(
                    [labels, *map(np.searchsorted, edges, values)], dtype=dtype
                )
                yield pa.record_batch({"codes": [codes.tobytes()]})

        def unpack(row: tuple) -> Block:
            codes = np.frombuffer(row[0], dtype=dtype).reshape(len(edges) + 1, -1)
            return codes[1:], codes[0] == 1, np.zeros(codes.shape[1])

        packed_df = rows.select("label", *self.inputs).mapInArrow(pack, "codes binary")
        position_cols = {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        repartitioned_df = packed_df.withColumns(position_cols).repartitionById(
            num_partitions, F.col("part") % num_partitions
        )
        return repartitioned_df.sortWithinPartitions("place").rdd.map(unpack)


class CachedBlocks:
    """A cached RDD of blocks, updated iteratively and checkpointed to truncate its lineage."""

    def __init__(self, bins: Bins, rows: DataFrame, num_partitions: int):
        shared_folder(rows.sparkSession)
        self.current = bins.blocks(rows, num_partitions).persist(BLOCK_STORAGE_LEVEL)
        self._previous, self.steps = None, 0

    def advance(self, step: Callable[[Block], Block]) -> None:
        """Apply ``step`` lazily, keeping the previous blocks cached for the next action."""
        if self._previous:
            self._previous.unpersist()
        self._previous, self.steps = self.current, self.steps + 1
        updated_rdd = self.current.mapPartitions(
            lambda blocks: map(step, promptly(blocks))
        )
        self.current = updated_rdd.persist(BLOCK_STORAGE_LEVEL)
        # Checkpoint on the first step: until then, every task includes the full input query plan.
        if (self.steps - 1) % STEPS_PER_CHECKPOINT == 0:
            self.current.checkpoint()

    def close(self) -> None:
        for blocks in filter(None, (self._previous, self.current)):
            blocks.unpersist()


def _sample_for_binning(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows MLlib uses for bin edges. PySpark's samplers select different rows."""
    if share == 1:
        return rows
    spark, jdf = rows.sparkSession, rows._jdf
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = jdf.javaRDD().sample(False, share, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, max_bins: int
) -> list[float]:
    """Return midpoints at the weighted quantiles. As in MLlib, 0 gets the remaining weight."""
    distinct, inverse = np.unique(
        np.append(values[values != 0], 0.0), return_inverse=True
    )
    weights = weights[values != 0]
    zero_weight = (
        0.0
        if math.isclose(total_weight, weights.sum())
        else max(total_weight - weights.sum(), 0.0)
    )
    value_weights = np.bincount(inverse, np.append(weights, zero_weight))
    distinct = distinct[value_weights > 0]
    cum_weights = np.cumsum(value_weights[value_weights > 0])
    midpoints = (distinct[:-1] / 2 + distinct[1:] / 2).tolist()
    if len(midpoints) < max_bins:
        return midpoints
    edges, target = [], total_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            edges.append(midpoint)
            target += total_weight / max_bins
    return edges
