"""Histogram-based random forest training that follows MLlib's ``RandomForestClassifier``.

Each job grows all trees by one level. Tasks count each tree's sampled rows by node, bin and class,
the histograms are shuffled by tree, and only the best splits reach the driver. One histogram covers
all one-hot slots of a categorical feature. The result is a standard MLlib model.

Binning, gains, pruning and row and feature sampling probabilities match MLlib. Random numbers come
from NumPy, so the same seed produces a different forest than it does in MLlib.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel

from cardsieve.models.binned import (
    PARTITIONS_PER_TASK,
    TIE_FACTOR,
    Bins,
    Block,
    Routes,
    Split,
)
from cardsieve.models.encoding import Encoding
from cardsieve.models.ensembles import to_mllib_model, get_routes
from cardsieve.models.learners import RandomForestLearner, TrainingSet
from cardsieve.models.passes import promptly

# MLlib's built-in learner is fast enough up to this row count.
SMALL_ROWS = 100_000

_EPSILON = float(np.finfo(float).eps)


def fit_forest(
    forest: RandomForestLearner, training: TrainingSet, encoding: Encoding
) -> RandomForestClassificationModel:
    """Fit a random forest on all training rows, using the encoding's unscaled tree vector."""
    training = training.with_places(encoding)
    balance = training.balance
    if balance.labelled_rows <= SMALL_ROWS:
        return forest.fit(training, encoding.tree_vector())
    bins = Bins.fit(
        training, encoding, forest, balance.fraud_weight / balance.legit_weight
    )
    split_params = _SplitParams(
        seed=forest.seed % 2**64,
        row_share=forest.row_share,
        weights=np.array([balance.legit_weight, balance.fraud_weight]),
        widths=bins.widths,
        slots=bins.slots,
        slots_per_node=(
            math.ceil(math.sqrt(bins.slots)) if forest.trees > 1 else bins.slots
        ),
        places=bins.places,
        split_inputs=np.array([split.input for split in bins.splits], dtype=int),
        split_slots=np.array([split.slot for split in bins.splits], dtype=int),
    )
    blocks = bins.blocks(
        training.rows, math.ceil(training.partitions / PARTITIONS_PER_TASK)
    )
    try:
        trees = _grow(
            blocks.persist(StorageLevel.MEMORY_AND_DISK),
            forest,
            split_params,
            bins.splits,
        )
    finally:
        blocks.unpersist()
    tree_params = {"impurity": "gini", "maxDepth": forest.depth, "maxBins": forest.bins}
    ensemble_params = {
        "numTrees": forest.trees,
        "subsamplingRate": float(forest.row_share),
        "seed": forest.seed,
    }
    spark = training.rows.sparkSession
    model_class = RandomForestClassificationModel
    return to_mllib_model(
        spark,
        model_class,
        trees,
        [1.0] * forest.trees,
        bins.slots,
        tree_params,
        ensemble_params,
    )


@dataclass
class NodeStats:
    """A node's row count, including bootstrap duplicates, and the total weight of each class."""

    rows: float
    legit: float
    fraud: float
    split: Split | None = None
    gain: float = -1.0

    @property
    def verdict(self) -> float:
        return float(self.fraud > self.legit)

    @property
    def gini(self) -> float:
        weight_product = self.legit * self.fraud
        return weight_product and 2 * weight_product / (self.legit + self.fraud) ** 2

    def summary(self) -> tuple[float, float, list[float], int]:
        return self.verdict, self.gini, [self.legit, self.fraud], int(self.rows)


Tree = dict[int, NodeStats]


@dataclass(frozen=True)
class _SplitParams:
    """Plain numeric parameters that tasks need to build histograms and select splits."""

    seed: int
    row_share: float
    weights: np.ndarray
    widths: list[int]
    slots: int
    slots_per_node: int
    places: np.ndarray
    split_inputs: np.ndarray
    split_slots: np.ndarray

    def draws(self, tree_id: int, part: int, rows: int) -> np.ndarray:
        """Return a tree's Poisson bootstrap counts for a partition, deterministic across jobs."""
        rng = np.random.default_rng([self.seed, tree_id, 0, part])
        sampled_indices = rng.integers(rows, size=rng.poisson(self.row_share * rows))
        return np.bincount(sampled_indices, minlength=rows).astype(np.uint8)

    def offers(
        self, tree_id: int, node_ids: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample features per node; return candidate (node, split) indices and an input mask."""
        rng = np.random.default_rng([self.seed, tree_id, node_ids[0]])
        slot_mask = np.tile(
            np.arange(self.slots) < self.slots_per_node, (len(node_ids), 1)
        )
        node_indices, split_indices = np.nonzero(
            rng.permuted(slot_mask, axis=1)[:, self.split_slots]
        )
        input_mask = np.zeros((len(node_ids), len(self.widths)), dtype=bool)
        input_mask[node_indices, self.split_inputs[split_indices]] = True
        # Always count the first input at the root, to get class totals even without candidate splits.
        input_mask[:, 0] |= node_ids == [1]
        return node_indices, split_indices, input_mask

    def counts(
        self,
        active_trees: dict[int, tuple[Routes, list[int]]],
        part: int,
        blocks: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's histogram for a partition by active node, required input, bin and class."""
        if not (blocks := list(promptly(blocks))):
            return
        codes, labels = (np.hstack([block[i] for block in blocks]) for i in (0, 1))
        histogram_indices = (
            2 * codes.astype(np.min_scalar_type(2 * max(self.widths))) + labels
        )
        for tree_id, (routes, node_ids) in active_trees.items():
            bootstrap_counts = self.draws(tree_id, part, len(labels))
            histograms = [np.zeros(0)]
            rows_by_leaf = _group_rows_by_leaf(
                routes, codes, np.flatnonzero(bootstrap_counts > 0)
            )
            for node_id, input_mask in zip(node_ids, self.offers(tree_id, node_ids)[2]):
                row_indices = rows_by_leaf[node_id]
                sample_weights = bootstrap_counts.take(row_indices).astype(float)
                for i in input_mask.nonzero()[0].tolist():
                    histograms.append(
                        np.bincount(
                            histogram_indices[i].take(row_indices),
                            sample_weights,
                            2 * self.widths[i],
                        )
                    )
            yield tree_id, np.concatenate(histograms).astype(np.uint32)

    def choices(
        self,
        nodes_by_tree: dict[int, list[int]],
        tree_histogram: tuple[int, np.ndarray],
    ) -> tuple:
        """Return the tree ID, root stats (if active) and each node's best split with positive gain."""
        tree_id, histogram = tree_histogram
        node_ids = nodes_by_tree[tree_id]
        node_indices, split_indices, input_mask = self.offers(tree_id, node_ids)
        cumulative_counts = np.zeros((len(node_ids), 1 + sum(self.widths), 2))
        cumulative_counts[:, 1:][input_mask.repeat(self.widths, axis=1)] = (
            histogram.reshape(-1, 2)
        )
        cumulative_counts = cumulative_counts.cumsum(axis=1)
        root_stats = (
            self._sums(cumulative_counts[0, self.widths[0]])
            if node_ids == [1]
            else None
        )
        gains = np.zeros((len(node_ids), len(self.places) + 1))
        gains[node_indices, split_indices] = _gini_gains(
            *self._sides(cumulative_counts, node_indices, split_indices) * self.weights
        )
        max_gains = gains.max(axis=1)
        node_indices = np.flatnonzero(max_gains > _EPSILON)
        best_splits = np.argmax(gains >= TIE_FACTOR * max_gains[:, None], axis=1)[
            node_indices
        ]
        child_stats = self._sums(
            self._sides(cumulative_counts, node_indices, best_splits)
        )
        split_node_ids = [node_ids[i] for i in node_indices]
        return (
            tree_id,
            root_stats,
            list(
                zip(
                    split_node_ids,
                    best_splits.tolist(),
                    max_gains[node_indices].tolist(),
                    *child_stats,
                )
            ),
        )

    def _sides(
        self, cumulative_counts: np.ndarray, places: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Return the class counts of the left and right child of each split."""
        start, low, high, end = cumulative_counts[places, self.places[splits].T]
        return np.stack([(low - start) + (end - high), high - low])

    def _sums(self, classes: np.ndarray) -> list:
        """Convert class counts to the first three fields of ``NodeStats``."""
        row_counts = classes.sum(axis=-1, keepdims=True)
        return np.concatenate([row_counts, classes * self.weights], axis=-1).tolist()


def _group_rows_by_leaf(
    routes: Routes, codes: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Group the given row indices of a block by the leaf they reach."""
    rows_by_leaf = {1: rows}
    for node_id, (input_index, low, high) in sorted(routes.items()):
        rows = rows_by_leaf.pop(node_id)
        bins = codes[input_index].take(rows)
        right_mask = (bins >= low) & (bins < high)
        rows_by_leaf[2 * node_id], rows_by_leaf[2 * node_id + 1] = rows.compress(
            ~right_mask
        ), rows.compress(right_mask)
    return rows_by_leaf


def _gini_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the decrease in Gini impurity for each split, or 0 if either child is empty."""
    left_weight = left.sum(axis=1)
    right_weight = right.sum(axis=1)
    determinant = left[:, 0] * right[:, 1] - left[:, 1] * right[:, 0]
    denominator = left_weight * right_weight * (left_weight + right_weight) ** 2
    return np.divide(
        2 * determinant**2,
        denominator,
        out=np.zeros(len(denominator)),
        where=denominator > 0,
    )


def _grow(
    blocks: RDD[Block],
    forest: RandomForestLearner,
    split_params: _SplitParams,
    splits: list[Split],
) -> list[Tree]:
    trees: list[Tree] = [{} for _ in range(forest.trees)]
    nodes_by_tree = {tree_id: [1] for tree_id in range(forest.trees)}
    for _ in range(max(forest.depth, 1)):
        active_trees = {
            i: (get_routes(trees[i]), node_ids) for i, node_ids in nodes_by_tree.items()
        }
        histograms = blocks.mapPartitionsWithIndex(
            partial(split_params.counts, active_trees)
        )
        merged_histograms = histograms.reduceByKey(
            partial(np.add, dtype=np.int64), blocks.getNumPartitions()
        )
        level_results, nodes_by_tree = (
            merged_histograms.map(
                partial(split_params.choices, nodes_by_tree)
            ).collect(),
            {},
        )
        for tree_id, root_stats, best_splits in level_results:
            tree = trees[tree_id]
            if root_stats:
                tree[1] = NodeStats(*root_stats)
            for node_id, split_index, gain, *child_stats in (
                best_splits if forest.depth else ()
            ):
                tree[node_id].split, tree[node_id].gain = splits[split_index], gain
                for child_id, stats in enumerate(child_stats, start=2 * node_id):
                    tree[child_id] = NodeStats(*stats)
                    if tree[child_id].gini >= _EPSILON:
                        nodes_by_tree.setdefault(tree_id, []).append(child_id)
        if not nodes_by_tree:
            break
    return list(map(_prune_tree, trees))


def _prune_tree(tree: Tree) -> Tree:
    """Merge sibling leaves that have the same prediction, as MLlib does."""
    for node_id in sorted(get_routes(tree), reverse=True):
        left = tree[2 * node_id]
        right = tree[2 * node_id + 1]
        if not left.split and not right.split and left.verdict == right.verdict:
            del tree[2 * node_id], tree[2 * node_id + 1]
            tree[node_id].split, tree[node_id].gain = None, -1.0
    return tree
