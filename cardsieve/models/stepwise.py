"""Gradient boosting that follows MLlib's ``GBTClassifier`` and supports early stopping at any tree.

For each tree level, tasks aggregate their binned rows into per-node histograms, from which the
splits are chosen. Only the smaller child of a node is aggregated; its sibling is derived by
histogram subtraction. The result is a standard MLlib model.

Binning, loss and gains match MLlib's. However, ties in gain are resolved here by taking the first
split, whereas in MLlib they depend on rounding error. The two models can diverge after such a tie.
"""

import gc
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from cardsieve.models.binned import (
    PARTITIONS_PER_TASK,
    TIE_FACTOR,
    Bins,
    Block,
    CachedBlocks,
    Routes,
    Split,
    goes_right,
)
from cardsieve.models.encoding import Encoding
from cardsieve.models.ensembles import to_mllib_model, get_routes
from cardsieve.models.learners import GradientBoostingLearner, TrainingSet
from cardsieve.models.passes import PartitionAggregator, promptly

ROUNDS_AT_ONCE = 10

# Rewriting the cache costs far more than re-evaluating the last few trees.
TREES_PER_REWRITE = 4

# Trees often repeat a recent tree's root split. The root pass speculatively builds the histogram of
# the smaller child of each such split, if it has few rows, which usually saves the next pass.
OPENINGS_AHEAD, MAX_OPENING_SHARE = 3, 0.2

# Bands (key ranges) only distribute the ranking, so a small sample is enough for their boundaries.
_ROWS_PER_BAND = 256

_EPSILON = float(np.finfo(float).eps)
_GC_FREEZE_THRESHOLD = 20_000

# A joint histogram only helps if it has far fewer cells than rows and fits in the CPU cache.
_ROWS_PER_CELL, _MAX_CELLS = 4, 2**14

# A tree in the form sent to tasks: its routes and each leaf's margin contribution.
Step = tuple[Routes, dict[int, float]]

# The routes to selected nodes of one tree level, and the IDs of those nodes.
Level = tuple[Routes, list[int]]

# A block's distinct keys in one band, with cumulative row counts before the band and at each key.
Ranks = tuple[np.ndarray, np.ndarray]


@dataclass
class Node:
    """A node's row count, total weight, and weighted sums of targets and squared targets."""

    rows: float
    weight: float
    total: float
    squares: float
    split: Split | None = None
    gain: float = -1.0

    @property
    def value(self) -> float:
        return self.total / self.weight

    @property
    def variance(self) -> float:
        return max(self.squares / self.weight - self.value**2, 0.0)

    def summary(self) -> tuple[float, float, list[float], int]:
        return (
            self.value,
            self.variance,
            [self.weight, self.total, self.squares],
            int(self.rows),
        )


Tree = dict[int, Node]


class Booster:
    """Trains a boosted ensemble incrementally, caching the binned rows until it is closed."""

    def __init__(
        self,
        boosting: GradientBoostingLearner,
        training: TrainingSet,
        validation: DataFrame,
        encoding: Encoding,
    ):
        self.spark = validation.sparkSession
        self.boosting = boosting
        self.trees = []
        # Without legit rows the class ratio is 0, which would give every row zero weight.
        self.fraud_weight = training.balance.pos_weight or 1.0
        self.bins = Bins.fit(training, encoding, boosting, self.fraud_weight)
        num_tasks = math.ceil(training.partitions / PARTITIONS_PER_TASK)
        self.training = CachedBlocks(self.bins, training.rows, num_tasks)
        self.validation = CachedBlocks(self.bins, validation, num_tasks)
        self._passes = PartitionAggregator(
            partial(_compute_task_histograms, self.bins.widths, self.fraud_weight)
        )
        self._places = self.bins.places
        self._pending: list[Step] = []
        self._openings: list[Level] = []

    def close(self) -> None:
        self.training.close()
        self.validation.close()

    def pr_areas(self) -> Iterator[float]:
        """Yield the validation average precision of each round, growing trees lazily."""
        while remaining := self.boosting.trees - len(self.trees):
            steps = [self._add_tree() for _ in range(min(remaining, ROUNDS_AT_ONCE))]
            yield from _average_precision_by_step(self.validation.current, steps)
            self.validation.advance(partial(_update_margins, steps))

    def _weight_of(self, tree_index: int) -> float:
        return float(self.boosting.rate) if tree_index else 1.0

    def _add_tree(self) -> Step:
        tree = self._grow()
        weight = self._weight_of(len(self.trees))
        leaves = {
            node_id: node.value * weight
            for node_id, node in tree.items()
            if not node.split
        }
        step = get_routes(tree), leaves
        self._pending.append(step)
        if len(self.trees) % TREES_PER_REWRITE == 0:
            self.training.advance(partial(_update_margins, self._pending))
            self._pending = []
        self.trees.append(tree)
        return step

    def _grow(self) -> Tree:
        recent_levels = self._openings
        histograms, *prefetched = self._sums(({}, [1]), *recent_levels)
        tree = {1: _node_from_histogram(histograms[1][: self.bins.widths[0]])}
        for depth in range(1, self.boosting.depth + 1):
            for node_id, histogram in histograms.items():
                tree.update(
                    enumerate(self._split(tree[node_id], histogram), start=2 * node_id)
                )
            parents = [node_id for node_id in histograms if tree[node_id].split]
            smaller_children = [
                2 * n + (tree[2 * n].rows > tree[n].rows / 2) for n in parents
            ]
            if not smaller_children or depth == self.boosting.depth:
                break
            next_level = get_routes(tree), smaller_children
            if (
                depth == 1
                and tree[smaller_children[0]].rows <= MAX_OPENING_SHARE * tree[1].rows
            ):
                self._openings = [
                    next_level,
                    *(level for level in recent_levels if level != next_level),
                ][:OPENINGS_AHEAD]
            computed = (
                prefetched[recent_levels.index(next_level)]
                if next_level in recent_levels
                else self._sums(next_level)[0]
            )
            histograms = computed | {
                n ^ 1: _subtract_histogram(histograms[n // 2], child)
                for n, child in computed.items()
            }
        return tree

    def _sums(self, *levels: Level) -> list[dict[int, np.ndarray]]:
        """Aggregate the four ``Node`` statistics per requested node and bin over all training rows."""
        task_args = levels, not self.trees, self._pending
        histograms = iter(self._passes.total(self.training.current, *task_args))
        return [
            {node_id: next(histograms) for node_id in node_ids}
            for _, node_ids in levels
        ]

    def _split(self, node: Node, histogram: np.ndarray) -> tuple[Node, ...]:
        """Apply the split with the largest variance reduction, if any, and return the children."""
        prefix_sums = np.vstack([np.zeros(4), histogram.cumsum(axis=0)])
        start, low, high, end = prefix_sums.take(self._places.T, axis=0)
        left = (low - start) + (end - high)
        right = high - low
        has_min_rows = (
            np.minimum(left[:, 0], right[:, 0]) >= self.boosting.min_leaf_rows
        )
        if node.variance < _EPSILON or not has_min_rows.any():
            return ()
        left = left.compress(has_min_rows, axis=0).T
        right = right.compress(has_min_rows, axis=0).T
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / node.weight) ** 2
        )
        if gains.max() <= _EPSILON * node.squares / node.weight:
            return ()
        # Break ties by taking the first split, so that rounding error does not affect the choice.
        best = np.flatnonzero(has_min_rows)[
            np.argmax(gains >= TIE_FACTOR * gains.max())
        ]
        node.split, node.gain = self.bins.splits[best], float(gains.max())
        start, low, high, end = self._places[best]
        return _node_from_histogram(
            np.vstack([histogram[start:low], histogram[high:end]])
        ), _node_from_histogram(histogram[low:high])

    def model(self, count: int) -> GBTClassificationModel:
        """Export the first ``count`` trees as an MLlib model."""
        params = {
            "impurity": "variance",
            "maxDepth": self.boosting.depth,
            "maxBins": self.boosting.bins,
            "minInstancesPerNode": self.boosting.min_leaf_rows,
            "seed": self.boosting.seed,
        }
        model_class = GBTClassificationModel
        trees = self.trees[:count]
        weights = list(map(self._weight_of, range(len(trees))))
        return to_mllib_model(
            self.spark, model_class, trees, weights, self.bins.slots, params, {}
        )


def _node_from_histogram(histogram: np.ndarray) -> Node:
    return Node(*histogram.sum(axis=0).tolist())


def _subtract_histogram(parent: np.ndarray, part: np.ndarray) -> np.ndarray:
    sibling = parent - part
    return np.where(sibling[:, :1] > 0, sibling, 0.0)


def _row_indices_by_node(
    routes: Routes, codes: np.ndarray, node_ids: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the indices of the rows reaching each node. No node may be an ancestor of another.

    Boosted trees are shallow, so masking whole columns is faster than gathering rows at each split.
    """
    path_ids = {
        node_id >> shift
        for node_id in node_ids
        for shift in range(node_id.bit_length())
    }
    indices_by_node = {}
    stack = [(1, np.ones(codes.shape[1], dtype=bool))]
    while stack:
        node_id, mask = stack.pop()
        if node_id in node_ids:
            indices_by_node[node_id] = np.flatnonzero(mask)
        elif node_id in path_ids:
            column, low, high = routes[node_id]
            right_mask = goes_right(codes[column], low, high) & mask
            stack += (2 * node_id, mask ^ right_mask), (2 * node_id + 1, right_mask)
    return indices_by_node


def _predict_leaf_ids(
    routes: Routes, codes: np.ndarray, node_id: np.unsignedinteger
) -> np.ndarray:
    """Return each row's leaf ID in the subtree at ``node_id``, vectorised over rows at each split."""
    if node_id not in routes:
        return node_id
    column, low, high = routes[node_id]
    left, right = (
        _predict_leaf_ids(routes, codes, 2 * node_id + side) for side in (0, 1)
    )
    # The unsigned subtraction may wrap around; adding ``left`` restores the correct value.
    leaf_ids = np.subtract(right, left) * goes_right(codes[column], low, high).view(
        np.uint8
    )
    leaf_ids += left
    return leaf_ids


def _update_margins(steps: Sequence[Step], block: Block) -> Block:
    codes, is_fraud, margins = block
    for routes, leaves in steps:
        leaf_values = np.zeros(max(leaves) + 1)
        leaf_values[list(leaves)] = list(leaves.values())
        root_id = np.min_scalar_type(max(leaves)).type(1)
        margins = margins + leaf_values.take(
            _predict_leaf_ids(routes, codes, root_id), mode="wrap"
        )
    return codes, is_fraud, margins


def _freeze_gc() -> None:
    """Freeze long-lived objects so a reused worker's GC skips imported modules after each task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _group_features(widths: list[int], max_cells: int) -> list[list[int]]:
    """Group adjacent features up to ``max_cells`` bin combinations; wider ones get their own group."""
    groups, num_cells = [], math.inf
    for feature_index, width in enumerate(widths):
        if num_cells * width > max_cells:
            groups.append([])
            num_cells = 1
        groups[-1].append(feature_index)
        num_cells *= width
    return groups


def _select_node_rows(
    routes: Routes, node_ids: list[int], block: Block
) -> tuple[np.ndarray, ...]:
    """Select a block's rows that reach the given nodes, with a (node, class) group ID per row."""
    if not routes:
        return *block, block[1]
    indices_by_node = _row_indices_by_node(routes, block[0], node_ids)
    row_indices = np.concatenate([indices_by_node[node_id] for node_id in node_ids])
    node_indices = np.arange(len(node_ids), dtype=np.uint32).repeat(
        [len(indices_by_node[n]) for n in node_ids]
    )
    codes, is_fraud, margins = (
        array.take(row_indices, axis=-1, mode="wrap") for array in block
    )
    return codes, is_fraud, margins, 2 * node_indices + is_fraud


def _build_histograms(
    routes: Routes,
    node_ids: list[int],
    widths: list[int],
    first: bool,
    *blocks: Block,
    pending: Sequence[Step] = (),
) -> np.ndarray:
    """Aggregate the blocks' row counts, targets and squared targets by bin, node and class.

    The first tree fits the label as -1 or 1; later trees fit the negative logistic loss gradient.
    ``pending`` holds the trees not yet included in the blocks' margins. Several features are
    aggregated in one pass into a joint histogram, which is then marginalised per feature.
    """
    selected = zip(*(_select_node_rows(routes, node_ids, block) for block in blocks))
    codes, is_fraud, margins, group_ids = (
        np.hstack(arrays) if len(arrays) > 1 else arrays[0] for arrays in selected
    )
    group_ids = group_ids.astype(
        np.min_scalar_type(max(2 * len(node_ids) * max(widths), _MAX_CELLS))
    )
    *_, margins = _update_margins(pending, (codes, is_fraud, margins))
    signs = 2.0 * is_fraud - 1
    targets = signs if first else 4 * signs / (1 + np.exp(2 * signs * margins))
    terms = (None, targets, targets**2)
    num_groups = 2 * len(node_ids)
    keys = np.empty(len(is_fraud), dtype=np.intp)
    histograms = []
    for feature_group in _group_features(
        widths, min(len(is_fraud) // _ROWS_PER_CELL, _MAX_CELLS) // num_groups
    ):
        cell_ids, shape = group_ids, [widths[i] for i in feature_group]
        for i in feature_group:
            cell_ids = cell_ids * widths[i] + codes[i]
        keys[:] = cell_ids
        joint = np.array(
            [np.bincount(keys, term, num_groups * math.prod(shape)) for term in terms]
        )
        for width in shape[:-1]:
            joint = joint.reshape(len(terms) * num_groups, width, -1)
            histograms.append(joint.sum(axis=2))
            joint = joint.sum(axis=1)
        histograms.append(joint.reshape(len(terms) * num_groups, -1))
    return np.moveaxis(
        np.hstack(histograms, dtype=float).reshape(len(terms), len(node_ids), 2, -1),
        -1,
        1,
    )


def _apply_class_weights(
    fraud_weight: float, blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Merge a task's block histograms into class-weighted statistics per node and bin."""
    _freeze_gc()
    histograms = sum(blocks)
    if np.ndim(histograms):
        legit, fraud = np.moveaxis(histograms, -1, 0)
        yield np.stack([legit[0] + fraud[0], *(legit + fraud_weight * fraud)]).T


def _compute_task_histograms(
    widths: list[int],
    fraud_weight: float,
    blocks: Iterable[Block],
    levels: Sequence[Level],
    first: bool,
    pending: Sequence[Step],
) -> Iterator[np.ndarray]:
    """Yield a task's histograms for the nodes in ``levels``, or nothing for an empty partition.

    Below the root, few rows per block reach the requested nodes, so blocks are aggregated together.
    """
    if not (blocks := list(blocks)):
        return
    histograms = []
    for routes, node_ids in levels:
        batches = [blocks] if routes else [[block] for block in blocks]
        batch_histograms = (
            _build_histograms(routes, node_ids, widths, first, *batch, pending=pending)
            for batch in batches
        )
        histograms += _apply_class_weights(fraud_weight, batch_histograms)
    yield np.concatenate(histograms)


def _average_precision_by_step(blocks: RDD[Block], steps: list[Step]) -> list[float]:
    """Compute the exact average precision after each step, or 0 if there are no fraud rows.

    Each step's margins are range-partitioned into bands to balance the ranking across tasks.
    """
    blocks, bands = blocks.mapPartitions(promptly), blocks.getNumPartitions()
    quantiles = blocks.flatMap(partial(_margin_quantiles, steps, bands)).groupByKey()
    cuts = quantiles.mapValues(
        lambda estimates: np.sort(np.median(list(estimates), axis=0))
    ).collectAsMap()
    banded_rdd = blocks.flatMap(partial(_staged_margins, steps)).flatMap(
        partial(_split_into_bands, cuts)
    )
    totals = np.zeros((len(steps), 2))
    for (step_index, _), band_totals in sorted(
        banded_rdd.groupByKey().mapValues(_sum_band_precisions).collect()
    ):
        totals[step_index] += band_totals
    # Round so that noise from the order of a distributed sum is not mistaken for an improvement.
    return [
        round(min(precision_sum / fraud_count, 1.0), 12) if fraud_count else 0.0
        for precision_sum, fraud_count in totals.tolist()
    ]


def _staged_margins(steps: list[Step], block: Block) -> Iterator[tuple]:
    """Yield margins and labels after each step. Margins are negated so likely fraud sorts first."""
    for step_index, step in enumerate(steps):
        _, is_fraud, margins = block = _update_margins([step], block)
        yield step_index, (-margins, is_fraud)


def _margin_quantiles(steps: list[Step], bands: int, block: Block) -> Iterator[tuple]:
    """For each step, yield the margin quantiles that split a block into roughly equal bands."""
    stride = max(len(block[1]) // (_ROWS_PER_BAND * bands), 1)
    for step_index, (keys, _) in _staged_margins(
        steps, tuple(array[..., ::stride].copy() for array in block)
    ):
        yield step_index, np.quantile(keys, np.arange(1, bands) / bands)


def _ranks_by_band(keys: np.ndarray, cuts: np.ndarray) -> Iterator[Ranks]:
    """Yield the distinct keys and cumulative row counts of each band."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    cum_counts = np.append(0, counts.cumsum()).astype(np.min_scalar_type(len(keys)))
    for start, end in pairwise(
        [0, *np.searchsorted(distinct_keys, cuts), len(distinct_keys)]
    ):
        yield distinct_keys[start:end], cum_counts[start : end + 1]


def _split_into_bands(cuts: dict[int, np.ndarray], staged: tuple) -> Iterator[tuple]:
    """Yield a block's ranks for all rows and for fraud rows, keyed by (step, band)."""
    step_index, (keys, is_fraud) = staged
    for band, ranks in enumerate(
        zip(
            _ranks_by_band(keys, cuts[step_index]),
            _ranks_by_band(keys[is_fraud], cuts[step_index]),
        )
    ):
        yield (step_index, band), ranks


def _count_at_or_below(keys: np.ndarray, blocks: Iterable[Ranks]) -> np.ndarray:
    """Count the rows at or below each key across all blocks."""
    return sum(
        cum_counts[block_keys.searchsorted(keys, "right")].astype(float)
        for block_keys, cum_counts in blocks
    )


def _sum_band_precisions(pieces: Iterable[tuple[Ranks, Ranks]]) -> tuple[float, float]:
    """Return the sum of the precision at each fraud row in a band, and the band's fraud count."""
    row_ranks, fraud_ranks = zip(*pieces)
    keys = np.unique(np.concatenate([block_keys for block_keys, _ in fraud_ranks]))
    true_positives = _count_at_or_below(keys, fraud_ranks)
    fraud_counts = np.diff(
        true_positives, prepend=sum(int(cum_counts[0]) for _, cum_counts in fraud_ranks)
    )
    return float(
        (fraud_counts * (true_positives / _count_at_or_below(keys, row_ranks))).sum()
    ), float(fraud_counts.sum())
