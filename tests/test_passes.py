"""Tests for short aggregation jobs over cached blocks and the number of jobs boosting runs."""

import socket
from contextlib import closing

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from cardsieve.models import passes, stepwise
from cardsieve.models.encoding import fit_card_encoding
from cardsieve.models.learners import GradientBoostingLearner, TrainingSet
from cardsieve.models.passes import PartitionAggregator
from cardsieve.models.stepwise import Booster
from cardsieve.operators.features import CARD_CATEGORICAL, CARD_FEATURES, CARD_NUMERIC
from tests.support import average_precision


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    """Return a training set, validation rows and encoding. One rare flag is the strongest predictor."""
    numeric_cols = {name: F.randn(seed) for seed, name in enumerate(CARD_NUMERIC)}
    numeric_cols[CARD_NUMERIC[0]] = flag = (F.col("id") % 10 == 0).cast("double")
    categorical_cols = {
        name: F.pmod(F.hash("id", F.lit(name)), 3).cast("string")
        for name in CARD_CATEGORICAL
    }
    label = {"label": (F.rand(99) < 0.05 + 0.9 * flag).cast("int")}
    df = (
        spark.range(0, 4_000, 1, 1)
        .withColumns(numeric_cols | categorical_cols | label)
        .localCheckpoint()
    )
    training_set = TrainingSet.of(
        df.filter("id >= 500"), "label", CARD_FEATURES, ["id"]
    )
    return training_set, df.filter("id < 500"), fit_card_encoding(training_set.rows)


def test_aggregator_reuses_rdd_across_calls_with_different_arguments(
    spark, monkeypatch
):
    sc = spark.sparkContext
    calls = []
    original_map_partitions = RDD.mapPartitions
    first_rdd = sc.parallelize([1, 2, 3], 4)
    second_rdd = sc.parallelize([10], 2)
    monkeypatch.setattr(
        RDD,
        "mapPartitions",
        lambda *args: calls.append(1) or original_map_partitions(*args),
    )
    aggregator = PartitionAggregator(
        lambda blocks, power: [np.array([n**power]) for n in blocks]
    )
    totals = [
        aggregator.total(blocks, n).item()
        for blocks in (first_rdd, second_rdd)
        for n in (1, 2, 3)
    ]
    assert (totals, len(calls)) == ([6, 14, 36, 10, 100, 1000], 2)
    assert sc.getLocalProperty(passes.REQUEST_PROPERTY) is None


def test_tasks_enable_tcp_nodelay_on_executor_socket(spark):
    find_socket = passes._find_executor_socket
    option = (socket.IPPROTO_TCP, socket.TCP_NODELAY)
    blocks = spark.sparkContext.parallelize([1, 2], 2).mapPartitions(passes.promptly)
    assert blocks.map(lambda _: bool(find_socket().getsockopt(*option))).collect() == [
        True,
        True,
    ]


def test_blocks_are_readable_without_executor_socket():
    assert list(passes.promptly([1, 2])) == [1, 2]


def test_speculative_splits_reduce_job_count_without_changing_trees(
    examples, monkeypatch
):
    jobs = []
    original_total = PartitionAggregator.total
    monkeypatch.setattr(
        PartitionAggregator,
        "total",
        lambda *args: jobs.append(1) or original_total(*args),
    )
    monkeypatch.setattr(stepwise, "MAX_OPENING_SHARE", 0.5)

    def train_booster() -> tuple[list, list, int]:
        jobs.clear()
        with closing(
            Booster(GradientBoostingLearner(trees=6, depth=3, rate=0.001), *examples)
        ) as booster:
            return list(booster.pr_areas()), booster.trees, len(jobs)

    *speculative_result, speculative_job_count = train_booster()
    monkeypatch.setattr(stepwise, "OPENINGS_AHEAD", 0)
    *baseline_result, baseline_job_count = train_booster()
    assert speculative_result == baseline_result
    assert speculative_job_count < baseline_job_count == 6 * 3


def test_histograms_over_multiple_blocks_match_single_block():
    rng, bin_counts = np.random.default_rng(0), [9, 5]
    bin_indices = rng.integers(0, bin_counts, (600, 2)).T.astype(np.uint8)
    full_block = bin_indices, rng.random(600) < 0.3, rng.normal(size=600)
    blocks = list(zip(*(np.split(array, [1, 250], axis=-1) for array in full_block)))
    level_args = {1: (0, 4, 9), 2: (1, 2, 3), 3: (0, 7, 9)}, [7, 4], bin_counts, False
    pending = [({1: (1, 3, 5)}, {2: -0.5, 3: 0.25})]
    histograms = stepwise._build_histograms(*level_args, *blocks, pending=pending)
    assert histograms == pytest.approx(
        stepwise._build_histograms(
            *level_args, stepwise._update_margins(pending, full_block)
        )
    )


@pytest.mark.parametrize("decimals", [0, 2, 12])
def test_bucketed_average_precision_matches_brute_force_with_and_without_ties(
    spark, decimals
):
    rng = np.random.default_rng(decimals)
    bin_indices = rng.integers(0, 4, (1, 5_000), dtype=np.uint8)
    margins = rng.normal(size=5_000)
    full_block = (
        bin_indices,
        margins + rng.normal(size=5_000) > 1,
        margins.round(decimals),
    )
    blocks = list(
        zip(*(np.split(array, [1, 256, 1_000], axis=-1) for array in full_block))
    )
    steps = [({1: (0, 2, 4)}, {2: -1.0, 3: 1.0}), ({1: (0, 1, 2)}, {2: 0.0, 3: 2.0})]
    staged_scores = (
        stepwise._update_margins(steps[:count], full_block)[2].tolist()
        for count in (1, 2)
    )
    expected = [
        average_precision(scores, full_block[1].astype(int).tolist())
        for scores in staged_scores
    ]
    actual = stepwise._average_precision_by_step(
        spark.sparkContext.parallelize(blocks, 3), steps
    )
    assert actual == pytest.approx(expected, abs=1e-11)
