"""Tests for stepwise boosting on binned features against MLlib and brute-force references."""

import gc
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from cardsieve.models import binned, stepwise
from cardsieve.models.card_models import CardData, CardTrainingConfig
from cardsieve.models.early_stopping import EarlyStopping
from cardsieve.models.encoding import fit_card_encoding
from cardsieve.models.learners import (
    GradientBoostingLearner,
    TrainingSet,
    with_probability,
)
from cardsieve.models.stepwise import Booster
from cardsieve.operators.features import CARD_CATEGORICAL, CARD_FEATURES, CARD_NUMERIC
from cardsieve.plans.catalog import Catalog
from tests.support import average_precision, get_column_values, collect_rows

SMALL_BOOSTING = GradientBoostingLearner(trees=4, depth=3)
STEPWISE_SETTINGS = CardTrainingConfig(
    boosting=SMALL_BOOSTING, stopping=EarlyStopping(small_rows=0)
)


@pytest.fixture(scope="module")
def data(spark) -> CardData:
    """Build data with more rows than the binning sample and more states than the category limit."""
    numeric_cols = {name: F.randn(seed) for seed, name in enumerate(CARD_NUMERIC)}
    cardinalities = dict.fromkeys(CARD_CATEGORICAL, 4) | {"state": 130}
    categorical_cols = {
        name: F.pmod(F.hash("id", F.lit(name)), n).cast("string")
        for name, n in cardinalities.items()
    }
    risk = (
        F.col(CARD_NUMERIC[0])
        + 2 * (F.col("category") == "1").cast("int")
        + F.randn(99)
    )
    df = spark.range(0, 12_000, 1, 1).withColumns(numeric_cols | categorical_cols)
    df = df.withColumn("label", (risk > 2).cast("int")).localCheckpoint()
    training_set = TrainingSet.of(
        df.filter("id >= 600"), "label", CARD_FEATURES, ["id"]
    )
    validation_df = df.filter("id < 600").repartition(3, "id")
    return CardData(training_set, validation_df, fit_card_encoding(training_set.rows))


def scored(
    data: CardData, model: GBTClassificationModel
) -> tuple[list[float], list[int]]:
    features_df = data.encoding.with_columns(
        data.validation, {"vector": data.encoding.tree_vector()}
    )
    scores_df = with_probability(features_df, model, "vector", "score")
    rows = collect_rows(scores_df.orderBy(*CARD_FEATURES).select("score", "label"))
    return get_column_values(rows, "score"), get_column_values(rows, "label")


def test_trees_match_mllib_without_tied_gains(data, monkeypatch):
    monkeypatch.setattr(stepwise, "PARTITIONS_PER_TASK", 1)
    monkeypatch.setattr(stepwise, "ROUNDS_AT_ONCE", 3)
    monkeypatch.setattr(binned, "STEPS_PER_CHECKPOINT", 2)
    encoding = data.encoding
    training_set = data.training.with_places(data.encoding)
    validation_df = encoding.with_places(data.validation)
    with closing(
        Booster(SMALL_BOOSTING, training_set, validation_df, encoding)
    ) as booster:
        pr_aucs = list(booster.pr_areas())
    for num_trees in (1, SMALL_BOOSTING.trees):
        model = booster.model(num_trees)
        scores, labels = scored(data, model)
        assert pr_aucs[num_trees - 1] == pytest.approx(
            average_precision(scores, labels), abs=1e-11
        )
    mllib_model = SMALL_BOOSTING.fit(
        training_set, encoding.tree_vector(), training_set.balance.pos_weight
    )
    assert scores == pytest.approx(scored(data, mllib_model)[0], abs=1e-9)
    importances = mllib_model.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(importances)


def test_large_dataset_grows_each_tree_once_and_stops_early(data, monkeypatch):
    grow_calls, original_grow = [], Booster._grow
    monkeypatch.setattr(
        Booster, "_grow", lambda booster: grow_calls.append(1) or original_grow(booster)
    )
    monkeypatch.delattr(GradientBoostingLearner, "fit")
    config = CardTrainingConfig(
        boosting=GradientBoostingLearner(trees=300, depth=1), stopping=EarlyStopping(2)
    )
    model, curve = replace(data, validation=data.validation.filter("label = 0")).boost(
        config
    )
    assert (model.getNumTrees, len(curve), len(grow_calls)) == (
        1,
        3,
        stepwise.ROUNDS_AT_ONCE,
    )


def test_truncates_lineage_and_freezes_worker_gc(data):
    encoding = data.encoding
    training_set = data.training.with_places(data.encoding)
    validation_df = encoding.with_places(data.validation)
    with closing(
        Booster(replace(SMALL_BOOSTING, trees=2), training_set, validation_df, encoding)
    ) as booster:
        list(booster.pr_areas())
        assert b"ShuffledRowRDD" not in booster.training.current.toDebugString()
        apply_weights = stepwise._apply_class_weights
        freeze_counts_rdd = booster.training.current.mapPartitions(
            lambda _: [gc.unfreeze(), *apply_weights(1.0, []), gc.get_freeze_count()][
                1:
            ]
        )
        assert min(freeze_counts_rdd.collect()) > 10_000


def test_histograms_for_selected_nodes_match_brute_force():
    rng = np.random.default_rng(0)
    bin_counts = [200, 5]
    node_ids = [7, 4]
    binned_features = rng.integers(0, bin_counts, (500, 2)).T.astype(np.uint8)
    is_fraud = rng.random(500) < 0.3
    margins = rng.normal(size=500)
    splits = {1: (0, 90, 200), 2: (1, 2, 3), 3: (0, 150, 200)}
    expected = np.zeros((3, sum(bin_counts), len(node_ids), 2))
    for bins, label, margin in zip(
        binned_features.T.tolist(), is_fraud.astype(int), margins
    ):
        node_id, sign = 1, 2 * label - 1
        while node_id in splits:
            feature_index, low, high = splits[node_id]
            node_id = 2 * node_id + (low <= bins[feature_index] < high)
        residual = 4 * sign / (1 + np.exp(2 * sign * margin))
        for bin_index in (
            (bins[0], bin_counts[0] + bins[1]) if node_id in node_ids else ()
        ):
            expected[:, bin_index, node_ids.index(node_id), label] += (
                1,
                residual,
                residual**2,
            )
    histograms = stepwise._build_histograms(
        splits, node_ids, bin_counts, False, (binned_features, is_fraud, margins)
    )
    assert histograms == pytest.approx(expected)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_with_empty_validation_set_yields_single_leaf(
    spark, awkward_dir, label
):
    data = CardData.of(
        Catalog(spark, awkward_dir).cards().filter(F.col("is_fraud") == label)
    )
    model, curve = replace(data, validation=data.validation.limit(0)).boost(
        STEPWISE_SETTINGS
    )
    assert [step.validation_pr_auc for step in curve] == [0] * SMALL_BOOSTING.trees
    assert model.totalNumNodes == 1
    scores, _ = scored(replace(data, validation=data.training.rows), model)
    assert {round(score) for score in scores} == {label}


def test_cache_refresh_interval_does_not_change_trees(data, monkeypatch):
    encoding = data.encoding
    training_set = data.training.with_places(data.encoding)
    validation_df = encoding.with_places(data.validation)
    learner = GradientBoostingLearner(trees=7, depth=2)
    with closing(
        Booster(learner, training_set, validation_df, encoding)
    ) as default_booster:
        pr_aucs = list(default_booster.pr_areas())
    assert default_booster.training.steps == 2
    monkeypatch.setattr(stepwise, "TREES_PER_REWRITE", 1)
    with closing(
        Booster(learner, training_set, validation_df, encoding)
    ) as eager_booster:
        assert list(eager_booster.pr_areas()) == pr_aucs
    assert (eager_booster.training.steps, eager_booster.trees) == (
        7,
        default_booster.trees,
    )


@pytest.mark.parametrize("depth", [0, 1, 7, 9])
def test_update_margins_adds_leaf_value_to_each_row(depth):
    rng = np.random.default_rng(depth)
    binned_features = rng.integers(0, 8, (5, 300), dtype=np.uint8)
    margins = rng.normal(size=300)
    lower_bounds = enumerate(rng.integers(1, 7, 2**depth - 1).tolist(), start=1)
    splits = {n: (n % 5, low, 8 if n % 3 else low + 1) for n, low in lower_bounds}
    leaf_values = {n: rng.normal() for n in range(2**depth, 2 ** (depth + 1))}
    expected = []
    for bins, margin in zip(binned_features.T.tolist(), margins):
        node_id = 1
        while node_id in splits:
            feature_index, low, high = splits[node_id]
            node_id = 2 * node_id + (low <= bins[feature_index] < high)
        expected.append(margin + leaf_values[node_id])
    assert (
        stepwise._update_margins(
            [(splits, leaf_values)], (binned_features, None, margins)
        )[2].tolist()
        == expected
    )


def test_large_block_histograms_aggregate_multiple_features_per_pass(monkeypatch):
    rng = np.random.default_rng(0)
    bin_counts = [65, 65, 9, 1, 2, 255]
    binned_features = rng.integers(0, bin_counts, (70_000, len(bin_counts))).T.astype(
        np.uint8
    )
    is_fraud = rng.random(70_000) < 0.3
    margins = rng.normal(size=70_000)
    signs = 2.0 * is_fraud - 1
    residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    expected = np.zeros((3, sum(bin_counts), 1, 2))
    for bins, offset in zip(binned_features, np.cumsum([0, *bin_counts])):
        for power in range(3):
            np.add.at(
                expected[power],
                (offset + bins, 0, is_fraud.astype(int)),
                residuals**power,
            )
    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: bincount_calls.append(1) or original_bincount(*args),
    )
    histograms = stepwise._build_histograms(
        {}, [1], bin_counts, False, (binned_features, is_fraud, margins)
    )
    assert histograms == pytest.approx(expected, rel=1e-10)
    assert len(bincount_calls) == 2 * 3
