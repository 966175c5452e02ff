"""Tests for the random forest trained on binned features, using MLlib as the reference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from cardsieve.models import binned, forest
from cardsieve.models.card_models import CardData, CardModels, CardTrainingConfig
from cardsieve.models.encoding import fit_card_encoding
from cardsieve.models.forest import fit_forest
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
)
from cardsieve.operators.features import CARD_CATEGORICAL, CARD_FEATURES, CARD_NUMERIC
from cardsieve.plans.catalog import Catalog
from tests.support import get_column_values, roc_area, collect_rows

SMALL_FOREST = RandomForestLearner(trees=30, depth=4, row_share=0.8)


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(forest, "SMALL_ROWS", 0)
    monkeypatch.setattr(forest, "PARTITIONS_PER_TASK", 1)


@pytest.fixture(scope="module")
def data(spark) -> CardData:
    """Generate random card transactions with more states than the encoding vocabulary holds."""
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
    df = spark.range(0, 7_000, 1, 1).withColumns(numeric_cols | categorical_cols)
    df = df.withColumn("label", (risk > 2).cast("int")).localCheckpoint()
    training = TrainingSet.of(df.filter("id >= 1000"), "label", CARD_FEATURES, ["id"])
    return CardData(training, df.filter("id < 1000"), fit_card_encoding(training.rows))


def scored(data: CardData, model: RandomForestClassificationModel) -> tuple[list, list]:
    scores_df = CardModels(data.encoding, {"rf": model}).score_features(
        data.validation, ["rf"]
    )
    rows = collect_rows(scores_df.orderBy(*CARD_FEATURES).select("rf_score", "label"))
    return get_column_values(rows, "rf_score"), get_column_values(rows, "label")


def test_single_tree_without_bootstrap_matches_mllib(data, monkeypatch):
    monkeypatch.setattr(
        forest._SplitParams,
        "draws",
        lambda self, tree_index, part, num_rows: np.ones(num_rows),
    )
    model = fit_forest(
        RandomForestLearner(trees=1, depth=4), data.training, data.encoding
    )
    training = data.training.with_places(data.encoding)
    balance = data.training.balance
    vector = data.encoding.tree_vector()
    learner = RandomForestClassifier(
        numTrees=1, maxDepth=4, bootstrap=False, weightCol="weight"
    )
    expected = learner.fit(
        training.examples(vector, balance.fraud_weight, balance.legit_weight)
    )
    assert model.totalNumNodes == expected.totalNumNodes > 7
    in_sample = replace(data, validation=data.training.rows)
    assert scored(in_sample, model)[0] == pytest.approx(
        scored(in_sample, expected)[0], abs=1e-9
    )
    importances = expected.featureImportances.toArray()
    assert model.featureImportances.toArray() == pytest.approx(importances)


def test_each_tree_samples_independently_from_full_training_set(spark, data, tmp_path):
    model = fit_forest(SMALL_FOREST, data.training, data.encoding)
    assert (model.getNumTrees, max(tree.depth for tree in model.trees)) == (
        SMALL_FOREST.trees,
        SMALL_FOREST.depth,
    )
    assert roc_area(*scored(data, model)) > 0.85
    model.save(f"{tmp_path}/rf")
    nodes_df = spark.read.parquet(f"{tmp_path}/rf/data").select("nodeData.*")
    roots = collect_rows(
        nodes_df.filter("id = 0").select("rawCount", "split.featureIndex")
    )
    sample_size = SMALL_FOREST.row_share * data.training.balance.labelled_rows
    assert get_column_values(roots, "rawCount") == pytest.approx(
        [sample_size] * SMALL_FOREST.trees, rel=0.06
    )
    assert len(set(get_column_values(roots, "rawCount"))) > SMALL_FOREST.trees / 2
    assert len(set(get_column_values(roots, "featureIndex"))) > 5


def test_forest_is_deterministic_across_block_sizes(data, monkeypatch):
    learner = replace(SMALL_FOREST, trees=3, depth=2)
    baseline = fit_forest(learner, data.training, data.encoding)
    monkeypatch.setattr(binned, "BATCHES_PER_BLOCK", 1)
    assert scored(data, fit_forest(learner, data.training, data.encoding)) == scored(
        data, baseline
    )


@pytest.mark.parametrize("label", [0, 1])
def test_large_single_class_dataset_produces_single_leaf_trees(
    spark, awkward_dir, monkeypatch, label
):
    monkeypatch.delattr(RandomForestLearner, "fit")
    cards_df = Catalog(spark, awkward_dir).cards().filter(F.col("is_fraud") == label)
    models = CardModels.fit(
        cards_df,
        CardTrainingConfig(
            forest=SMALL_FOREST, boosting=GradientBoostingLearner(trees=1)
        ),
    )
    assert models.models["rf"].totalNumNodes == SMALL_FOREST.trees
    assert set(
        get_column_values(
            collect_rows(models.score(cards_df).select("rf_score")), "rf_score"
        )
    ) == {label}
