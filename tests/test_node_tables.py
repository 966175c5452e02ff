"""Tests for vectorized tree scoring, with MLlib as the reference."""

import pytest
from pyspark.ml.wrapper import JavaTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.models.card_models import CardModels
from cardsieve.models.encoding import fit_card_encoding
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LinearLearner,
    TrainingSet,
    with_probability,
)
from cardsieve.operators.features import CARD_CATEGORICAL, CARD_FEATURES, CARD_NUMERIC
from tests.support import get_column_values, collect_rows, settings

TREE_MODELS = ("rf", "xgb")
SCORED_COLUMNS = ("id", "lr_score", "rf_score", "xgb_score")


@pytest.fixture(scope="module")
def cards(spark) -> DataFrame:
    """Generate random card features with more distinct states than an encoding lists.

    Rows with id >= 1,000 include unseen categories, nulls and values exactly on a split threshold.
    """
    is_training_row = F.col("id") < 1000
    numeric_cols = {
        name: F.round(3 * F.randn(seed)) for seed, name in enumerate(CARD_NUMERIC)
    }
    cardinalities = dict.fromkeys(CARD_CATEGORICAL, 4) | {"state": 130}
    categorical_cols = {
        name: F.pmod(
            F.hash("id", F.lit(name)), n + (~is_training_row).cast("int")
        ).cast("string")
        for name, n in cardinalities.items()
    }
    risk = (
        F.col(CARD_NUMERIC[0])
        + 4 * (F.col("category") == "1").cast("int")
        + 3 * F.randn(99)
    )
    edge_case_cols = {
        name: F.when(is_training_row, F.col(name)).when(
            F.rand(seed) > 0.1, F.col(name) + 0.5
        )
        for seed, name in enumerate(CARD_NUMERIC)
    }
    df = spark.range(0, 1300, 1, 2).withColumns(numeric_cols | categorical_cols)
    return (
        df.withColumn("label", (risk > 3).cast("int"))
        .withColumns(edge_case_cols)
        .localCheckpoint()
    )


@pytest.fixture(scope="module")
def models(cards) -> CardModels:
    training_set = TrainingSet.of(
        cards.filter("id < 1000"), "label", CARD_FEATURES, ["id"]
    )
    encoding = fit_card_encoding(training_set.rows)
    indexed_set = training_set.with_places(encoding)
    vector = encoding.tree_vector()
    fitted_models = {
        "lr": LinearLearner(max_iterations=2).fit(training_set, encoding),
        "rf": RandomForestLearner(trees=8).fit(indexed_set, vector),
        "xgb": GradientBoostingLearner(trees=3, depth=4).fit(
            indexed_set, vector, fraud_weight=2.0
        ),
    }
    return CardModels(encoding, fitted_models)


def collect_scores(models: CardModels, cards: DataFrame) -> list[dict]:
    return collect_rows(
        models.score_features(cards).select(*SCORED_COLUMNS).orderBy("id")
    )


def test_vectorized_scores_match_mllib(cards, models, monkeypatch):
    df = models.encoding.with_columns(cards, {"vector": models.encoding.tree_vector()})
    for name in TREE_MODELS:
        df = with_probability(df, models.models[name], "vector", name)
    expected = collect_rows(df.orderBy("id").select(*TREE_MODELS))
    monkeypatch.delattr(JavaTransformer, "_transform")
    actual = collect_scores(models, cards)
    assert get_column_values(actual, "rf_score") == get_column_values(expected, "rf")
    assert get_column_values(actual, "xgb_score") == pytest.approx(
        get_column_values(expected, "xgb"), abs=1e-14, rel=0
    )


def test_reloaded_models_reproduce_scores_from_saved_nodes(
    spark, cards, models, tmp_path, monkeypatch
):
    expected = collect_scores(models, cards)
    models.save(spark, str(tmp_path))
    monkeypatch.delattr(JavaTransformer, "_transform")
    monkeypatch.delattr("cardsieve.models.node_tables.work_folder")
    assert collect_scores(CardModels.load(spark, str(tmp_path)), cards) == expected


def test_streaming_with_small_arrow_batches_matches_batch_scores(
    spark, cards, models, tmp_path, monkeypatch
):
    monkeypatch.delattr(JavaTransformer, "_transform")
    cards.write.parquet(f"{tmp_path}/cards")
    stream_df = spark.readStream.schema(cards.schema).parquet(f"{tmp_path}/cards")
    writer = (
        models.score_features(stream_df)
        .select(*SCORED_COLUMNS)
        .writeStream.trigger(availableNow=True)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        writer.start(
            f"{tmp_path}/live", checkpointLocation=f"{tmp_path}/state"
        ).awaitTermination()
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/live").orderBy("id")
    ) == collect_scores(models, cards)
