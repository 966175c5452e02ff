"""Tests for high-cardinality categorical features that exceed the encoding's vocabulary size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.jobs import card_models
from cardsieve.models import encoding
from cardsieve.models.card_models import CardModels, split_cards
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
)
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators.features import PAYMENT_FEATURES, PAYMENT_NUMERIC
from cardsieve.operators.monitoring import SCORES
from cardsieve.plans.catalog import Catalog
from cardsieve.plans.registry import named_queries
from tests.support import get_column_values, roc_area, collect_rows
from tests.test_card_models import SMALL_MODEL_SETTINGS

STATE_CARDINALITY = 60_000


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_trees_distinguish_rare_categories_from_each_other_and_unseen(
    spark, monkeypatch, kind
):
    def build_payments(categories: list[str]):
        df = spark.range(1).select(
            F.explode(F.lit(categories)).alias("merchant_category")
        )
        label = (F.col("merchant_category") == "d").cast("int")
        constant_cols = dict.fromkeys(PAYMENT_NUMERIC, F.lit(1.0)) | {
            "amount_bucket": F.lit("low")
        }
        return df.withColumns(constant_cols | {"label": label})

    monkeypatch.setattr(encoding, "LISTED_VALUES", 2)
    training = TrainingSet.of(
        build_payments(list("aabbcde" * 25)), "label", PAYMENT_FEATURES, []
    )
    if kind == "forest":
        model = PaymentModel.fit_forest(training, RandomForestLearner(trees=1, depth=3))
    else:
        model = PaymentModel.fit_boosted(
            training, GradientBoostingLearner(trees=1, depth=3), 1.0
        )
    flagged_df = model.score(build_payments([*"abcde", "unseen"])).filter(
        "prediction = 1"
    )
    assert get_column_values(collect_rows(flagged_df), "merchant_category") == ["d"]
    assert model.top_features(1) == [
        ("merchant_category (rarer values)", pytest.approx(1))
    ]


@pytest.fixture(scope="module")
def wide(spark, learnable_dir, tmp_path_factory) -> Catalog:
    """Replicate the card training data so each state value appears in two duplicate rows."""
    catalog = Catalog(spark, str(tmp_path_factory.mktemp("wide")))
    cards_df = Catalog(spark, learnable_dir).cards().filter("is_fraud IN (0, 1)")
    copy_index = F.explode(
        F.sequence(F.lit(0), F.lit(2 * (STATE_CARDINALITY // cards_df.count()) + 1))
    )
    state = F.concat_ws("-", "row_id", F.floor(F.col("copy") / 2))
    column_overrides = {"state": state, "row_id": F.xxhash64("row_id", "copy")}
    cards_df = (
        cards_df.withColumn("copy", copy_index)
        .withColumns(column_overrides)
        .drop("copy")
    )
    cards_df.write.parquet(catalog.path("card_train"))
    return catalog


def test_scaler_statistics_assign_one_vector_slot_per_category(spark, wide):
    slots = collect_rows(named_queries()["scaler_statistics"](spark, wide.folder))
    assert sorted(get_column_values(slots, "slot")) == list(range(len(slots)))
    slots.sort(key=lambda row: row["slot"])
    *state_slots, unseen_slot = (row for row in slots if row["feature"] == "state")
    states = get_column_values(collect_rows(wide.cards().select("state")), "state")
    assert (
        get_column_values(state_slots, "feature_value") == sorted(set(states))
        and len(state_slots) > STATE_CARDINALITY
    )
    indicators = np.equal(states, states[0])
    assert np.allclose(
        get_column_values(state_slots, "mean"), indicators.mean(), atol=0
    )
    assert np.allclose(
        get_column_values(state_slots, "deviation"), indicators.std(ddof=1), atol=0
    )
    assert (
        unseen_slot["feature_value"],
        unseen_slot["mean"],
        unseen_slot["deviation"],
    ) == (None, 0, 0)


def test_linear_fit_assigns_nonzero_coefficient_to_every_known_category(spark, wide):
    coefficient_rows = collect_rows(
        named_queries()["fit_linear_scorer"](spark, wide.folder)
    )
    state_rows = [row for row in coefficient_rows if row["feature"] == "state"]
    weights = {row["feature_value"]: row["coefficient"] for row in state_rows}
    assert weights.pop(None) == 0
    assert (
        len(weights) > STATE_CARDINALITY and np.isfinite(list(weights.values())).all()
    )
    assert np.count_nonzero(list(weights.values())) == len(weights)


def test_saved_high_cardinality_models_score_known_and_unseen_categories(
    spark, wide, learnable_dir, tmp_path
):
    card_models.train(
        spark, wide.path("card_train"), str(tmp_path), SMALL_MODEL_SETTINGS
    )
    models = CardModels.load(spark, str(tmp_path))
    # The state feature leaks the label, so an exact least-squares fit would have zero error.
    scored_train_df = models.score(split_cards(wide.cards()).filter("split = 'train'"))
    normalized_mse = F.avg((F.col("lr_score") - F.col("is_fraud")) ** 2) / F.var_pop(
        "is_fraud"
    )
    assert scored_train_df.agg(normalized_mse).first()[0] < 0.001
    unseen_rows = collect_rows(
        models.score(Catalog(spark, learnable_dir).cards("card_test"))
    )
    for score_col in SCORES:
        assert (
            roc_area(
                get_column_values(unseen_rows, score_col),
                get_column_values(unseen_rows, "is_fraud"),
            )
            > 0.88
        )
