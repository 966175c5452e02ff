"""Tests for the named model queries with full training settings, evaluated on held-out data."""

from functools import partial

import pytest

from cardsieve.functions.verdicts import AGREEMENT_LEVELS, MODELS
from cardsieve.operators.monitoring import SCORES
from cardsieve.plans.registry import named_queries
from cardsieve.session import run_concurrently
from tests.support import (
    get_column_values,
    compute_confusion_matrix,
    roc_area,
    collect_rows,
)

# The first query of each chain trains the model that the others load.
QUERY_CHAINS = (
    (
        "train_three_models",
        "score_held_out_cards",
        "evaluate_three_models",
        "saved_model_comparison",
        "inference_latency",
        "stream_score_three_models",
    ),
    ("train_boosted_nested", "feature_importance", "stream_score_single_model"),
    ("train_boosted_flat", "score_external_table"),
    ("boosted_early_stopping",),
    ("train_forest_nested",),
    ("files_to_live_scores",),
)

LABEL_AND_SCORE_COLUMNS = {
    "train_three_models": ("is_fraud", SCORES),
    "score_held_out_cards": ("is_fraud", SCORES),
    "stream_score_three_models": ("actual_is_fraud", SCORES),
    "files_to_live_scores": ("actual_is_fraud", SCORES),
    "train_forest_nested": ("label", ["score"]),
    "train_boosted_nested": ("label", ["score"]),
    "train_boosted_flat": ("label", ["score"]),
    "stream_score_single_model": ("is_fraud", ["fraud_probability"]),
    "score_external_table": ("target_label", ["risk_score"]),
}


@pytest.fixture(scope="module")
def results(spark, learnable_dir) -> dict[str, list[dict]]:
    def run_chain(chain: tuple[str, ...]) -> dict[str, list[dict]]:
        return {
            name: collect_rows(named_queries()[name](spark, learnable_dir))
            for name in chain
        }

    chain_results = run_concurrently(
        spark, *(partial(run_chain, chain) for chain in QUERY_CHAINS)
    )
    return {
        name: rows
        for chain_result in chain_results
        for name, rows in chain_result.items()
    }


@pytest.mark.parametrize("name", LABEL_AND_SCORE_COLUMNS)
def test_held_out_roc_auc_exceeds_minimum(results, name):
    label_col, score_cols = LABEL_AND_SCORE_COLUMNS[name]
    held_out = [row for row in results[name] if row.get("split") != "train"]
    for score_col in score_cols:
        assert (
            roc_area(
                get_column_values(held_out, score_col),
                get_column_values(held_out, label_col),
            )
            > 0.88
        )
        assert score_col == "lr_score" or all(
            0 <= row[score_col] <= 1 for row in results[name]
        )


def test_evaluation_uses_saved_models_and_thresholds(results):
    scored_rows = results["score_held_out_cards"]
    training_row = results["train_three_models"][0]
    assert sorted(get_column_values(results["evaluate_three_models"], "model")) == list(
        MODELS
    )
    for row in results["evaluate_three_models"]:
        predictions = get_column_values(scored_rows, f"{row['model']}_prediction")
        assert (
            compute_confusion_matrix(
                predictions, get_column_values(scored_rows, "is_fraud")
            ).items()
            <= row.items()
        )
        assert row["threshold"] == training_row.get(f"{row['model']}_threshold", 0.5)


def test_saved_comparison_matches_evaluation(results):
    saved_by_model = {row["model"]: row for row in results["saved_model_comparison"]}
    for row in results["evaluate_three_models"]:
        assert row.items() <= saved_by_model[row["model"]].items()
        assert None not in saved_by_model[row["model"]].values()


@pytest.mark.parametrize("name", ["train_three_models", "train_forest_nested"])
def test_held_out_roc_auc_exceeds_minimum_on_provided_dataset(spark, data_dir, name):
    label_col, score_cols = LABEL_AND_SCORE_COLUMNS[name]
    held_out = collect_rows(
        named_queries()[name](spark, data_dir).filter("split != 'train'")
    )
    for score_col in score_cols:
        assert (
            roc_area(
                get_column_values(held_out, score_col),
                get_column_values(held_out, label_col),
            )
            > 0.65
        )


def test_latencies_cover_all_rows_and_are_ranked(results):
    rows = sorted(results["inference_latency"], key=lambda row: row["seconds"])
    assert get_column_values(rows, "place") == [1, 2, 3]
    assert set(get_column_values(rows, "scored_rows")) == {
        len(results["score_held_out_cards"])
    }


def test_early_stopping_ends_twenty_rounds_after_best_round(results):
    curve = results["boosted_early_stopping"]
    pr_aucs = get_column_values(curve, "validation_pr_auc")
    best_round = pr_aucs.index(max(pr_aucs)) + 1
    assert get_column_values(curve, "round_no") == list(
        range(1, min(best_round + 20, 300) + 1)
    )
    assert (
        curve[-1]["best_round"] == sum(get_column_values(curve, "kept")) == best_round
    )
    assert max(pr_aucs) > 0.8


def test_amount_ranks_first_among_top_eight_features(results):
    rows = results["feature_importance"]
    assert get_column_values(rows, "place") == list(range(1, 9))
    assert rows[0]["feature"].startswith("amount")


def test_every_replayed_record_is_scored_once(results):
    rows = results["files_to_live_scores"]
    assert len(set(get_column_values(rows, "line_id"))) == len(rows) == 401
    assert all(row["agreement"] == AGREEMENT_LEVELS[row["fraud_votes"]] for row in rows)
