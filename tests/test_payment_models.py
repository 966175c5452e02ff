"""Tests for training and scoring the eight-feature payment models, using small tree ensembles."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from cardsieve import schemas
from cardsieve.errors import MissingInputError, UnusableInputError
from cardsieve.jobs import end_to_end, payment_models
from cardsieve.jobs.payment_models import (
    PAYMENT_BOOSTING_PARAMS,
    SUMMARY_FILE,
    TrainingResult,
)
from cardsieve.models.learners import RandomForestLearner
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators.features import (
    PAYMENT_FEATURES,
    map_external_to_payment_features,
)
from cardsieve.operators.messages import read_payment_messages
from cardsieve.plans.catalog import Catalog
from cardsieve.streaming import scoring
from cardsieve.streaming.running import DRAIN, StreamConfig, RunningTotals
from tests.support import (
    get_column_values,
    compute_confusion_matrix,
    frame,
    roc_area,
    collect_rows,
    write_rows,
)
from tests.test_streams import run_with_crash_recovery

SMALL_BOOSTING = replace(PAYMENT_BOOSTING_PARAMS, trees=6, depth=3)


@pytest.fixture(scope="module")
def catalog(spark, learnable_dir) -> Catalog:
    return Catalog(spark, learnable_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("payment-model"))


@pytest.fixture(scope="module")
def boosted(spark, catalog, folder) -> TrainingResult:
    return payment_models.train_boosted(
        spark, catalog.path("payment_history"), folder, SMALL_BOOSTING
    )


def assert_summary_matches_rows(folder, test_rows: list[dict]) -> dict:
    summary = json.loads(Path(folder, SUMMARY_FILE).read_text())
    labels = get_column_values(test_rows, "label")
    scores = get_column_values(test_rows, "score")
    assert get_column_values(test_rows, "prediction") == [
        int(score > 0.5) for score in scores
    ]
    assert (
        compute_confusion_matrix(
            get_column_values(test_rows, "prediction"), labels
        ).items()
        <= summary.items()
    )
    assert summary["roc_auc"] == pytest.approx(roc_area(scores, labels), abs=5e-5)
    assert summary["roc_auc"] > 0.88
    return summary


def test_boosting_holds_out_exactly_20_percent_per_label(catalog, folder, boosted):
    rows = collect_rows(boosted.scored.select("label", "split", "score", "prediction"))
    test_rows = [row for row in rows if row["split"] == "test"]
    assert len(rows) == catalog.payments().dropna(subset="is_fraud").count()
    expected_counts = {
        label: round(count / 5)
        for label, count in Counter(get_column_values(rows, "label")).items()
    }
    assert Counter(get_column_values(test_rows, "label")) == expected_counts
    assert assert_summary_matches_rows(folder, test_rows)["train_rows"] == len(
        rows
    ) - len(test_rows)


def test_training_is_deterministic(spark, catalog, boosted, tmp_path):
    payments_path = catalog.path("payment_history")
    retrained = payment_models.train_boosted(
        spark, payments_path, str(tmp_path), SMALL_BOOSTING
    )
    first, second = (
        sorted(get_column_values(collect_rows(run.scored), "score"))
        for run in (boosted, retrained)
    )
    assert second == pytest.approx(first)


def test_feature_importances_round_trip_and_rank_amount_first(spark, folder, boosted):
    num_features = boosted.model.encoding.width
    importances = dict(PaymentModel.load(spark, folder).top_features(num_features))
    assert importances == pytest.approx(dict(boosted.model.top_features(num_features)))
    assert sum(importances.values()) == pytest.approx(1)
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert next(iter(importances)).startswith("amount")


def test_random_forest_skips_incomplete_payments(spark, catalog, tmp_path):
    payments_path = catalog.path("payment_history")
    forest = RandomForestLearner(trees=10, depth=5)
    rows = collect_rows(
        payment_models.train_forest(spark, payments_path, str(tmp_path), forest).scored
    )
    assert 900 <= len(rows) < catalog.payments().dropna(subset="is_fraud").count()
    assert all(row["lat"] == row["location"]["lat"] for row in rows)
    assert_summary_matches_rows(
        tmp_path, [row for row in rows if row["split"] == "test"]
    )


def test_fraud_weight_is_computed_from_downsampled_cards(spark, catalog, tmp_path):
    train_path = catalog.path("card_train")
    test_path = catalog.path("card_test")
    result = payment_models.train_boosted_on_cards(
        spark, train_path, test_path, str(tmp_path), boosting=SMALL_BOOSTING
    )
    summary = assert_summary_matches_rows(tmp_path, collect_rows(result.scored))
    fraud_count = catalog.cards().filter("is_fraud = 1").count()
    legit_count = 138
    assert (summary["train_rows"], summary["train_fraud_rows"]) == (
        fraud_count + legit_count,
        fraud_count,
    )
    assert summary["settings"]["fraud_weight"] == round(legit_count / fraud_count, 2)


@pytest.mark.parametrize(
    "train", [payment_models.train_forest, payment_models.train_boosted]
)
def test_training_rejects_dataset_without_fraud(spark, tmp_path, train):
    legit_payment = {
        "timestamp": "2024-10-01T10:00:00",
        "amount": 5.0,
        "is_fraud": False,
    }
    rows = [legit_payment | {"location": {"lat": 1.0, "lon": 2.0}}]
    payments_path = write_rows(tmp_path / "payments.parquet", rows, schemas.PAYMENT)
    with pytest.raises(UnusableInputError, match="no fraud among 1 rows"):
        train(spark, payments_path, f"{tmp_path}/model")


def test_labelled_external_table_is_scored_and_evaluated(
    spark, catalog, folder, boosted, tmp_path
):
    table_path = catalog.path("external_txns")
    scored_df, report = payment_models.score_foreign_table(
        spark, table_path, folder, f"{tmp_path}/out"
    )
    rows = collect_rows(scored_df)
    flagged_ids = sorted(row["row_id"] for row in rows if row["risk_score"] > 0.5)
    assert (report["rows"], report["flagged_rows"]) == (
        catalog.external().count(),
        len(flagged_ids),
    )
    assert get_column_values(report["first_flagged"], "row_id") == flagged_ids[:5]
    matrix = compute_confusion_matrix(
        get_column_values(rows, "predicted_fraud"),
        get_column_values(rows, "target_label"),
    )
    assert matrix.items() <= report["quality"].items()


def test_amount_only_csv_is_scored_but_not_evaluated(spark, folder, boosted, tmp_path):
    (tmp_path / "other.csv").write_text('Note.1,AMOUNT\n"a, b",900.5\nc,junk\n')
    table_path = f"{tmp_path}/other.csv"
    output_dir = f"{tmp_path}/scores"
    scored_df, report = payment_models.score_foreign_table(
        spark, table_path, folder, output_dir
    )
    rows = scored_df.drop("risk_score", "predicted_fraud").orderBy("row_id").collect()
    assert list(map(tuple, rows)) == [
        (0, 900.5, "retail", 12, None),
        (1, 0.0, "retail", 12, None),
    ]
    assert "quality" not in report


def test_external_table_requires_amount_column(spark):
    with pytest.raises(UnusableInputError, match="among: price, lat"):
        map_external_to_payment_features(frame(spark, [], "price double, lat double"))


def test_scoring_requires_saved_model(spark, catalog, tmp_path):
    missing_model_dir = f"{tmp_path}/model"
    output_dir = f"{tmp_path}/output"
    with pytest.raises(MissingInputError, match="trained payment model"):
        payment_models.score_foreign_table(
            spark, catalog.path("external_txns"), missing_model_dir, output_dir
        )
    with pytest.raises(MissingInputError, match="trained payment model"):
        scoring.score_payments(
            spark,
            catalog.path("payment_messages"),
            missing_model_dir,
            output_dir,
            DRAIN,
        )


def test_streaming_payments_are_logged_and_flagged_exactly_once(
    spark, catalog, folder, boosted, tmp_path
):
    topic = catalog.path("payment_messages")
    stream_config = StreamConfig(drain=True, files_per_batch=2)
    for _ in ("first run", "restart"):
        scoring.score_payments(
            spark, topic, folder, str(tmp_path), stream_config
        ).awaitTermination()
    scores = collect_rows(spark.read.parquet(f"{tmp_path}/scores"))
    flagged = collect_rows(spark.read.parquet(f"{tmp_path}/flagged"))
    expected_flagged_ids = [
        row["message_id"] for row in scores if row["fraud_probability"] > 0.5
    ]
    log_lines = get_column_values(
        collect_rows(spark.read.text(f"{tmp_path}/log")), "value"
    )
    assert (
        sorted(get_column_values(flagged, "message_id"))
        == sorted(expected_flagged_ids)
        != []
    )
    assert {*PAYMENT_FEATURES, *schemas.PAYMENT.names, "scored_by"} <= set(flagged[0])
    assert (
        len(log_lines)
        == len(scores)
        == len(set(get_column_values(scores, "message_id")))
    )
    assert sum("[FRAUD]" in line for line in log_lines) == len(expected_flagged_ids)
    totals = RunningTotals(spark, str(tmp_path)).current()
    assert totals == {"processed": len(scores), "flagged": len(expected_flagged_ids)}


def test_streaming_payment_scoring_recovers_from_crash(
    spark, catalog, folder, boosted, tmp_path
):
    def start_query(topic: str, output_dir: str):
        return scoring.score_payments(spark, topic, folder, output_dir, DRAIN)

    output_dir = run_with_crash_recovery(
        start_query, catalog.folder, "payment_messages", tmp_path
    )
    input_rows = collect_rows(
        read_payment_messages(spark.read.parquet(catalog.path("payment_messages")))
    )
    scores = collect_rows(spark.read.parquet(f"{output_dir}/scores"))
    assert sorted(get_column_values(scores, "message_id")) == sorted(
        get_column_values(input_rows, "message_id")
    )
    flagged_count = spark.read.parquet(f"{output_dir}/flagged").count()
    assert RunningTotals(spark, output_dir).current() == {
        "processed": len(input_rows),
        "flagged": flagged_count,
    }


def test_end_to_end_pipeline_writes_alerts_exactly_once(spark, catalog, tmp_path):
    input_path = catalog.path("card_csv_lines")
    output_dir = str(tmp_path)
    for retrain in (True, False):
        result_df = end_to_end.run_payments(
            spark, input_path, output_dir, boosting=SMALL_BOOSTING, retrain=retrain
        )
    rows = collect_rows(result_df)
    alerts = collect_rows(spark.read.parquet(f"{output_dir}/live/flagged"))
    assert len(set(get_column_values(rows, "message_id"))) == len(rows) == 401
    expected_flagged_ids = [
        row["message_id"] for row in rows if row["fraud_probability"] > 0.5
    ]
    assert sorted(get_column_values(alerts, "message_id")) == sorted(
        expected_flagged_ids
    )
    assert (
        roc_area(
            get_column_values(rows, "fraud_probability"),
            get_column_values(rows, "is_fraud"),
        )
        > 0.88
    )
    assert json.loads((tmp_path / "model" / SUMMARY_FILE).read_text())["test_rows"] > 0
