"""Training, saving, evaluating and applying the three card models, with few trees."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel

from cardsieve.errors import JobError, MissingInputError, UnusableInputError
from cardsieve.functions.verdicts import MODELS, Thresholds
from cardsieve.jobs import card_models, end_to_end
from cardsieve.models import versions
from cardsieve.models.card_models import (
    METADATA_FILE,
    CardData,
    CardModels,
    CardTrainingConfig,
    split_cards,
)
from cardsieve.models.early_stopping import (
    EarlyStopping,
    truncate_ensemble,
    staged_average_precision,
)
from cardsieve.models.encoding import Encoding, fit_card_encoding
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    TrainingSet,
    with_probability,
)
from cardsieve.operators.features import (
    CARD_CATEGORICAL,
    CARD_FEATURES,
    with_card_features,
)
from cardsieve.operators.monitoring import PREDICTIONS, SCORES
from cardsieve.operators.thresholds import GRID
from cardsieve.plans.catalog import Catalog
from cardsieve.plans.training.queries import fit_linear_scorer
from cardsieve.streaming import scoring
from cardsieve.streaming.running import DRAIN, StreamConfig, RunningTotals
from tests.support import (
    compute_roc_auc,
    average_precision,
    get_column_values,
    compute_confusion_matrix,
    roc_area,
    collect_rows,
)
from tests.test_streams import delete_last_commit, run_with_crash_recovery

SMALL_MODEL_SETTINGS = CardTrainingConfig(
    forest=RandomForestLearner(trees=10, depth=5),
    boosting=GradientBoostingLearner(trees=8, depth=3),
    stopping=EarlyStopping(patience=3, first_horizon=3),
)


@pytest.fixture(scope="module")
def catalog(spark, learnable_dir) -> Catalog:
    return Catalog(spark, learnable_dir)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("card-models"))


@pytest.fixture(scope="module")
def models(spark, catalog, folder) -> CardModels:
    return card_models.train(
        spark, catalog.path("card_train"), folder, SMALL_MODEL_SETTINGS
    )


@pytest.fixture(scope="module")
def backfilled(spark, catalog, folder, models) -> list[dict]:
    return collect_rows(
        card_models.backfill(spark, catalog.path("card_test"), folder, f"{folder}/out")
    )


def compute_f1_at_threshold(rows: list[dict], score: str, threshold: float) -> float:
    matrix = compute_confusion_matrix(
        [int(row[score] >= threshold) for row in rows],
        get_column_values(rows, "is_fraud"),
    )
    return 2 * matrix["tp"] / (2 * matrix["tp"] + matrix["fp"] + matrix["fn"])


@pytest.mark.parametrize("score", SCORES)
def test_every_held_out_card_gets_a_finite_and_telling_score(
    catalog, backfilled, score
):
    assert len(backfilled) == catalog.cards("card_test").count()
    assert np.isfinite(get_column_values(backfilled, score)).all()
    assert (
        roc_area(
            get_column_values(backfilled, score),
            get_column_values(backfilled, "is_fraud"),
        )
        > 0.9
    )


def test_reloaded_models_score_as_before_and_ignore_ids_and_labels(
    catalog, models, backfilled
):
    anonymous = catalog.cards("card_test").drop(
        "is_fraud", "trans_num", "cc_num", "first", "last"
    )
    expected = [{name: row[name] for name in ("row_id", *SCORES)} for row in backfilled]
    compute_roc_auc(models.score(anonymous).select("row_id", *SCORES), expected)


def test_the_linear_score_equals_that_of_the_sparse_vector(catalog, models):
    scored = models.score(catalog.cards("card_test"))
    vectors = models.encoding.with_sparse_vector(scored, "features")
    both = models.models["lr"].transform(vectors)
    rows = collect_rows(both.select("lr_score", "prediction"))
    assert get_column_values(rows, "lr_score") == pytest.approx(
        get_column_values(rows, "prediction")
    )


def test_thresholds_come_from_validation_rows_and_counts_from_train_rows(
    catalog, models
):
    rows = collect_rows(
        models.score(split_cards(catalog.cards())).select("split", "is_fraud", *SCORES)
    )
    validation = [row for row in rows if row["split"] == "validation"]
    for model in ("lr", "xgb"):
        merits = [
            compute_f1_at_threshold(validation, f"{model}_score", threshold)
            for threshold in GRID
        ]
        assert models.thresholds.of(model) == GRID[merits.index(max(merits))]
    assert models.metadata["train_rows"] == len(rows) - len(validation)
    assert models.metadata["feature_count"] == models.models["lr"].numFeatures
    seen_slots = models.encoding.width - len(CARD_CATEGORICAL)
    assert (
        models.models["rf"].numFeatures
        == models.models["xgb"].numFeatures
        == seen_slots
    )


def test_the_comparison_report_describes_the_scores(
    spark, catalog, folder, backfilled, tmp_path
):
    path = tmp_path / "report.json"
    card_models.evaluate(spark, catalog.path("card_test"), folder, str(path))
    report = json.loads(path.read_text())
    rows = [row for row in backfilled if row["is_fraud"] in (0, 1)]
    labels = get_column_values(rows, "is_fraud")
    assert (report["test_rows"], report["test_fraud_rows"]) == (len(rows), sum(labels))
    for model in MODELS:
        figures = report["models"][model]
        scores = get_column_values(rows, f"{model}_score")
        assert figures["confusion_matrix"] == compute_confusion_matrix(
            get_column_values(rows, f"{model}_prediction"), labels
        )
        assert figures["roc_auc"] == pytest.approx(roc_area(scores, labels), abs=5e-5)
        assert figures["pr_auc"] == pytest.approx(
            average_precision(scores, labels), abs=5e-5
        )
        assert figures["training_seconds"] > 0
        assert figures["scoring_seconds"] > 0


def test_live_scores_equal_backfilled_ones(
    spark, catalog, folder, backfilled, tmp_path
):
    topic = catalog.path("card_messages")
    table = str(tmp_path)
    for _ in ("first run", "restart"):
        schedule = StreamConfig(drain=True, files_per_batch=2)
        scoring.score_cards(spark, topic, folder, table, schedule).awaitTermination()
    live = collect_rows(spark.read.parquet(table))
    assert len(live) == catalog.card_messages().count()
    assert set(live[0]) == set(scoring.PREDICTION_SCHEMA.names)
    flagged = sum(votes > 0 for votes in get_column_values(live, "fraud_votes"))
    assert RunningTotals(spark, table).current() == {
        "processed": len(live),
        "flagged": flagged,
    }
    stored = {
        row["row_id"]: row | {"xgb_score": round(row["xgb_score"], 4)}
        for row in backfilled
    }
    pairs = [
        (row, stored[row["message_id"]]) for row in live if row["message_id"] in stored
    ]
    assert len(pairs) == 400
    for name in SCORES + PREDICTIONS:
        assert [row[name] for row, _ in pairs] == pytest.approx(
            [row[name] for _, row in pairs]
        )


def test_the_whole_system_resumes_after_a_crash(
    spark, catalog, folder, models, tmp_path
):
    shutil.copytree(folder, tmp_path / "models")
    for _ in ("first run", "restart"):
        scores = end_to_end.run(
            spark, catalog.path("card_csv_lines"), str(tmp_path), retrain=False
        )
        for stream in ("producer_log", "predictions"):
            delete_last_commit(f"{tmp_path}/{stream}")
    ids = get_column_values(collect_rows(scores), "message_id")
    assert len(ids) == len(set(ids)) == 401


def test_without_metadata_only_live_scoring_goes_on(
    spark, catalog, folder, models, tmp_path
):
    bare = str(
        shutil.copytree(folder, tmp_path / "m", ignore=lambda *_: [METADATA_FILE])
    )
    assert CardModels.load(spark, bare, need_metadata=False).thresholds == Thresholds(
        0.5, 0.5, 0.5
    )
    with pytest.raises(MissingInputError, match="metadata"):
        card_models.evaluate(
            spark, catalog.path("card_test"), bare, f"{tmp_path}/report.json"
        )


def test_training_needs_labelled_input(spark, empty_dir, tmp_path):
    with pytest.raises(MissingInputError, match="training table"):
        card_models.train(spark, f"{tmp_path}/absent", str(tmp_path))
    with pytest.raises(UnusableInputError, match="no row is labelled"):
        card_models.train(spark, f"{empty_dir}/card_train.parquet", str(tmp_path))


def test_cards_without_any_fraud_give_models_that_flag_nothing(catalog):
    models = CardModels.fit(
        catalog.cards().filter("is_fraud = 0"), SMALL_MODEL_SETTINGS
    )
    scores = collect_rows(models.score(catalog.cards("card_test")).select(*SCORES))
    assert models.thresholds == Thresholds(0.5, 0.5, 0.5)
    assert all(0 <= score < 0.5 for row in scores for score in row.values())


def test_the_linear_fit_is_close_to_exact_least_squares(spark, catalog):
    cards = with_card_features(catalog.cards())
    vectors = fit_card_encoding(cards).with_arrays(cards).filter("is_fraud IN (0, 1)")
    rows = collect_rows(vectors.select("scaled_features", "is_fraud"))
    inputs = np.array([[1.0, *row["scaled_features"]] for row in rows])
    labels = np.array(get_column_values(rows, "is_fraud"))
    fitted = collect_rows(fit_linear_scorer(spark, catalog.folder).orderBy("slot"))
    scores = inputs @ get_column_values(fitted, "coefficient")
    best = inputs @ np.linalg.lstsq(inputs, labels, rcond=None)[0]
    assert np.mean((scores - labels) ** 2) <= 1.02 * np.mean((best - labels) ** 2)
    assert scores.mean() == pytest.approx(labels.mean(), abs=1e-3)
    assert fitted[-1]["feature_value"] is None
    assert fitted[-1]["coefficient"] == 0


def test_staged_areas_equal_those_of_the_cut_models(spark, catalog):
    data = CardData.of(catalog.cards())
    vector = data.encoding.tree_vector()
    model = GradientBoostingLearner(trees=4, depth=3).fit(
        data.training, vector, fraud_weight=4.0
    )
    examples = data.validation.select(vector.alias("features"), "label")
    for trees, area in enumerate(
        staged_average_precision(model, examples, at_once=3), start=1
    ):
        scored = with_probability(
            examples, truncate_ensemble(spark, model, trees), "features", "score"
        )
        rows = collect_rows(scored.drop("features"))
        expected = average_precision(
            get_column_values(rows, "score"), get_column_values(rows, "label")
        )
        assert area == pytest.approx(expected)


def test_only_the_trees_up_to_the_best_round_are_saved(spark, catalog, tmp_path):
    curve = card_models.train_boosted(
        spark, catalog.path("card_train"), str(tmp_path), SMALL_MODEL_SETTINGS
    )
    last = curve[-1]
    assert last.round_no == min(
        last.best_round + SMALL_MODEL_SETTINGS.stopping.patience,
        SMALL_MODEL_SETTINGS.boosting.trees,
    )
    version = versions.current(spark, str(tmp_path), "The model")
    assert GBTClassificationModel.load(f"{version}/xgb").getNumTrees == last.best_round


@pytest.mark.parametrize(("most", "attempts"), [(300, [60, 300]), (60, [60]), (8, [8])])
def test_one_short_attempt_precedes_the_full_model(most, attempts):
    assert EarlyStopping().horizons(most) == attempts


def test_no_round_is_measured_after_the_stop():
    areas = iter([0.5, 0.4, 0.3, 0.9])
    EarlyStopping(patience=2).learning_curve(areas)
    assert list(areas) == [0.9]


def test_the_trees_depend_neither_on_cores_nor_on_input_partitions(
    spark, data_dir, monkeypatch
):
    cards = with_card_features(Catalog(spark, data_dir).cards())
    trees = []
    vector = fit_card_encoding(cards).tree_vector()
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training = TrainingSet.of(
            cards.repartition(cores), "is_fraud", CARD_FEATURES, ["row_id"]
        )
        assert training.rows.rdd.getNumPartitions() == training.partitions == 2
        model = GradientBoostingLearner(trees=3, depth=3, row_share=0.5).fit(
            training, vector, fraud_weight=8.0
        )
        scored = with_probability(
            cards.withColumn("vector", vector), model, "vector", "score"
        )
        trees.append(collect_rows(scored.select("row_id", "score")))
    compute_roc_auc(*trees)


def test_an_interrupted_save_leaves_the_old_models_whole(
    spark, folder, models, monkeypatch
):
    shorter = models.models | {"xgb": truncate_ensemble(spark, models.models["xgb"], 1)}
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Encoding, "save")
        replace(models, models=shorter).save(spark, folder)
    loaded = CardModels.load(spark, folder)
    assert loaded.models["xgb"].getNumTrees == models.metadata["boosted_trees"] > 1


def test_live_scoring_survives_a_crash_and_refuses_a_new_checkpoint(
    spark, catalog, folder, models, tmp_path
):
    def start(topic: str, table: str, schedule: StreamConfig = DRAIN):
        return scoring.score_cards(spark, topic, folder, table, schedule)

    table = run_with_crash_recovery(start, catalog.folder, "card_messages", tmp_path)
    sent = collect_rows(catalog.card_messages().select("message_id"))
    compute_roc_auc(spark.read.parquet(table).select("message_id"), sent)
    assert RunningTotals(spark, table).current()["processed"] == len(sent)
    with pytest.raises(JobError, match="another checkpoint"):
        start(
            catalog.path("card_messages"),
            table,
            StreamConfig(checkpoint=f"{tmp_path}/new"),
        )


@pytest.mark.parametrize(
    ("areas", "best_rounds"),
    [
        ([0.1, 0.2, 0.3], [1, 2, 3]),
        ([0.5, 0.5, 0.5, 0.9], [1, 1, 1]),
        ([0.1, 0.3, 0.2, 0.4, 0.4, 0.1, 0.9], [1, 2, 2, 4, 4, 4]),
    ],
)
def test_the_curve_ends_when_patience_runs_out(areas, best_rounds):
    curve = EarlyStopping(patience=2).learning_curve(areas)
    assert [step.best_round for step in curve] == best_rounds
