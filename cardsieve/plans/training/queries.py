"""Queries for model training and inference.

Training queries always retrain and save the model for the current Spark application. Inference
queries load the saved model, training it first only if none exists for the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.rates import CONFUSION_COUNTS, STANDARD_RATES
from cardsieve.jobs import card_models, end_to_end, payment_models, reports
from cardsieve.models import versions
from cardsieve.models.card_models import CardModels, split_cards
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators.evaluation import AUC_METRICS
from cardsieve.operators.frames import create_small_frame
from cardsieve.operators.monitoring import SCORES
from cardsieve.plans.catalog import Catalog
from cardsieve.plans.ingest.queries import CARD_RUN_TIME, PAYMENT_RUN_TIME
from cardsieve.schemas import FLAG, INT, NUMBER, TEXT, build_schema
from cardsieve.session import work_folder
from cardsieve.sources import files

IMPORTANT_FEATURES = 8

_PAYMENT_SCORES = ("transaction_id", "label", "split", "score", "prediction")


def _card_model_folder(catalog: Catalog) -> str:
    return catalog.model_folder("cards", "card_train")


def _payment_model_folder(catalog: Catalog) -> str:
    return catalog.model_folder("payments", "payment_history")


def _flat_model_folder(catalog: Catalog) -> str:
    return catalog.model_folder("cards-as-payments", "card_train", "category_map")


def _comparison_report_path(catalog: Catalog) -> str:
    return f"{catalog.model_folder('report', 'card_train', 'card_test')}/{reports.COMPARISON_FILE}"


def _train_cards(catalog: Catalog) -> CardModels:
    return card_models.train(
        catalog.spark, catalog.path("card_train"), _card_model_folder(catalog)
    )


def _train_payments(catalog: Catalog) -> payment_models.TrainingResult:
    payments_path = catalog.path("payment_history")
    return payment_models.train_boosted(
        catalog.spark, payments_path, _payment_model_folder(catalog)
    )


def _train_flat(
    catalog: Catalog, held_out: str | None
) -> payment_models.TrainingResult:
    train_path = catalog.path("card_train")
    category_map_path = catalog.path("category_map")
    model_dir = _flat_model_folder(catalog)
    return payment_models.train_boosted_on_cards(
        catalog.spark, train_path, held_out, model_dir, category_map_path
    )


def saved_card_models(catalog: Catalog) -> str:
    """Return the directory of the three card models, training them if needed."""
    model_dir = _card_model_folder(catalog)
    if not versions.is_saved(catalog.spark, model_dir):
        _train_cards(catalog)
    return model_dir


def saved_payment_model(catalog: Catalog) -> str:
    """The folder of the boosted model of stored payments."""
    model_dir = _payment_model_folder(catalog)
    if not versions.is_saved(catalog.spark, model_dir):
        _train_payments(catalog)
    return model_dir


def saved_flat_model(catalog: Catalog) -> str:
    """Return the flat boosted model's directory, training it if needed.

    The model is trained on card records mapped to payment features.
    """
    model_dir = _flat_model_folder(catalog)
    if not versions.is_saved(catalog.spark, model_dir):
        _train_flat(catalog, held_out=None)
    return model_dir


def train_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three card models and return each labelled row's split, scores and thresholds."""
    catalog = Catalog(spark, data_dir)
    models = _train_cards(catalog)
    return models.score(split_cards(catalog.cards())).select(
        "row_id",
        "is_fraud",
        "split",
        *SCORES,
        F.lit(models.thresholds.lr).alias("lr_threshold"),
        F.lit(models.thresholds.xgb).alias("xgb_threshold"),
    )


def evaluate_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved card model on the test set."""
    catalog = Catalog(spark, data_dir)
    model_dir = saved_card_models(catalog)
    report_path = _comparison_report_path(catalog)
    metrics_df = card_models.evaluate(
        spark, catalog.path("card_test"), model_dir, report_path
    )
    count_cols = ("test_rows", "test_fraud_rows")
    return metrics_df.select(
        "model",
        *count_cols,
        "threshold",
        *CONFUSION_COUNTS,
        *STANDARD_RATES,
        *AUC_METRICS,
    )


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest evaluation report in dashboard format, with training and scoring times."""
    report_path = _comparison_report_path(Catalog(spark, data_dir))
    if not files.exists(spark, report_path):
        evaluate_three_models(spark, data_dir)
    return reports.read_comparison(spark, report_path)


def score_held_out_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved card models' scores and predictions for each test record."""
    catalog = Catalog(spark, data_dir)
    table_path = work_folder(spark, "scores")
    return card_models.backfill(
        spark, catalog.path("card_test"), saved_card_models(catalog), table_path
    )


def inference_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved card models by inference latency on the test set."""
    catalog = Catalog(spark, data_dir)
    return card_models.measure_latency(
        spark, catalog.path("card_test"), saved_card_models(catalog)
    )


def fit_linear_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear baseline on card feature vectors and return its intercept and coefficients."""
    train_path = Catalog(spark, data_dir).path("card_train")
    return card_models.train_linear(spark, train_path, work_folder(spark, "linear"))


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted card model and return its validation curve, flagging the retained trees."""
    train_path = Catalog(spark, data_dir).path("card_train")
    curve = card_models.train_boosted(spark, train_path, work_folder(spark, "boosted"))
    rows = [
        point._asdict() | {"kept": point.round_no <= curve[-1].best_round}
        for point in curve
    ]
    schema = build_schema(
        round_no=INT, validation_pr_auc=NUMBER, best_round=INT, kept=FLAG
    )
    return create_small_frame(spark, rows, schema)


def train_forest_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each complete, labelled payment's split and prediction."""
    payments_path = Catalog(spark, data_dir).path("payment_history")
    result = payment_models.train_forest(
        spark, payments_path, work_folder(spark, "forest")
    )
    return result.scored.select(*_PAYMENT_SCORES)


def train_boosted_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted model and return each labelled payment's split and prediction."""
    return _train_payments(Catalog(spark, data_dir)).scored.select(*_PAYMENT_SCORES)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inputs that matter most to the saved boosted model of stored payments."""
    model = PaymentModel.load(spark, saved_payment_model(Catalog(spark, data_dir)))
    top_features = model.top_features(IMPORTANT_FEATURES)
    rows = [
        {"place": rank, "feature": name, "importance": importance}
        for rank, (name, importance) in enumerate(top_features, start=1)
    ]
    return create_small_frame(
        spark, rows, build_schema(place=INT, feature=TEXT, importance=NUMBER)
    )


def train_boosted_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted model on the eight payment features and score the card test set."""
    catalog = Catalog(spark, data_dir)
    result = _train_flat(catalog, catalog.path("card_test"))
    return result.scored.select("row_id", "label", "score", "prediction")


def score_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the external dataset with the saved eight-feature card model."""
    catalog = Catalog(spark, data_dir)
    table_path = work_folder(spark, "scores")
    model_dir = saved_flat_model(catalog)
    return payment_models.score_foreign_table(
        spark, catalog.path("external_txns"), model_dir, table_path
    )[0]


def files_to_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full card pipeline from raw lines and return live scores for the test set."""
    lines_path = Catalog(spark, data_dir).path("card_csv_lines")
    predictions_df = end_to_end.run(
        spark, lines_path, work_folder(spark, "system"), CARD_RUN_TIME
    )
    return predictions_df.withColumnRenamed("message_id", "line_id").select(
        "line_id",
        "transaction_id",
        "amt",
        "actual_is_fraud",
        *SCORES,
        "fraud_votes",
        "agreement",
    )


def files_to_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full payment pipeline from raw lines and return live predictions for the test set."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "payment-system")
    lines_path = catalog.path("card_csv_lines")
    category_map_path = catalog.path("category_map")
    scores_df = end_to_end.run_payments(
        spark, lines_path, output_dir, PAYMENT_RUN_TIME, category_map_path
    )
    return scores_df.withColumnRenamed("message_id", "line_id")
