"""Training, evaluation and batch scoring jobs for the three card models."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import verdicts
from cardsieve.functions.verdicts import MODELS
from cardsieve.jobs.reports import write_comparison
from cardsieve.models import versions
from cardsieve.models.card_models import (
    LABEL,
    CardData,
    CardModels,
    CardTrainingConfig,
    timed,
)
from cardsieve.models.early_stopping import BoostingRound
from cardsieve.models.encoding import Encoding, fit_card_encoding
from cardsieve.models.learners import LinearLearner, TrainingSet
from cardsieve.operators import evaluation
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.features import CARD_FEATURES, with_card_features
from cardsieve.operators.frames import collection_literal, create_small_frame, records
from cardsieve.operators.monitoring import SCORES
from cardsieve.operators.thresholds import CALIBRATED_MODELS, GRID
from cardsieve.schemas import INT, LONG, NUMBER, TEXT, build_schema
from cardsieve.session import stored
from cardsieve.sinks.tables import create_table, overwrite_table
from cardsieve.sources.tables import read_cards

log = logging.getLogger(__name__)

TRAINING_INPUT = "The training table"
WARM_UP_FRACTION = 0.1

_COEFFICIENT_SCHEMA = build_schema(
    slot=INT, feature=TEXT, feature_value=TEXT, coefficient=NUMBER
)
_LATENCY_SCHEMA = build_schema(
    place=INT,
    model=TEXT,
    scored_rows=LONG,
    seconds=NUMBER,
    ms_per_row=NUMBER,
    rows_per_second=NUMBER,
)


def train(
    spark: SparkSession,
    cards: str,
    model_folder: str,
    settings: CardTrainingConfig = CardTrainingConfig(),
) -> CardModels:
    """Train and calibrate the three models, and save them with their encoding and metadata."""
    models = CardModels.fit(read_cards(spark, cards, TRAINING_INPUT), settings)
    models.save(spark, model_folder)
    log.info("Saved the card models in %s: %s", model_folder, models.metadata)
    for model in CALIBRATED_MODELS:
        if models.thresholds.of(model) in (GRID[0], GRID[-1]):
            log.warning(
                "The %s threshold is at an end of the grid; the best may lie beyond",
                model,
            )
    return models


def _materialize_features(cards: DataFrame) -> DataFrame:
    """Materialize features up front so that scoring times exclude feature computation."""
    features_df = with_card_features(cards).select(
        F.col(LABEL).alias("label"), *CARD_FEATURES
    )
    return stored(features_df, "features")


def _score_with_model(
    model: str, models: CardModels, features_df: DataFrame
) -> DataFrame:
    return models.score_features(features_df, [model]).select(
        F.lit(model).alias("model"), F.col(f"{model}_score").alias("score"), "label"
    )


def _score_and_time_models(
    models: CardModels, cards: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return materialized (model, score, label) rows and each model's scoring time in seconds."""
    features_df = _materialize_features(cards)
    scores_by_model = {}
    scoring_seconds = {}
    for model in MODELS:
        scores_df = _score_with_model(model, models, features_df)
        scores_by_model[model], scoring_seconds[model] = timed(
            partial(stored, scores_df, "scores")
        )
    return reduce(DataFrame.union, scores_by_model.values()), scoring_seconds


def evaluate(
    spark: SparkSession, cards: str, model_folder: str, report: str
) -> DataFrame:
    """Evaluate the saved models on a holdout set, write the JSON report and return the metrics."""
    models = CardModels.load(spark, model_folder)
    holdout_df = filter_labelled(read_cards(spark, cards, "The held-out table"), LABEL)
    scores_df, scoring_seconds = _score_and_time_models(models, holdout_df)
    metrics_df = evaluation.long_model_metrics(scores_df, models.thresholds)
    report_rows = [
        row
        | {
            "threshold": models.thresholds.of(row["model"]),
            "training_seconds": models.metadata.get("training_seconds", {}).get(
                row["model"]
            ),
            "scoring_seconds": round(scoring_seconds[row["model"]], 2),
        }
        for row in records(metrics_df)
    ]
    write_comparison(spark, report, report_rows)
    return create_small_frame(
        spark, report_rows, metrics_df.withColumn("threshold", F.lit(0.0)).schema
    )


def measure_latency(spark: SparkSession, cards: str, model_folder: str) -> DataFrame:
    """Measure each saved model's scoring latency on a card table and rank them fastest first."""
    models = CardModels.load(spark, model_folder)
    features_df = _materialize_features(read_cards(spark, cards))
    scoring_seconds = {}
    for model in MODELS:
        # The first pass warms up the generated code; the second is timed. Both use the noop sink.
        for input_df in (features_df.sample(WARM_UP_FRACTION, seed=0), features_df):
            noop_writer = (
                _score_with_model(model, models, input_df)
                .write.format("noop")
                .mode("overwrite")
            )
            _, scoring_seconds[model] = timed(noop_writer.save)
    row_count = features_df.count()
    ranking = [
        {
            "place": rank,
            "model": model,
            "scored_rows": row_count,
            "seconds": scoring_seconds[model],
            "ms_per_row": (
                1000 * scoring_seconds[model] / row_count if row_count else None
            ),
            "rows_per_second": row_count / scoring_seconds[model],
        }
        for rank, model in enumerate(sorted(MODELS, key=scoring_seconds.get), start=1)
    ]
    log.info("Scoring times: %s", ranking)
    return create_small_frame(spark, ranking, _LATENCY_SCHEMA)


def backfill(
    spark: SparkSession, cards: str, model_folder: str, output: str
) -> DataFrame:
    """Score a card table with the saved models and write scores and predictions to a new table."""
    models = CardModels.load(spark, model_folder)
    prediction_cols = verdicts.prediction_columns(models.thresholds)
    scored_df = models.score(read_cards(spark, cards)).withColumns(prediction_cols)
    output_cols = ("row_id", "trans_num", LABEL, *SCORES, *prediction_cols)
    return create_table(scored_df.select(*output_cols), output)


def fit_encoding(spark: SparkSession, cards: str, model_folder: str) -> Encoding:
    """Fit the card encoding on all rows of a table, labelled or not, and save it."""
    encoding = fit_card_encoding(
        with_card_features(read_cards(spark, cards, TRAINING_INPUT))
    )
    with versions.new_version(spark, model_folder) as version_dir:
        encoding.save(spark, version_dir)
    log.info("Saved an encoding of %d slots in %s", encoding.width, model_folder)
    return encoding


def stage_vectors(
    spark: SparkSession, cards: str, model_folder: str, output: str
) -> DataFrame:
    """Overwrite a table with raw and scaled feature vectors, stored as arrays for portability."""
    encoding = Encoding.load(
        spark, versions.current(spark, model_folder, "The fitted encoding")
    )
    vectors_df = encoding.with_arrays(with_card_features(read_cards(spark, cards)))
    return overwrite_table(
        vectors_df.select("row_id", "features", "scaled_features", LABEL), output
    )


def train_linear(
    spark: SparkSession,
    cards: str,
    model_folder: str,
    linear: LinearLearner = LinearLearner(),
) -> DataFrame:
    """Fit and save only the linear baseline, and return its intercept and coefficients."""
    features_df = with_card_features(read_cards(spark, cards, TRAINING_INPUT))
    encoding = fit_card_encoding(features_df)
    model = linear.fit(
        TrainingSet.as_stored(features_df, LABEL, CARD_FEATURES), encoding
    )
    with versions.new_version(spark, model_folder) as version_dir:
        model.save(f"{version_dir}/lr")
        encoding.save(spark, version_dir)
    fitted_coefficients = model.coefficients.toArray().tolist()
    coefficients, intercept = encoding.for_scaled_slots(
        fitted_coefficients, model.intercept
    )
    intercept_row = {"slot": -1, "feature": "intercept", "coefficient": intercept}
    coefficient = F.get(collection_literal(coefficients, "array<double>"), "slot")
    coefficients_df = encoding.describe(spark).select(
        "slot", "feature", "feature_value", coefficient
    )
    return create_small_frame(spark, [intercept_row], _COEFFICIENT_SCHEMA).union(
        coefficients_df
    )


def train_boosted(
    spark: SparkSession,
    cards: str,
    model_folder: str,
    settings: CardTrainingConfig = CardTrainingConfig(),
) -> list[BoostingRound]:
    """Fit and save only the gradient-boosted card model, and return its learning curve."""
    training_data = CardData.of(read_cards(spark, cards, TRAINING_INPUT))
    model, learning_curve = training_data.boost(settings)
    with versions.new_version(spark, model_folder) as version_dir:
        model.save(f"{version_dir}/xgb")
        training_data.encoding.save(spark, version_dir)
    log.info(
        "Stopped after %d trees and kept %d", len(learning_curve), model.getNumTrees
    )
    return learning_curve
