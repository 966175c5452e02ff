"""Build the JSON reports served by the dashboard."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.errors import JobError, MissingInputError
from cardsieve.functions.rates import CONFUSION_COUNTS, STANDARD_RATES
from cardsieve.functions.verdicts import DEPLOYED_THRESHOLDS, MODELS, Thresholds
from cardsieve.operators import evaluation, logs, monitoring
from cardsieve.operators.frames import create_small_frame, records
from cardsieve.schemas import LONG, NUMBER, SCORED, TEXT, build_schema
from cardsieve.sources import files, tables

log = logging.getLogger(__name__)

COMPARISON_FILE = "model_comparison.json"

# Maximum log tail lines in the dashboard document, across all services. Truncation is flagged.
MAX_TAIL_LINES = 8000

_TEST_SIZE_COLUMNS = ("test_rows", "test_fraud_rows")
_COMPARISON_SCHEMA = build_schema(
    model=TEXT,
    **dict.fromkeys(_TEST_SIZE_COLUMNS, LONG),
    threshold=NUMBER,
    **dict.fromkeys(CONFUSION_COUNTS, LONG),
    **dict.fromkeys([*STANDARD_RATES, *evaluation.AUC_METRICS], NUMBER),
)


def write_comparison(spark: SparkSession, path: str, metrics: list[dict]) -> None:
    """Overwrite the comparison report with the rows from ``evaluation.model_metrics``."""

    def build_section(row: dict) -> dict:
        section = {
            k: v
            for k, v in row.items()
            if k not in ("model", *_TEST_SIZE_COLUMNS, *CONFUSION_COUNTS)
        }
        return section | {
            "confusion_matrix": {column: row[column] for column in CONFUSION_COUNTS}
        }

    metrics_by_model = {row["model"]: row for row in metrics}
    report = {column: metrics[0][column] for column in _TEST_SIZE_COLUMNS}
    report["models"] = {
        model: build_section(metrics_by_model[model]) for model in MODELS
    }
    files.write_document(spark, path, report)
    log.info("Wrote the model comparison to %s: %s", path, report)


def read_comparison(
    spark: SparkSession, report: str, model: str | None = None
) -> DataFrame:
    """Read the saved test set metrics for one model or all three, without rescoring."""
    if model not in (None, *MODELS):
        raise JobError(f"No model is named {model!r}. There are: {', '.join(MODELS)}")
    try:
        files.require_path(spark, report, "The report")
        content = files.read_json(spark, report)
        sections = {
            name: content["models"][name] for name in ([model] if model else MODELS)
        }
        test_sizes = {column: content[column] for column in _TEST_SIZE_COLUMNS}
        rows = [
            s | s["confusion_matrix"] | test_sizes | {"model": m}
            for m, s in sections.items()
        ]
    except (MissingInputError, ValueError, KeyError, TypeError) as error:
        message = (
            f"There is no readable comparison at {report}; run the evaluation first."
        )
        raise MissingInputError(message) from error
    timing_schema = build_schema(training_seconds=NUMBER, scoring_seconds=NUMBER)
    fraud_pct = F.try_divide(
        100 * F.col("test_fraud_rows").cast("decimal(19, 0)"), "test_rows"
    )
    return create_small_frame(
        spark, rows, StructType([*_COMPARISON_SCHEMA, *timing_schema])
    ).select(
        *_COMPARISON_SCHEMA.names,
        F.coalesce(F.round(fraud_pct, 4).cast("double"), F.lit(0.0)).alias(
            "test_fraud_pct"
        ),
        F.round(100 * F.col("recall"), 2).alias("fraud_catch_rate"),
        F.coalesce("training_seconds", F.lit(0.0)).alias("training_time"),
        F.coalesce("scoring_seconds", F.lit(0.0)).alias("inference_time"),
    )


def compare_stored_scores(
    spark: SparkSession,
    scored: str,
    report: str,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
) -> DataFrame:
    """Write the comparison report for a scored table, and return it as a matrix of metrics."""
    metrics_df = evaluation.model_metrics(
        tables.read_table(spark, scored, SCORED), thresholds
    )
    rows = records(metrics_df)
    write_comparison(spark, report, rows)
    return evaluation.comparison_matrix(
        create_small_frame(spark, rows, metrics_df.schema)
    )


def refresh_dashboard(
    spark: SparkSession,
    log_source: tables.LineSource,
    scored: str,
    document: str,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
    comparison: str | None = None,
) -> None:
    """Overwrite the dashboard document with summary metrics, live feeds and the model comparison.

    ``comparison`` defaults to ``model_comparison.json`` in the same folder as ``document``.
    """
    log_lines_df = tables.read_log_lines(spark, log_source)
    fraud_window_df = tables.read_latest_scores(spark, scored, monitoring.FRAUD_BATCHES)
    live_window_df = monitoring.filter_latest_batches(
        fraud_window_df, monitoring.LIVE_BATCHES
    )
    feeds = {
        "fraud_caught": monitoring.fraud_feed(fraud_window_df, thresholds),
        "live_predictions": monitoring.live_feed(live_window_df, thresholds),
        "recently_sent": logs.latest_sent_transactions(log_lines_df),
    }
    content = records(
        monitoring.headline_figures(log_lines_df, live_window_df, thresholds)
    )[0]
    content |= {
        name: records(feed_df.orderBy("place")) for name, feed_df in feeds.items()
    }
    log_tails = records(
        logs.tail_by_service(log_lines_df)
        .orderBy("service", "place")
        .limit(MAX_TAIL_LINES + 1)
    )
    content |= {
        "log_tails": log_tails[:MAX_TAIL_LINES],
        "more_log_tails": len(log_tails) > MAX_TAIL_LINES,
    }
    try:
        report_path = comparison or posixpath.join(
            posixpath.dirname(document), COMPARISON_FILE
        )
        content["model_comparison"] = records(read_comparison(spark, report_path))
    except MissingInputError as error:
        log.warning("%s", error)
        content |= {"model_comparison": [], "notice": str(error)}
    files.write_document(spark, document, content)
