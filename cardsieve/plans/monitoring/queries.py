"""Dashboard queries over the scored table and the service logs."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.verdicts import LIVE_LABEL
from cardsieve.operators import logs, monitoring
from cardsieve.operators.monitoring import (
    CORRECT,
    FRAUD_BATCHES,
    LIVE_BATCHES,
    PREDICTIONS,
)
from cardsieve.plans.catalog import Catalog


def monitor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics: total logged traffic and model agreement in the latest batches."""
    catalog = Catalog(spark, data_dir)
    return monitoring.headline_figures(
        catalog.logs(), catalog.newest_scored(LIVE_BATCHES)
    )


def fraud_caught_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 transactions flagged by any model."""
    return monitoring.fraud_feed(Catalog(spark, data_dir).newest_scored(FRAUD_BATCHES))


def live_prediction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 scored transactions with all three predictions."""
    return monitoring.live_feed(Catalog(spark, data_dir).newest_scored(LIVE_BATCHES))


def score_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three predictions, correctness flags and model agreement for each scored row."""
    predictions_df = monitoring.with_verdicts(Catalog(spark, data_dir).scored())
    prediction_cols = (*PREDICTIONS, *CORRECT, "agreement")
    return predictions_df.select(
        "transaction_id", "batch_id", LIVE_LABEL, *prediction_cols
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and flagged rows per scoring batch, with running totals."""
    return monitoring.batch_totals(Catalog(spark, data_dir).scored())


def parse_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines, extracting the label, ID and amount of each sent transaction."""
    return logs.parse_lines(Catalog(spark, data_dir).logs())


def service_log_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 80 log lines for each service, excluding noise."""
    return logs.tail_by_service(Catalog(spark, data_dir).logs())


def recently_sent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 transactions that the producer logged as sent."""
    return logs.latest_sent_transactions(Catalog(spark, data_dir).logs())


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that were lost, duplicated or scored without being logged."""
    catalog = Catalog(spark, data_dir)
    return monitoring.delivery_mismatches(catalog.logs(), catalog.scored())


def scoring_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the latency between sending and scoring a transaction."""
    catalog = Catalog(spark, data_dir)
    return monitoring.scoring_delays(catalog.logs(), catalog.scored())
