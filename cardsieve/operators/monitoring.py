"""Dashboard metrics for the scored table, and reconciliation against the producer's log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import verdicts
from cardsieve.functions.numbers import nan_to_null
from cardsieve.functions.times import iso_time, micros_between
from cardsieve.functions.verdicts import (
    AGREEMENT_LEVELS,
    DEPLOYED_THRESHOLDS,
    LIVE_LABEL,
    MODELS,
    Thresholds,
)
from cardsieve.operators import logs as log_lines
from cardsieve.operators.frames import alias_columns, deduplicate_by_key, stack_rows
from cardsieve.operators.ordering import (
    cut_points,
    top_rows,
    with_running_totals,
    with_value_band,
)

SCORES = tuple(f"{model}_score" for model in MODELS)
PREDICTIONS = tuple(f"{model}_prediction" for model in MODELS)
CORRECT = tuple(f"{model}_correct" for model in MODELS)

# Number of recent batches included in the live metrics and the fraud feed.
LIVE_BATCHES, FRAUD_BATCHES = 5, 10

# Dashboard counter names for rows with 0, 1, 2 and 3 fraud votes.
VOTE_COUNTERS = (
    "all_agree_legit",
    "one_model_fraud",
    "two_model_fraud",
    "all_agree_fraud",
)

DELAY_QUANTILES = {"p50_us": 0.50, "p95_us": 0.95, "p99_us": 0.99}
SEND_WINDOW_SECONDS = 10


def filter_latest_batches(scored: DataFrame, num_batches: int) -> DataFrame:
    """Keep rows with the highest ``num_batches`` batch ids. A literal bound enables scan pruning."""
    latest_batches = (
        scored.select("batch_id")
        .distinct()
        .orderBy(F.desc("batch_id"))
        .limit(num_batches)
    )
    min_batch_id = latest_batches.agg(F.min("batch_id")).first()[0]
    return scored.filter(F.col("batch_id") >= F.lit(min_batch_id))


def with_verdicts(
    scored: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Add each model's prediction and correctness, the fraud vote count and the agreement level."""
    return (
        scored.withColumns(
            verdicts.prediction_columns(thresholds)
            | verdicts.correctness_columns(thresholds)
        )
        .withColumn("fraud_votes", sum(map(F.col, PREDICTIONS)))
        .withColumn("agreement", verdicts.agreement_level(F.col("fraud_votes")))
    )


def _build_feed(
    predictions: DataFrame, columns: list[str], limit: int, total_col: str
) -> DataFrame:
    """Return the latest rows for display, breaking ties on all ``columns`` for determinism."""
    formatted = predictions.withColumns(
        {"amount": nan_to_null(F.col("amt")), "merchant_category": F.col("category")}
        | {name: F.round(nan_to_null(F.col(name)), 4) for name in SCORES}
    )
    sort_cols = dict.fromkeys(["batch_id", "trans_date_trans_time", *columns])
    latest = top_rows(
        formatted.select(*sort_cols), [F.desc(name) for name in sort_cols], limit
    )
    return latest.select(
        "place", *columns, predictions.agg(F.count("*")).scalar().alias(total_col)
    )


def fraud_feed(
    recent: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS, limit: int = 50
) -> DataFrame:
    """Return the latest rows flagged by any model, with the total flagged count."""
    flagged = with_verdicts(recent, thresholds).filter(F.col("fraud_votes") > 0)
    detail_cols = [
        "transaction_id",
        "amount",
        "merchant",
        "merchant_category",
        LIVE_LABEL,
    ]
    return _build_feed(
        flagged, [*detail_cols, *PREDICTIONS, *SCORES], limit, "total_flagged"
    )


def live_feed(
    recent: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS, limit: int = 100
) -> DataFrame:
    """Return the latest rows with each model's prediction and the total row count."""
    detail_cols = [
        "transaction_id",
        "trans_date_trans_time",
        "amount",
        "merchant",
        "category",
    ]
    columns = [*detail_cols, LIVE_LABEL, *PREDICTIONS, *SCORES, *CORRECT, "agreement"]
    return _build_feed(
        with_verdicts(recent, thresholds), columns, limit, "total_processed"
    )


def headline_figures(
    logs: DataFrame, recent: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Return one row with the producer's traffic counters and recent model agreement counts."""
    votes = F.col("fraud_votes")
    counts = {
        "total_processed": F.count("*"),
        **{
            name: F.count_if(votes == num_votes)
            for num_votes, name in enumerate(VOTE_COUNTERS)
        },
        "disagreement": F.count_if(votes.between(1, len(MODELS) - 1)),
    }
    agreement = (
        with_verdicts(recent, thresholds).agg(F.struct(*alias_columns(counts))).scalar()
    )
    traffic = log_lines.traffic_counters(logs)
    return traffic.withColumn("_votes", agreement).select(*traffic.columns, "_votes.*")


def agreement_tally(
    scored: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Count rows and actual frauds per agreement level, including levels with no rows."""

    def count_rows_and_frauds(votes: int) -> Column:
        matches_votes = F.col("fraud_votes") == votes
        return F.array(
            F.count_if(matches_votes),
            F.count_if(matches_votes & (F.col(LIVE_LABEL) == 1)),
        )

    counts = with_verdicts(scored, thresholds).agg(
        *alias_columns(
            {
                name: count_rows_and_frauds(votes)
                for votes, name in enumerate(AGREEMENT_LEVELS)
            }
        )
    )
    return counts.select(
        stack_rows(
            {
                "agreement": F.lit(name),
                "row_count": F.col(name)[0],
                "fraud_rows": F.col(name)[1],
                "is_disagreement": F.lit(0 < votes < len(MODELS)),
            }
            for votes, name in enumerate(AGREEMENT_LEVELS)
        )
    )


def batch_totals(
    scored: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Count rows, flagged rows and distinct transactions per batch, with running row totals."""
    batches = scored.groupBy("batch_id").agg(
        F.count("*").alias("processed_rows"),
        F.count_if(verdicts.fraud_votes(thresholds) > 0).alias("flagged_rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
    )
    banded = with_value_band(batches, "batch_id", cut_points(scored, "batch_id"))
    totals = {
        "total_processed": F.col("processed_rows"),
        "total_flagged": F.col("flagged_rows"),
    }
    return with_running_totals(banded, totals, ["batch_id"]).select(
        *batches.columns, *totals
    )


def send_rate(messages: DataFrame) -> DataFrame:
    """Compute card message throughput and fraud rate per ten-second window of ``received_at``."""
    sent_count = F.count("*")
    fraud_count = F.count_if(F.col(LIVE_LABEL) == 1)
    metrics = {
        "sent": sent_count,
        "fraud_sent": fraud_count,
        "fraud_pct": 100 * fraud_count / sent_count,
        "per_second": sent_count / SEND_WINDOW_SECONDS,
    }
    windows = messages.groupBy(
        F.window("received_at", f"{SEND_WINDOW_SECONDS} seconds")
    )
    window_start = F.col("window.start").alias("window_start")
    return windows.agg(*alias_columns(metrics)).select(window_start, *metrics)


def score_updates(scored: DataFrame) -> DataFrame:
    """Project scored rows to the latest-scores table schema, with ``times_scored`` set to 1."""
    return scored.select(
        "transaction_id",
        "batch_id",
        "prediction_timestamp",
        *alias_columns({name: nan_to_null(F.col(name)) for name in SCORES}),
        F.lit(1).cast("bigint").alias("times_scored"),
    )


def latest_scores(updates: DataFrame) -> DataFrame:
    """Return the latest scores for each transaction.

    The sort key defines a total order, so the result is independent of arrival order.
    """
    sort_key = F.struct("prediction_timestamp", "batch_id", *reversed(SCORES))
    return deduplicate_by_key(
        updates, ["transaction_id"], F.max_by, sort_key, ["times_scored"]
    )


def _delivery_stats(logs: DataFrame, scored: DataFrame) -> DataFrame:
    """Return sent and scored counts and their earliest timestamps per transaction.

    Uses a union instead of a join, so only one shuffle is needed.
    """
    sent_events = log_lines.parse_sent_transactions(logs).select(
        "transaction_id",
        F.lit(True).alias("sent"),
        iso_time(F.col("stamp")).alias("sent_at"),
    )
    scored_events = scored.select(
        "transaction_id", F.lit(False).alias("sent"), "prediction_timestamp"
    )
    return (
        sent_events.unionByName(scored_events, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.count_if("sent").alias("sent_count"),
            F.count_if(~F.col("sent")).alias("scored_count"),
            F.min("sent_at").alias("sent_at"),
            F.min("prediction_timestamp").alias("scored_at"),
        )
    )


def delivery_mismatches(logs: DataFrame, scored: DataFrame) -> DataFrame:
    """Return transactions whose sent and scored counts differ."""
    sent_count = F.col("sent_count")
    scored_count = F.col("scored_count")
    status = (
        F.when(scored_count == 0, "lost")
        .when(sent_count == 0, "unlogged")
        .when(scored_count > sent_count, "scored_more")
        .otherwise("scored_less")
    )
    mismatches = _delivery_stats(logs, scored).filter(sent_count != scored_count)
    return mismatches.select(
        "transaction_id", sent_count, scored_count, status.alias("status")
    )


def scoring_delays(
    logs: DataFrame, scored: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute the exact maximum and approximate quantiles of first-score latency per send date."""
    delay = micros_between(F.col("sent_at"), F.col("scored_at"))
    quantiles = F.percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    return (
        _delivery_stats(logs, scored)
        .select(F.col("sent_at").cast("date").alias("sent_date"), delay.alias("delay"))
        .dropna()
        .groupBy("sent_date")
        .agg(
            F.count("*").alias("transactions"),
            F.max("delay").alias("max_delay_us"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
