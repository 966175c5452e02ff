"""Build train and test tables from the mobile-money ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.operators import ledger
from cardsieve.operators.balance import Balance, class_weight
from cardsieve.operators.frames import records
from cardsieve.operators.ledger import LABEL
from cardsieve.operators.sampling import split_stratified
from cardsieve.schemas import LEDGER
from cardsieve.session import run_concurrently
from cardsieve.sinks.tables import overwrite_table
from cardsieve.sources.tables import read_table

log = logging.getLogger(__name__)

# An absolute mean z-score above this tolerance cannot be explained by rounding error.
MEAN_TOLERANCE = 1e-6


def build_features(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Overwrite ``output/train`` and ``output/test``, validate them, and return their union."""
    features_df = ledger.balance_features(
        read_table(spark, source, LEDGER, "The ledger")
    )
    class_balance, scaled_df = run_concurrently(
        spark,
        lambda: Balance.of(features_df, LABEL),
        lambda: ledger.standardise_features(features_df),
    )
    weight_col = class_weight(LABEL, class_balance.fraud_weight).alias("class_weight")
    weighted_df = scaled_df.select(*scaled_df.drop(LABEL).columns, weight_col, LABEL)
    split_df = split_stratified(weighted_df, LABEL, [["row_id"]], class_balance)
    train_df, test_df = run_concurrently(
        spark,
        lambda: overwrite_table(
            split_df.filter(F.col("split") == "train"), f"{output}/train"
        ),
        lambda: overwrite_table(
            split_df.filter(F.col("split") == "test"), f"{output}/test"
        ),
    )
    output_df = train_df.union(test_df)
    _log_validation_checks(output_df)
    return output_df


def _log_validation_checks(df: DataFrame) -> None:
    all_types_encoded, feature_stats = run_concurrently(
        df.sparkSession,
        df.filter(F.col("type").isNull()).isEmpty,
        lambda: records(ledger.scaled_moments(df)),
    )
    if not all_types_encoded:
        raise UnusableInputError("A kept ledger type has no code.")
    for stats in feature_stats:
        level = (
            logging.INFO
            if abs(stats["mean"] or 0.0) < MEAN_TOLERANCE
            else logging.WARNING
        )
        log.log(level, "Mean of scaled %(feature)s: %(mean)s", stats)
