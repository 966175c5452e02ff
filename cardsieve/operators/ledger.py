"""Balance features for the mobile-money ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import moments
from cardsieve.functions.numbers import finite
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.frames import unpivot_features, alias_columns

LABEL = "isfraud"

# Fraud only occurs in these transaction types; the values are their feature encodings.
TYPE_CODES = {"TRANSFER": 1, "CASH_OUT": 2}

MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
SCALED_COLUMNS = (*MONEY_COLUMNS, "balance_diff_orig", "balance_diff_dest")
ERROR_COLUMNS = ("error_orig", "error_dest")

BALANCE_TOLERANCE = 0.005


def with_balance_changes(ledger_df: DataFrame) -> DataFrame:
    """Add the sender and receiver balance changes, and how much each differs from the amount."""
    amount, sender_old, sender_new, receiver_old, receiver_new = map(
        F.col, MONEY_COLUMNS
    )
    paid = sender_old - sender_new
    received = receiver_new - receiver_old
    changes = {
        "balance_diff_orig": paid,
        "balance_diff_dest": received,
        "error_orig": amount - paid,
        "error_dest": amount - received,
    }
    return ledger_df.withColumns(
        {name: finite(F.col(name)) for name in MONEY_COLUMNS}
    ).withColumns({name: finite(change) for name, change in changes.items()})


def balance_features(ledger_df: DataFrame) -> DataFrame:
    """Build unscaled features for labelled transfers and cash-outs, excluding account names."""
    filtered_df = filter_labelled(ledger_df, LABEL).filter(
        F.col("type").isin(*TYPE_CODES)
    )
    type_code = F.coalesce(
        *(F.when(F.col("type") == name, code) for name, code in TYPE_CODES.items())
    )
    return with_balance_changes(filtered_df).select(
        "row_id",
        "step",
        type_code.alias("type"),
        *SCALED_COLUMNS,
        *ERROR_COLUMNS,
        LABEL
    )


def scaled_moments(features_df: DataFrame) -> DataFrame:
    """Compute the mean and population stddev of each of ``SCALED_COLUMNS`` (0 and 1 after scaling)."""
    value = F.col("feature_value")
    agg_exprs = {
        "mean": moments.mean(value),
        "deviation": moments.population_deviation(value),
    }
    return (
        unpivot_features(features_df, SCALED_COLUMNS)
        .groupBy("feature")
        .agg(*alias_columns(agg_exprs))
    )


def standardise_features(features_df: DataFrame) -> DataFrame:
    """Convert ``SCALED_COLUMNS`` to z-scores over all rows; a constant column becomes 0."""
    feature_stats = {
        row.feature: row[1:] for row in scaled_moments(features_df).dropna().collect()
    }

    def z_score(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (F.col(name) - mean) / (stddev or 1.0)

    return features_df.withColumns({name: z_score(name) for name in feature_stats})


def type_profile(ledger_df: DataFrame) -> DataFrame:
    """Aggregate row counts, operator flags, balance mismatches and amounts by type and outcome."""
    outcome = (
        F.when(F.col(LABEL) == 1, "fraud")
        .when(F.col(LABEL) == 0, "legit")
        .otherwise("unlabelled")
    )
    agg_exprs = {
        "row_count": F.count("*"),
        "operator_flagged": F.count_if(F.col("isflaggedfraud") == 1),
        "orig_mismatches": F.count_if(F.abs("error_orig") > BALANCE_TOLERANCE),
        "dest_mismatches": F.count_if(F.abs("error_dest") > BALANCE_TOLERANCE),
        "total_amount": F.coalesce(F.sum("amount"), F.lit(0.0)),
    }
    return (
        with_balance_changes(ledger_df)
        .withColumns({"type": F.coalesce("type", F.lit("(none)")), "outcome": outcome})
        .groupBy("type", "outcome", F.col("type").isin(*TYPE_CODES).alias("kept_type"))
        .agg(*alias_columns(agg_exprs))
    )
