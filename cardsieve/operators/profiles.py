"""Profile the training data and measure drift in live traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import risk
from cardsieve.functions.moments import sample_deviation
from cardsieve.functions.numbers import finite
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.categories import DEFAULT_GROUP, with_category_group
from cardsieve.operators.features import (
    CARD_CATEGORICAL,
    CARD_NUMERIC,
    with_card_defaults,
    with_card_features,
)
from cardsieve.operators.frames import unpivot_features, alias_columns

AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95, "p99": 0.99}
VALUE_KEY = ["feature", "feature_value"]


def bucket_indexes(payments: DataFrame) -> DataFrame:
    """Return each observed amount bucket with its alphabetical index, ordinal index and counts."""
    amount = finite(F.col("amount"))
    buckets = (
        payments.filter(amount.isNotNull())
        .groupBy(
            risk.amount_bucket(amount).alias("amount_bucket"),
            risk.amount_bucket_index(amount).alias("ordinal_index"),
        )
        .agg(
            F.count("*").alias("row_count"), F.count_if("is_fraud").alias("fraud_rows")
        )
    )
    alphabet_index = F.row_number().over(Window.orderBy("amount_bucket")) - 1
    return buckets.limit(len(risk.AMOUNT_BUCKETS)).select(
        "amount_bucket", alphabet_index.alias("alphabet_index"), *buckets.columns[1:]
    )


def amount_distribution(
    cards: DataFrame, category_map: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Summarize amounts per category group and label: count, min, max and approximate quantiles."""
    valid_cards = filter_labelled(cards, "is_fraud").filter(
        finite(F.col("amt")).isNotNull()
    )
    quantiles = F.percentile_approx("amt", list(AMOUNT_QUANTILES.values()), accuracy)
    return (
        with_category_group(valid_cards, category_map)
        .fillna({"merchant_category": DEFAULT_GROUP})
        .groupBy("merchant_category", "is_fraud")
        .agg(
            F.count("*").alias("row_count"),
            F.min("amt").alias("min_amount"),
            F.max("amt").alias("max_amount"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(AMOUNT_QUANTILES)
            ),
        )
    )


def merchant_card_stats(cards: DataFrame) -> DataFrame:
    """Count rows, frauds, distinct cards and distinct defrauded cards per merchant.

    Pre-aggregating by merchant and card spreads a skewed merchant across all tasks. It is exact,
    and cheaper than a sketch per merchant: most merchants have so few cards in any one task that
    their sketches would be larger than their rows.
    """
    card_hash = F.when(F.col("cc_num") != "", F.xxhash64("cc_num")).alias("card")
    merchant_cards = (
        cards.filter(F.col("merchant").isNotNull())
        .groupBy("merchant", card_hash)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        )
    )
    return merchant_cards.groupBy("merchant").agg(
        F.sum("rows").alias("row_count"),
        F.sum("frauds").alias("fraud_rows"),
        F.count("card").alias("cards"),
        F.count(F.when(F.col("frauds") > 0, F.col("card"))).alias("defrauded_cards"),
    )


def overlapping_transactions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return transactions present in both the train and test sets, flagging label conflicts."""
    combined = train.select(
        "trans_num", "is_fraud", F.lit(True).alias("in_train")
    ).union(test.select("trans_num", "is_fraud", F.lit(False)))
    label = F.col("is_fraud")
    return (
        combined.filter(F.col("trans_num") != "")
        .groupBy("trans_num")
        .agg(
            F.count_if("in_train").alias("train_rows"),
            F.count_if(~F.col("in_train")).alias("test_rows"),
            ((F.count_if(label == 0) > 0) & (F.count_if(label == 1) > 0)).alias(
                "label_conflict"
            ),
        )
        .filter((F.col("train_rows") > 0) & (F.col("test_rows") > 0))
    )


def known_values(cards: DataFrame) -> DataFrame:
    """Return the distinct categories, genders and states in the training data."""
    return unpivot_features(with_card_defaults(cards), CARD_CATEGORICAL).distinct()


def live_values(messages: DataFrame) -> DataFrame:
    """Return message counts and first and last seen times for each category, gender and state."""
    values = unpivot_features(
        with_card_defaults(messages), CARD_CATEGORICAL, "received_at"
    )
    return values.groupBy(*VALUE_KEY).agg(
        F.count("*").alias("message_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def feature_drift(train: DataFrame, messages: DataFrame) -> DataFrame:
    """Measure the drift of the live mean from the training mean per day and numeric feature.

    ``shift`` is in training standard deviations. Both sides are aggregated before the join,
    which reduces the training side to one row per feature.
    """
    value = F.col("feature_value")
    row_count = F.count("*")
    train_stats = (
        unpivot_features(with_card_features(train), CARD_NUMERIC)
        .groupBy("feature")
        .agg(
            F.avg(value).alias("train_mean"),
            sample_deviation(value).alias("train_deviation"),
        )
    )
    dated_messages = messages.withColumn(
        "received_date", F.col("received_at").cast("date")
    )
    metrics = {
        "live_rows": row_count,
        "live_missing": row_count - F.count(value),
        "live_mean": F.avg(value),
    }
    live_stats = (
        unpivot_features(
            with_card_features(dated_messages), CARD_NUMERIC, "received_date"
        )
        .groupBy("received_date", "feature")
        .agg(*alias_columns(metrics))
    )
    shift = F.try_divide(
        F.col("live_mean") - F.col("train_mean"), F.col("train_deviation")
    )
    joined = live_stats.join(F.broadcast(train_stats), "feature")
    return joined.select(
        *live_stats.columns, *train_stats.columns[1:], shift.alias("shift")
    )
