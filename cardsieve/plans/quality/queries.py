"""Data quality queries that check the assumptions made by the features and models."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import categories, ledger, messages, profiles
from cardsieve.plans.catalog import Catalog


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift in the card topic: expected, missing, retyped and new fields."""
    return messages.field_drift(Catalog(spark, data_dir).card_envelopes())


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's daily drift from its training mean in live card messages."""
    catalog = Catalog(spark, data_dir)
    return profiles.feature_drift(catalog.cards(), catalog.card_messages())


def category_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where training and the scoring of foreign tables put a category into different groups."""
    catalog = Catalog(spark, data_dir)
    category_map = catalog.category_map()
    return categories.compare_category_groupings(
        catalog.external(), "merchant_category", category_map
    )


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card transactions in both the training and test sets, as leakage inflates metrics."""
    catalog = Catalog(spark, data_dir)
    return profiles.overlapping_transactions(
        catalog.cards("card_train"), catalog.cards("card_test")
    )


def ledger_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fraud and balance mismatches by ledger transaction type."""
    return ledger.type_profile(Catalog(spark, data_dir).ledger())


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount quantiles by category group and fraud label to assess bucket boundaries."""
    catalog = Catalog(spark, data_dir)
    return profiles.amount_distribution(catalog.cards(), catalog.category_map())


def merchant_card_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cards used at each merchant and how many were defrauded there."""
    return profiles.merchant_card_stats(Catalog(spark, data_dir).cards())
