"""Queries that derive features and encode them as model inputs."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import card_models, ledger
from cardsieve.models.encoding import fit_boosted_encoding, fit_forest_encoding
from cardsieve.operators import categories, features, profiles
from cardsieve.operators.features import (
    CARD_CATEGORICAL,
    CARD_FEATURES,
    PAYMENT_FEATURES,
)
from cardsieve.plans.catalog import Catalog
from cardsieve.session import work_folder


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 18 features for each card training record, excluding cardholder identifiers."""
    cards_df = features.with_card_features(Catalog(spark, data_dir).cards())
    return cards_df.select("row_id", *CARD_FEATURES, "is_fraud")


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the eight features for each stored payment."""
    payments_df = features.with_payment_features(Catalog(spark, data_dir).payments())
    return payments_df.select("transaction_id", *PAYMENT_FEATURES, "label")


def card_flat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each card training record to the eight payment features."""
    catalog = Catalog(spark, data_dir)
    return features.map_cards_to_payment_features(
        catalog.cards(), catalog.category_map()
    )


def external_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the external dataset to the eight payment features, resolving columns by name."""
    return features.map_external_to_payment_features(
        Catalog(spark, data_dir).external()
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index category, gender and state values by descending frequency."""
    cards_df = features.with_card_defaults(Catalog(spark, data_dir).cards())
    return categories.build_frequency_index(cards_df, CARD_CATEGORICAL)


def bucket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount bucket's alphabetical and ordinal index, with row and fraud counts."""
    return profiles.bucket_indexes(Catalog(spark, data_dir).payments())


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mean and standard deviation of each card feature vector element."""
    train_path = Catalog(spark, data_dir).path("card_train")
    return card_models.fit_encoding(
        spark, train_path, work_folder(spark, "encoding")
    ).describe(spark)


def stage_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw and scaled vectors for the card test set, fitting the encoding on training data."""
    catalog = Catalog(spark, data_dir)
    output_dir = work_folder(spark, "vectors")
    card_models.fit_encoding(spark, catalog.path("card_train"), output_dir)
    return card_models.stage_vectors(
        spark, catalog.path("card_test"), output_dir, f"{output_dir}/table"
    )


def payment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the random forest feature vector for each complete payment."""
    complete_df = features.filter_complete_payments(Catalog(spark, data_dir).payments())
    features_df = features.with_payment_features(complete_df)
    encoding = fit_forest_encoding(features_df)
    vectors_df = encoding.with_columns(
        features_df, {"features": encoding.array(scaled=True)}
    )
    return vectors_df.select("transaction_id", "label", "features")


def flat_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted payment model's feature vector for each card test record."""
    catalog = Catalog(spark, data_dir)
    category_map = catalog.category_map()
    encoding = fit_boosted_encoding(
        features.map_cards_to_payment_features(catalog.cards(), category_map)
    )
    test_df = features.map_cards_to_payment_features(
        catalog.cards("card_test"), category_map
    )
    vectors_df = encoding.with_columns(
        test_df, {"features": encoding.array(scaled=True)}
    )
    return vectors_df.select("row_id", "label", "features")


def ledger_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return scaled, weighted and split balance features for transfers and cash-outs."""
    source_path = Catalog(spark, data_dir).path("wallet_ledger")
    return ledger.build_features(spark, source_path, work_folder(spark, "ledger"))
