"""Queries for class balance, train/test splits and sampling."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import balance, sampling
from cardsieve.plans.catalog import Catalog

HEAD_ROWS = 50_000
SAMPLE_ROWS = 500


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for each labelled table."""
    catalog = Catalog(spark, data_dir)
    sources = {
        "card_train": (catalog.cards("card_train"), "is_fraud"),
        "card_test": (catalog.cards("card_test"), "is_fraud"),
        "payment_history": (catalog.payments(), "is_fraud"),
        "wallet_ledger": (catalog.ledger(), "isfraud"),
    }
    balance_dfs = (
        balance.class_balance(df, label_col).select(F.lit(name).alias("source"), "*")
        for name, (df, label_col) in sources.items()
    )
    return reduce(DataFrame.union, balance_dfs)


def split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign card training records to splits that are stable across reruns, appends and resends."""
    split_df = sampling.split_by_transaction(Catalog(spark, data_dir).cards())
    return split_df.select("row_id", "trans_num", "is_fraud", "split")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled card records to a stratified split, holding out exactly 20% of each class."""
    cards_df = Catalog(spark, data_dir).cards()
    class_counts = balance.Balance.of(cards_df, "is_fraud")

    def build_label_count_col(count_fn) -> Column:
        fraud_count = count_fn(class_counts.fraud_rows)
        legit_count = count_fn(class_counts.legit_rows)
        return (
            F.when(F.col("is_fraud") == 1, fraud_count)
            .otherwise(legit_count)
            .cast("bigint")
        )

    return sampling.split_stratified(
        cards_df, "is_fraud", [["row_id"]], class_counts
    ).select(
        "row_id",
        "is_fraud",
        build_label_count_col(int).alias("label_rows"),
        build_label_count_col(sampling.held_out_rows).alias("label_test_rows"),
        "split",
    )


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual row count and fraud rate of each stratified split."""
    return balance.split_report(split_stratified(spark, data_dir), "is_fraud")


def downsample_legit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled training set of all fraud rows and a capped sample of legitimate rows."""
    cards_df = Catalog(spark, data_dir).cards().select("row_id", "is_fraud")
    sample_df = sampling.with_random_order(
        sampling.downsample_legit(cards_df, "is_fraud")
    )
    return sample_df.select("place", "row_id", "is_fraud")


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the card test set for a quick evaluation."""
    head_df = sampling.head(Catalog(spark, data_dir).cards("card_test"), HEAD_ROWS)
    input_cols = ("trans_date_trans_time", "category", "amt", "lat", "long", "is_fraud")
    return head_df.select("row_id", "place", *input_cols)


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the external dataset for a quick evaluation."""
    sample_df = sampling.sample_rows(Catalog(spark, data_dir).external(), SAMPLE_ROWS)
    return sample_df.select("place", "row_id", "txn_ref", "transaction_amount", "class")
