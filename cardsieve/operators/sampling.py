"""Deterministic splits and samples.

Randomness comes from hashing a seed with a row's key columns, never from ``rand()``. Task retries,
reruns and different file layouts therefore select the same rows, and no split needs a shuffle.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.balance import Balance, filter_labelled
from cardsieve.operators.ordering import (
    lowest_keys_condition,
    lowest_rows,
    with_hash_band,
    with_running_totals,
)

log = logging.getLogger(__name__)

SEED = 42
HELD_OUT_SHARE = 0.2

# Caps on legit rows in a training sample: an absolute count and a percentage of all input rows.
MAX_LEGIT_ROWS = 120_000
MAX_LEGIT_PERCENT = 15


def sampling_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash of ``key_cols``. Different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *key_cols)


def split_randomly(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    holdout_name: str,
    share: float = HELD_OUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``holdout_name`` with probability ``share``, otherwise 'train'.

    Rows with the same key are assigned to the same split.
    """
    random_value = (
        F.shiftrightunsigned(sampling_hash("split", seed, *key_cols), 11) / 2.0**53
    )
    return df.withColumn(
        "split", F.when(random_value < share, holdout_name).otherwise("train")
    )


def split_by_transaction(
    cards: DataFrame, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Split cards into 'train' and 'validation', keeping duplicate transactions together."""
    fallback_id = F.when(F.col("trans_num").isNull(), F.col(id_col))
    return split_randomly(cards, ["trans_num", fallback_id], "validation", seed=seed)


def held_out_rows(rows: int, share: float = HELD_OUT_SHARE) -> int:
    """Return the number of rows of one label to hold out in an exact split."""
    return int(rows * share + 0.5)


def split_stratified(
    df: DataFrame,
    label_col: str,
    key_sets: Sequence[Sequence[str]],
    balance: Balance,
    share: float = HELD_OUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split labelled rows into 'train' and 'test', holding out an exact fraction of each label.

    ``key_sets`` lists the column sets to hash. One unique id is enough; later sets only break
    ties left by the earlier ones.
    """
    df = filter_labelled(df, label_col)
    hashes = [sampling_hash("stratify", seed, *key_cols) for key_cols in key_sets]
    quotas = {
        value: held_out_rows(rows, share)
        for value, rows in balance.rows_by_label.items()
    }
    is_test = lowest_keys_condition(
        df, hashes, quotas, F.col(label_col), balance.rows_by_label
    )
    train_counts = {
        value: rows - quotas[value] for value, rows in balance.rows_by_label.items()
    }
    for split, counts in (("train", train_counts), ("test", quotas)):
        rows, frauds = sum(counts.values()), counts[1]
        log.info(
            "%s: %d rows, %d fraud (%.3f%%)",
            split,
            rows,
            frauds,
            100 * frauds / max(rows, 1),
        )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def downsample_legit(
    df: DataFrame,
    label_col: str,
    id_col: str = "row_id",
    max_rows: int = MAX_LEGIT_ROWS,
    max_percent: int = MAX_LEGIT_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Keep all fraud rows and sample legit rows, capped by ``max_rows`` and ``max_percent``."""
    balance = Balance.of(df, label_col)
    total_rows = balance.labelled_rows + balance.unlabelled_rows
    quota = min(balance.legit_rows, max_rows, -(-total_rows * max_percent // 100))
    hashes = [sampling_hash("downsample", seed, id_col)]
    is_sampled = lowest_keys_condition(
        df, hashes, {0: quota}, F.col(label_col), balance.rows_by_label
    )
    return df.filter((F.col(label_col) == 1) | is_sampled)


def with_random_order(
    df: DataFrame, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add ``place``, which numbers all rows from 1 in a random order."""
    row_hash = sampling_hash("shuffle", seed, id_col)
    return with_running_totals(
        with_hash_band(df, row_hash), {"place": F.lit(1)}, [row_hash, id_col]
    )


def head(df: DataFrame, limit: int, id_col: str = "row_id") -> DataFrame:
    """Return the first ``limit`` rows ordered by ``id_col``, numbered as ``place``."""
    return lowest_rows(df, F.col(id_col), limit)


def sample_rows(
    df: DataFrame, sample_size: int, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, numbered as ``place``."""
    return lowest_rows(df, sampling_hash("sample", seed, id_col), sample_size)
