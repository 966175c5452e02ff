"""Tests that splits and samples are exact where specified, unbiased and independent of file layout."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import sampling
from cardsieve.plans.sampling import queries
from tests import awkward
from tests.support import compute_roc_auc, get_column_values, group_rows, collect_rows

TABLES = {
    name: rows
    for name, rows in awkward.generate_edge_case_tables(rows=2000).items()
    if name in ("card_train", "external_txns")
}
CARDS = TABLES["card_train"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("sampling"), TABLES)


def assert_unbiased_sample(sample: list[int], population: list[int]) -> None:
    lower_half = set(sorted(population)[: len(population) // 2])
    lower_half_fraction = len(lower_half.intersection(sample)) / len(sample)
    assert abs(lower_half_fraction - 0.5) < 2.5 / math.sqrt(len(sample))


def get_ids_with_label(rows: list[dict], label: int) -> list[int]:
    return [row["row_id"] for row in rows if row["is_fraud"] == label]


@pytest.mark.parametrize(
    "name", ["split_stable", "split_stratified", "downsample_legit", "random_sample"]
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, folder, tmp_path, name
):
    reversed_tables = {table: rows[::-1] for table, rows in TABLES.items()}
    reversed_dir = awkward.write_tables(tmp_path, reversed_tables, parts=7)
    query = getattr(queries, name)
    compute_roc_auc(query(spark, reversed_dir), collect_rows(query(spark, folder)))


def test_stable_split_keeps_duplicates_together_and_holds_out_about_20_percent(
    spark, folder
):
    rows = collect_rows(queries.split_stable(spark, folder))
    assignments = {
        (r["row_id"] if r["trans_num"] is None else r["trans_num"], r["split"])
        for r in rows
    }
    split_by_key = dict(assignments)
    assert len(rows) == len(CARDS)
    assert len(split_by_key) == len(assignments)
    validation_fraction = Counter(split_by_key.values())["validation"] / len(
        split_by_key
    )
    assert abs(validation_fraction - 0.2) < 2 / math.sqrt(len(split_by_key))


def test_stable_split_preserves_assignments_when_rows_are_added(
    spark, folder, tmp_path
):
    subset_dir = awkward.write_tables(tmp_path, {"card_train": CARDS[:500]})
    all_rows_by_id = {
        row["row_id"]: row for row in collect_rows(queries.split_stable(spark, folder))
    }
    assert all(
        row == all_rows_by_id[row["row_id"]]
        for row in collect_rows(queries.split_stable(spark, subset_dir))
    )


def test_stratified_split_holds_out_exactly_20_percent_per_label(spark, folder):
    rows_by_label = group_rows(
        collect_rows(queries.split_stratified(spark, folder)), "is_fraud"
    )
    assert set(rows_by_label) == {(0,), (1,)}
    for (label,), rows in rows_by_label.items():
        ids = get_ids_with_label(CARDS, label)
        test_ids = [row["row_id"] for row in rows if row["split"] == "test"]
        assert sorted(get_column_values(rows, "row_id")) == sorted(ids)
        assert len(test_ids) == round(len(ids) / 5)
        assert set(group_rows(rows, "label_rows", "label_test_rows")) == {
            (len(ids), len(test_ids))
        }
        assert_unbiased_sample(test_ids, ids)


def test_downsampling_keeps_all_fraud_rows_and_randomizes_order(spark, folder):
    rows = collect_rows(queries.downsample_legit(spark, folder).orderBy("place"))
    assert get_column_values(rows, "place") == list(range(1, len(rows) + 1))
    assert sorted(get_ids_with_label(rows, 1)) == sorted(get_ids_with_label(CARDS, 1))
    assert (
        len(set(get_ids_with_label(rows, 0)))
        == len(rows) - len(get_ids_with_label(rows, 1))
        == 300
    )
    assert_unbiased_sample(get_ids_with_label(rows, 0), get_ids_with_label(CARDS, 0))
    assert_unbiased_sample(
        [row["place"] for row in rows if row["is_fraud"] == 0],
        get_column_values(rows, "place"),
    )


@pytest.mark.parametrize(
    ("max_rows", "max_percent", "legit"), [(7, 15, 7), (1000, 15, 16), (1000, 100, 90)]
)
def test_downsampling_applies_strictest_limit_to_legit_rows(
    spark, max_rows, max_percent, legit
):
    df = spark.range(101).withColumn("label", (F.col("id") % 10 == 0).cast("int"))
    sample_df = sampling.downsample_legit(df, "label", "id", max_rows, max_percent)
    assert Counter(get_column_values(collect_rows(sample_df), "label")) == {
        1: 11,
        0: legit,
    }


def test_random_sample_has_exact_size_and_preserves_values(spark, folder):
    source_by_id = {row["row_id"]: row for row in TABLES["external_txns"]}
    rows = collect_rows(queries.random_sample(spark, folder))
    assert sorted(row.pop("place") for row in rows) == list(range(1, 501))
    assert len(set(get_column_values(rows, "row_id"))) == 500
    assert all(row.items() <= source_by_id[row["row_id"]].items() for row in rows)
    assert_unbiased_sample(get_column_values(rows, "row_id"), list(source_by_id))


def test_different_seeds_produce_different_samples(spark):
    first, second = (
        collect_rows(sampling.sample_rows(spark.range(999), 9, "id", seed))
        for seed in (1, 2)
    )
    assert set(get_column_values(first, "id")) != set(get_column_values(second, "id"))
