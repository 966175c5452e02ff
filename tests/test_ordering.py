"""Tests for distributed ranks and running totals against an in-memory sort."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.operators import curves, ordering
from tests.support import (
    average_precision,
    get_column_values,
    frame,
    group_rows,
    roc_area,
    collect_rows,
)


@pytest.mark.parametrize("cuts", [[], [0.5], [-3.0, 7.0, 7.0, 40.0, 1e9]])
def test_running_totals_are_independent_of_bucket_boundaries(spark, cuts):
    rows = [{"group": n % 3, "key": n - 20.0, "size": n * n} for n in range(90)]
    df = frame(spark, rows[::-1], "group int, key double, size long")
    totals_df = ordering.with_running_totals(
        ordering.with_value_band(df, "key", cuts),
        {"so_far": F.col("size")},
        order_by=["key"],
        group_by=["group"],
        overall={"in_all": "so_far"},
    )
    for group in group_rows(collect_rows(totals_df.orderBy("key")), "group").values():
        assert get_column_values(group, "so_far") == list(
            accumulate(get_column_values(group, "size"))
        )
        assert set(get_column_values(group, "in_all")) == {
            sum(get_column_values(group, "size"))
        }


@pytest.mark.parametrize("count", [0, 1, 2, 150, 303, 304, 1000])
def test_lowest_rows_handles_clustered_and_extreme_keys(spark, count):
    keys = [2**63 - 1, *range(10**15, 10**15 + 300), -1, 0, -(2**63)]
    df = frame(spark, [{"key": key} for key in keys], "key long")
    lowest = collect_rows(
        ordering.lowest_rows(df, F.col("key"), count).orderBy("place")
    )
    assert [(row["place"], row["key"]) for row in lowest] == [
        *enumerate(sorted(keys)[:count], 1)
    ]


def test_secondary_sort_key_breaks_ties(spark):
    df = spark.range(300).withColumn("first", F.col("id") % 3)
    condition = ordering.lowest_keys_condition(
        df, [F.col("first"), F.col("id")], {1: 130}, F.lit(1)
    )
    expected = sorted(range(300), key=lambda n: (n % 3, n))[:130]
    assert sorted(
        get_column_values(collect_rows(df.filter(condition)), "id")
    ) == sorted(expected)
    with pytest.raises(UnusableInputError, match="not unique"):
        ordering.lowest_keys_condition(df, [F.col("first")], {1: 130}, F.lit(1))


def test_exact_auc_handles_tied_scores(spark):
    rng = random.Random(5)
    scores = [0.25 if n % 3 == 0 else round(rng.random(), 2) for n in range(600)]
    labels = [int(rng.random() < score / 2) for score in scores]
    rows = [
        {"model": "m", "score": s, "label": label} for s, label in zip(scores, labels)
    ]
    df = frame(spark, rows, "model string, score double, label int")
    (metrics,) = collect_rows(curves.exact_auc(df))
    assert metrics["roc_auc"] == pytest.approx(roc_area(scores, labels))
    assert metrics["pr_auc"] == pytest.approx(average_precision(scores, labels))


def test_buckets_are_balanced_for_skewed_column(spark):
    df = spark.range(20_000).select(F.pow(F.col("id") / 20_000, 20).alias("score"))
    bucketed_df = ordering.with_value_band(
        df, "score", ordering.cut_points(df, "score")
    )
    max_bucket_size = (
        bucketed_df.groupBy(ordering.BAND).count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 2 * 20_000 / ordering.band_count(spark)


@pytest.mark.parametrize(
    ("key", "most_scans"), [("xxhash64(id)", 2), ("id", 9), ("-id", 9)]
)
def test_scan_count_is_bounded_for_hashed_and_sequential_keys(
    spark, monkeypatch, key, most_scans
):
    scans = []
    original_narrow = ordering._CutoffSearch.narrow
    monkeypatch.setattr(
        ordering._CutoffSearch,
        "narrow",
        lambda *args: scans.append(original_narrow(*args)),
    )
    df = spark.range(30_000_000)
    condition = ordering.lowest_keys_condition(
        df, [F.expr(key)], {1: 6_000_001}, F.lit(1), {1: 30_000_000}
    )
    assert df.filter(condition).count() == 6_000_001
    assert len(scans) <= most_scans
