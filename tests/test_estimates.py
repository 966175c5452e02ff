"""Tests that approximate quantiles and AUCs match brute-force results within their error bounds."""

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest

from cardsieve.functions.verdicts import MODELS
from cardsieve.operators import curves
from cardsieve.operators.monitoring import DELAY_QUANTILES
from cardsieve.operators.profiles import AMOUNT_QUANTILES
from cardsieve.plans.evaluation.queries import (
    alert_budget_thresholds,
    binned_curve_areas,
)
from cardsieve.plans.monitoring.queries import scoring_delay_quantiles
from cardsieve.plans.quality.queries import amount_quantiles
from tests.support import (
    frame,
    is_quantile,
    roc_area,
    collect_rows,
    run_reference_sql,
    read_table_rows,
)


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_valid_scores(data_dir: str, model: str) -> list[tuple[float, int | None]]:
    rows = read_table_rows(data_dir, "scored_txns")
    pairs = ((row[f"{model}_score"], row["actual_is_fraud"]) for row in rows)
    return [
        (score, label)
        for score, label in pairs
        if score is not None and not math.isnan(score)
    ]


def compute_trapezoidal_pr_auc(pairs: list[tuple[float, int]]) -> float:
    area = 0.0
    true_positives = 0
    predicted_positives = 0
    prev_precision = None
    for _, tied_pairs in groupby(sorted(pairs, reverse=True), key=lambda pair: pair[0]):
        labels = [label for _, label in tied_pairs]
        true_positives = true_positives + sum(labels)
        predicted_positives = predicted_positives + len(labels)
        precision = true_positives / predicted_positives
        area += (
            sum(labels)
            * (precision + (precision if prev_precision is None else prev_precision))
            / 2
        )
        prev_precision = precision
    return area / true_positives


def assert_aucs_close(row: dict, pairs: list[tuple[float, int]]) -> None:
    assert row["scored_rows"] == len(pairs)
    assert row["roc_auc"] == pytest.approx(roc_area(*zip(*pairs)), abs=0.005)
    assert row["pr_auc_trapezoid"] == pytest.approx(
        compute_trapezoidal_pr_auc(pairs), abs=0.01
    )


def test_binned_aucs(spark, folder):
    rows = collect_rows(binned_curve_areas(spark, folder))
    assert len(rows) == len(MODELS)
    for row in rows:
        assert_aucs_close(
            row, [p for p in read_valid_scores(folder, row["model"]) if p[1] in (0, 1)]
        )


def test_binned_aucs_with_more_positives_than_bins_and_many_ties(spark):
    rng = random.Random(11)
    scores = [1e-4 if n % 3 == 0 else rng.random() ** 8 for n in range(6000)]
    pairs = [(score, int(rng.random() < score**0.2)) for score in scores]
    df = frame(
        spark, [{"s": s, "label": label} for s, label in pairs], "s double, label int"
    )
    assert_aucs_close(*collect_rows(curves.binned_auc(df, "label", {"m": "s"})), pairs)


def test_alert_budgets(spark, folder):
    rows = collect_rows(alert_budget_thresholds(spark, folder))
    assert len(rows) == 4 * len(MODELS)
    for row in rows:
        pairs = read_valid_scores(folder, row["model"])
        alert_labels = [label for score, label in pairs if score > row["threshold"]]
        quantile = 1 - row["budget_per_mille"] / 1000
        assert is_quantile(
            row["threshold"], [score for score, _ in pairs], quantile, 0.001
        )
        assert row["scored_rows"] == len(pairs)
        assert (row["alerts"], row["frauds_caught"]) == (
            len(alert_labels),
            alert_labels.count(1),
        )


def test_amount_quantiles(spark, folder):
    category_map = {
        r["category"]: r["merchant_category"]
        for r in read_table_rows(folder, "category_map")
    }
    expected = defaultdict(list)
    for card in read_table_rows(folder, "card_train"):
        if (
            card["is_fraud"] in (0, 1)
            and card["amt"] is not None
            and math.isfinite(card["amt"])
        ):
            category = (
                "retail" if card["category"] is None else card["category"].lower()
            )
            expected[category_map.get(category, category), card["is_fraud"]].append(
                card["amt"]
            )
    for row in collect_rows(amount_quantiles(spark, folder)):
        amounts = expected.pop((row["merchant_category"], row["is_fraud"]))
        assert row["row_count"] == len(amounts)
        assert (row["min_amount"], row["max_amount"]) == (min(amounts), max(amounts))
        assert all(
            is_quantile(row[n], amounts, q, 0.005) for n, q in AMOUNT_QUANTILES.items()
        )
    assert not expected


def test_scoring_delays(spark, folder):
    sent_times = defaultdict(list)
    scored_times = defaultdict(list)
    expected = defaultdict(list)
    for line in run_reference_sql(folder, "parse_service_logs"):
        has_timestamp = (line["stamp"] or "").startswith("20")
        if (
            has_timestamp
            and line["service"] == "producer"
            and line["kind"] == "transaction"
        ):
            sent_times[line["transaction_id"]].append(
                datetime.fromisoformat(line["stamp"])
            )
    for row in read_table_rows(folder, "scored_txns"):
        scored_times[row["transaction_id"]].append(
            row["prediction_timestamp"].replace(tzinfo=UTC)
        )
    for transaction_id in sent_times.keys() & scored_times.keys():
        start = min(sent_times[transaction_id])
        end = min(scored_times[transaction_id])
        expected[start.date()].append((end - start) // timedelta(microseconds=1))
    assert expected
    for row in collect_rows(scoring_delay_quantiles(spark, folder)):
        delays = expected.pop(row["sent_date"])
        assert (row["transactions"], row["max_delay_us"]) == (len(delays), max(delays))
        assert all(
            is_quantile(row[n], delays, q, 0.005) for n, q in DELAY_QUANTILES.items()
        )
    assert not expected


def test_approximate_queries_handle_empty_tables(spark, empty_dir):
    for query in (alert_budget_thresholds, amount_quantiles, scoring_delay_quantiles):
        assert query(spark, empty_dir).isEmpty()
    auc_rows = binned_curve_areas(spark, empty_dir).collect()
    assert sorted(map(tuple, auc_rows)) == [(model, 0, 0.0, 0.0) for model in MODELS]
