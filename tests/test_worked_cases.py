"""Small test cases with hand-computed results, covering ties, NaN and boundary values."""

from datetime import date, datetime
from math import inf, nan

import pytest

from cardsieve.plans.registry import named_queries
from tests import awkward
from tests.support import write_rows

DAY = datetime(2024, 11, 1, 23, 59, 59, 999999)
NEXT_DAY = datetime(2024, 11, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query over the given tables, and return its rows as sorted tuples."""

    def run_query(
        query_name: str, condition: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        for table, records in tables.items():
            write_rows(
                tmp_path / f"{table}.parquet", records, awkward.TABLE_SCHEMAS[table]
            )
        result_df = named_queries()[query_name](spark, str(tmp_path))
        return sorted(map(tuple, result_df.filter(condition).collect()))

    return run_query


def rows(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


def test_backtest_evaluates_each_week_with_best_threshold_from_prior_weeks(run):
    sunday = "2024-07-07 23:59:59"
    monday = "2024-07-08 00:00:00"
    scored_rows = rows(
        "trans_date_trans_time lr_score actual_is_fraud",
        *[(sunday, 0.5, 1), (sunday, 0.3, 1), (sunday, 0.2, 0)],
        *[(monday, 0.25, 1), (monday, nan, 1), (monday, 0.1, 0), (monday, 0.9, -1)],
        ("2024-07-01T00:00:00", 0.05, 1),
    )
    # 0.25 and 0.30 both classify the first week perfectly; ties resolve to the lower threshold.
    assert run("threshold_backtest", "model = 'lr'", scored_txns=scored_rows) == [
        (date(2024, 7, 1), "lr", 0.5, 1, 0, 1, 2 / 3, 4 / 5),
        (date(2024, 7, 8), "lr", 0.25, 1, 0, 1, 2 / 3, 2 / 4),
    ]


def test_best_threshold_breaks_f1_ties_by_lowest_score(run):
    scored_rows = rows(
        "lr_score actual_is_fraud", (0.9, 1), *[(0.8, 0)] * 2, (0.7, 0), (0.7, 1)
    )
    scored_rows += rows("lr_score actual_is_fraud", (0.6, 0), (nan, 1), (0.95, None))
    # F1 is 2/4 at 0.9 and 4/8 at 0.7; every grid threshold adds a false positive at 0.6.
    (best_row,) = run("best_threshold_full_range", scored_txns=scored_rows)
    assert best_row == ("lr", 0.7, 2, 3, 1, 0.5, 4 / 9)


def test_segment_error_rates_handle_amount_and_threshold_boundaries(run):
    scored_rows = rows(
        "amt rf_score xgb_score actual_is_fraud",
        (99.99, 0.5, 0.6, 1),
        (100.0, 0.51, nan, 0),
        (inf, 0.9, 0.5999, 1),
        (None, None, 0.7, 0),
    )
    condition = "dimension = 'amount_bucket' AND model != 'lr'"
    assert [
        row[1:]
        for row in run("segment_error_rates", condition, scored_txns=scored_rows)
    ] == [
        ("(none)", "rf", 1, 0, 1, 0, 1.0, 1.0, 0.0),
        ("(none)", "xgb", 0, 1, 0, 1, 0.0, 0.0, 1.0),
        ("Low", "rf", 0, 0, 0, 1, 0.0, 0.0, 0.0),
        ("Low", "xgb", 1, 0, 0, 0, 1.0, 1.0, 0.0),
        ("Medium", "rf", 0, 1, 0, 0, 0.0, 0.0, 1.0),
        ("Medium", "xgb", 0, 0, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_sent_and_scored_counts_are_reconciled_by_exact_id(run):
    sent_events = [
        *(("producer", txn_id) for txn_id in "ok a b c c d_e".split()),
        ("consumer", "ok"),
    ]
    logs = [
        {
            "line_id": line_id,
            "service": service,
            "line": f"[Producer] Sent [legit] transaction {txn_id} — $1",
        }
        for line_id, (service, txn_id) in enumerate(sent_events)
    ]
    scored_rows = [{"transaction_id": txn_id} for txn_id in "ok A b b c d_e".split()]
    assert run(
        "delivery_reconciliation", service_logs=logs, scored_txns=scored_rows
    ) == [
        ("A", 0, 1, "unlogged"),
        ("a", 1, 0, "lost"),
        ("b", 1, 2, "scored_more"),
        ("c", 2, 1, "scored_less"),
        ("d_e", 0, 1, "unlogged"),
    ]


MESSAGES = rows(
    "received_at payload",
    (DAY, '{"transaction_id":"a","amt":30}'),
    (DAY, '{"transaction_id":"a","amt":5e1}'),
    (DAY, '{"transaction_id":"b","amt":"7"}'),
    (DAY, '{"amt":1,"amt":[],"Amt":true}'),
    (DAY, '[{"transaction_id":"c","amt":1}]'),
    (NEXT_DAY, '{"transaction_id":"d","amt":null}'),
    (NEXT_DAY, '{"transaction_id":"e"}'),
)


def test_feature_drift_is_measured_in_training_standard_deviations(run):
    cards = rows("row_id amt", (1, 10.0), (2, 20.0), (3, 30.0), (4, nan), (5, None))
    condition = "feature = 'transaction_amount'"
    day1, day2 = run(
        "live_feature_drift", condition, card_train=cards, card_messages=MESSAGES
    )
    assert (day1[0], day1[2:]) == (
        DAY.date(),
        pytest.approx((3, 1, 40.0, 20.0, 10.0, 2.0)),
    )
    assert day2[2:] == pytest.approx((2, 2, None, 20.0, 10.0, None))


def test_field_drift_counts_each_json_type_per_day(run):
    drift_rows = run(
        "message_field_drift", "lower(field_name) = 'amt'", card_messages=MESSAGES
    )
    assert [(row[0].day, *row[1:]) for row in drift_rows] == [
        (1, "Amt", "boolean", "unknown", 1),
        (1, "amt", "array", "wrong_type", 1),
        (1, "amt", "number", "expected", 2),
        (1, "amt", "string", "wrong_type", 1),
        (2, "amt", "absent", "missing", 1),
        (2, "amt", "null", "missing", 1),
    ]


FEED = rows(
    "batch_id trans_date_trans_time transaction_id amt rf_score xgb_score actual_is_fraud",
    (90, "2024-07-01 00:00:00", "a", nan, 0.50001, nan, 1),
    (90, "2024-07-01 00:00:00", "b", 1.0, 0.5, 0.59996, 1),
    (90, None, "z", 2.0, 0.03125, 0.6, 0),
    *(
        (batch_id, "2030-01-01 00:00:00", "old", 3.0, 0.9, 0.9, 1)
        for batch_id in range(0, 20, 2)
    ),
)


def test_fraud_feed_applies_thresholds_before_rounding_and_reads_latest_ten_batches(
    run,
):
    feed = run("fraud_caught_feed", scored_txns=FEED)
    assert len(feed) == 11
    assert feed[:2] == [
        (1, "a", None, None, None, 1, 0, 1, 0, None, 0.5, None, 11),
        (2, "z", 2.0, None, None, 0, 0, 0, 1, None, 0.0313, 0.6, 11),
    ]


def test_live_feed_breaks_ties_by_id_and_reads_latest_five_batches(run):
    feed = run("live_prediction_feed", scored_txns=FEED)
    assert [(row[1], *row[-2:]) for row in feed] == [
        ("b", "all_legit", 7),
        ("a", "one_fraud", 7),
        ("z", "one_fraud", 7),
        *[("old", "two_fraud", 7)] * 4,
    ]
    assert feed[0][7:16] == (0, 0, 0, None, 0.5, 0.6, 0, 0, 0)
