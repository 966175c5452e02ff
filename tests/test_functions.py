"""Tests for column expressions on boundary values and deliberately malformed synthetic text."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.functions import moments, numbers, payloads, risk, text, times, verdicts
from cardsieve.functions.rates import STANDARD_RATES, rate_columns
from cardsieve.operators import messages
from tests.support import get_column_values, frame, collect_rows, settings

NOON = datetime(2024, 2, 29, 12)

CASES = {
    numbers.decimal_number: (
        "string",
        {"7": 7.0, " -3.5 ": -3.5, "1.2e+01": 12.0, ".5": 0.5, "5.": 5.0}
        | dict.fromkeys(
            ["", "$4.20", "4,20", "NaN", "inf", "1e999", "4d", "0x10", "5\n", None]
        ),
    ),
    numbers.whole_number: (
        "string",
        {"+7": 7, " -3 ": -3, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys(["1.0", "1e2", str(2**63), "", None]),
    ),
    numbers.truncated_or_zero: (
        "string",
        {"512.8": 512, "-3.9": -3, "1.29e1": 12, "9007199254740993.5": 9007199254740993}
        | dict.fromkeys(
            [".5", "1e30", "9.223372036854775808e18", str(2**63), "open", None], 0
        ),
    ),
    numbers.finite: (
        "double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None},
    ),
    text.strip: (
        "string",
        {" \ta b\r\n": "a b", "\u3000é\xa0": "é", " ": "", None: None},
    ),
    text.is_filled: (
        "string",
        {" a": True, "": False, text.WHITE_SPACE: False, "\u200b": True},
    ),
    text.says_true: (
        "string",
        {"1": True, " Yes\t": True, "TRUE": True, "1.0": False, "": False, None: False},
    ),
    times.calendar_day: (
        "string",
        {
            "1980-02-29": date(1980, 2, 29),
            "1981-02-29": None,
            "1980-2-9": None,
            "1980": None,
        },
    ),
    times.card_time: (
        "string",
        {
            "2024-02-29 12:00:00": NOON,
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        }
        | dict.fromkeys(
            ["2023-02-29 12:00:00", "2024-02-29T12:00:00", "2024-02-29 24:00:00"]
        ),
    ),
    times.iso_time: (
        "string",
        {
            "2024-02-29 12:00:00": NOON,
            "2024-02-29T12:00:00.999999999Z": NOON.replace(microsecond=999_999),
            "2024-03-01T01:30:00+13:30": NOON,
            "2024-02-29T11:15:00-00:45": NOON,
            "2024-03-10T03:30:00+01:00": datetime(2024, 3, 10, 2, 30),
            "2024-02-29T12:00:00+0530": None,
            "2024-02-30T12:00:00+01:00": None,
            "2024-02-29T12:00": None,
        },
    ),
    risk.is_night: (
        "int",
        {0: True, 5: True, 6: False, 21: False, 22: True, None: None},
    ),
    risk.geo_risk: (
        "double",
        {40.0: 0.5, -40.01: 1.0, 60.0: 1.0, 60.01: 2.0, None: 0.5},
    ),
    risk.amount_bucket: (
        "double",
        {
            -1.0: "Low",
            99.99: "Low",
            100.0: "Medium",
            500.0: "High",
            2e3: "Very High",
            None: None,
        },
    ),
    payloads.is_json_object: (
        "string",
        dict.fromkeys(["{}", ' {"a": [1, {"b": null}], "a": 2}\n'], True)
        | dict.fromkeys(
            [None, "", "null", "7", "[{}]", "{", "{}}", "{}]", "{},{}"], False
        )
        | dict.fromkeys(
            ["{} x", "{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": 01}'], False
        ),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(spark, function, ansi):
    data_type, expected = CASES[function]
    input_df = frame(
        spark, [{"value": value} for value in expected], f"value {data_type}"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = collect_rows(
            input_df.select(function(F.col("value")).alias("result"))
        )
    assert dict(zip(expected, get_column_values(results, "result"))) == expected


@pytest.mark.parametrize(
    ("positions", "km"),
    [
        ((48.0, 11.0, 48.0, 11.0), 0.0),
        ((0.0, 179.5, 0.0, -179.5), 6371 * math.pi / 180),
        ((33.3, 20.0, -33.3, -160.0), 6371 * math.pi),
        ((0.0, 360.0 * 2**30, 0.0, 90.0), 6371 * math.pi / 2),
    ],
)
def test_great_circle_distance(spark, positions, km):
    distance = risk.distance_km(
        *(F.lit(degrees).cast("double") for degrees in positions)
    )
    assert spark.range(1).select(distance).first()[0] == pytest.approx(km, rel=1e-12)


def test_distance_is_null_when_coordinate_is_null(spark):
    distance = risk.distance_km(
        *(F.lit(degrees).cast("double") for degrees in (None, 1, 2, 3))
    )
    assert spark.range(1).select(distance).first()[0] is None


def test_fraud_threshold_is_inclusive_except_for_random_forest(spark):
    scores = [(0.1, 0.5, 0.6), (0.0999, 0.5001, 0.5999), (math.nan, math.nan, None)]
    scored_df = spark.createDataFrame(
        scores, "lr_score double, rf_score double, xgb_score double"
    )
    predictions = scored_df.select(
        *verdicts.prediction_columns(verdicts.DEPLOYED_THRESHOLDS).values()
    ).collect()
    assert [tuple(row) for row in predictions] == [(1, 0, 1), (0, 1, 0), (0, 0, 0)]


def test_rates_for_populated_and_empty_confusion_matrices(spark):
    counts = [dict(tp=6, fp=2, tn=8, fn=4), dict(tp=0, fp=0, tn=0, fn=0)]
    matrices_df = frame(spark, counts, "tp long, fp long, tn long, fn long")
    populated, empty = matrices_df.select(
        *rate_columns(*STANDARD_RATES, "weighted_f1").values()
    ).collect()
    assert tuple(populated) == pytest.approx(
        (0.7, 0.75, 0.6, 2 / 3, 0.2, 0.4, (2 / 3 + 8 / 11) / 2)
    )
    assert set(empty) == {0.0}


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 0 + 0.1).alias("value"))
    agg_funcs = (moments.mean, moments.population_deviation, moments.sample_deviation)
    assert tuple(df.agg(*(agg_func("value") for agg_func in agg_funcs)).first()) == (
        0.1,
        0.0,
        0.0,
    )


def test_timestamp_ntz_round_trip_preserves_utc_value(spark):
    rows = [
        {"at": datetime(2024, 3, 10, 2, 30, 0, 123_456)},
        {"at": datetime(1969, 12, 31)},
    ]
    df = frame(spark, rows, "at timestamp_ntz")
    assert (
        collect_rows(
            df.withColumn("at", times.to_utc_ntz(times.from_utc_ntz(F.col("at"))))
        )
        == rows
    )


def test_field_type_mismatch_preserves_other_message_fields(spark):
    payload = '{"amount": "12", "merchant": 7, "location": {"lat": [], "lon": 2}, "is_fraud": true}'
    envelopes_df = frame(
        spark, [{"message_id": 1, "payload": payload}], schemas.ENVELOPE
    )
    (payment,) = collect_rows(messages.read_payment_messages(envelopes_df))
    assert (payment["amount"], payment["merchant"], payment["is_fraud"]) == (
        None,
        "7",
        True,
    )
    assert payment["location"] == {
        "city": None,
        "country": None,
        "lat": None,
        "lon": 2.0,
    }
