"""Tests for the ledger feature tables against a row-by-row reference implementation."""

import logging
import math
import statistics
from collections import Counter

from cardsieve.jobs.ledger import build_features
from cardsieve.operators.ledger import ERROR_COLUMNS, MONEY_COLUMNS, SCALED_COLUMNS
from cardsieve.plans.features.queries import ledger_feature_build
from tests.support import (
    compute_roc_auc,
    get_column_values,
    collect_rows,
    read_table_rows,
)


def build_expected_rows(ledger_rows: list[dict]) -> list[dict]:
    type_codes = {"TRANSFER": 1, "CASH_OUT": 2}
    eligible_rows = [
        row
        for row in ledger_rows
        if row["type"] in type_codes and row["isfraud"] in (0, 1)
    ]
    fraud_weight = len(eligible_rows) / (
        2 * sum(get_column_values(eligible_rows, "isfraud"))
    )
    rows = []
    for row in eligible_rows:
        amounts = [
            math.nan if row[name] is None else row[name] for name in MONEY_COLUMNS
        ]
        amount = amounts[0]
        paid = amounts[1] - amounts[2]
        received = amounts[4] - amounts[3]
        features = (*amounts, paid, received, amount - paid, amount - received)
        rows.append(
            {
                "row_id": row["row_id"],
                "step": row["step"],
                "type": type_codes[row["type"]],
            }
            | {
                name: x if math.isfinite(x) else None
                for name, x in zip(SCALED_COLUMNS + ERROR_COLUMNS, features)
            }
            | {
                "class_weight": fraud_weight if row["isfraud"] else 1.0,
                "isfraud": row["isfraud"],
            }
        )
    for name in SCALED_COLUMNS:
        non_null_rows = [row for row in rows if row[name] is not None]
        values = get_column_values(non_null_rows, name)
        mean = statistics.fmean(values)
        stddev = statistics.pstdev(values)
        for row in non_null_rows:
            row[name] = (row[name] - mean) / stddev
    return rows


def test_features_weights_and_split(spark, awkward_dir):
    rows = collect_rows(ledger_feature_build(spark, awkward_dir))
    split_counts = Counter((row["isfraud"], row.pop("split")) for row in rows)
    compute_roc_auc(
        rows, build_expected_rows(read_table_rows(awkward_dir, "wallet_ledger"))
    )
    for label in (0, 1):
        assert split_counts[label, "test"] == round(
            (split_counts[label, "test"] + split_counts[label, "train"]) / 5
        )


def test_csv_ledger_overwrites_existing_tables_and_logs_summary(
    spark, awkward_dir, tmp_path, caplog
):
    header = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest"
    lines = [f"1,TRANSFER,{n},C1,0.1,0.1,0,{n},{n % 2},0" for n in range(10)]
    (tmp_path / "ledger.csv").write_text(
        "\n".join([f"{header},isFraud,isFlaggedFraud", *lines])
    )
    build_features(spark, f"{awkward_dir}/wallet_ledger.parquet", str(tmp_path))
    caplog.clear()
    with caplog.at_level(logging.INFO, "cardsieve"):
        build_features(spark, f"{tmp_path}/ledger.csv", str(tmp_path))
    train, test = (
        collect_rows(spark.read.parquet(f"{tmp_path}/{split}"))
        for split in ("train", "test")
    )
    assert (len(train), sorted(get_column_values(test, "isfraud"))) == (8, [0, 1])
    assert set(get_column_values(train, "oldbalanceorg")) == {0.0}
    assert "test: 2 rows, 1 fraud" in caplog.text
    assert caplog.text.count("Mean of scaled") == len(SCALED_COLUMNS)


def test_empty_ledger_produces_no_feature_rows(spark, empty_dir):
    assert ledger_feature_build(spark, empty_dir).isEmpty()
