"""Tests for file sources and table sinks, using synthetic card records."""

import json
import logging
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cardsieve import schemas
from cardsieve.errors import JobError, MissingInputError, UnusableInputError
from cardsieve.functions.rates import STANDARD_RATES
from cardsieve.functions.verdicts import MODELS
from cardsieve.jobs import ingest, reports
from cardsieve.operators import cleaning
from cardsieve.operators.evaluation import AUC_METRICS
from cardsieve.session import CHECKPOINT_SETTING, checkpoint_frame, work_folder
from cardsieve.sinks.keyed import KeyedTable
from cardsieve.sinks.tables import append_batch, record_latest_batch
from cardsieve.sources import lines, tables
from cardsieve.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from cardsieve.streaming import merging, routing
from cardsieve.streaming.running import DRAIN, StreamConfig
from tests import learnable
from tests.support import (
    compute_roc_auc,
    get_column_values,
    frame,
    collect_rows,
    settings,
    run_reference_sql,
    read_table_rows,
    write_rows,
)

CARDS = learnable.generate_clean_cards(seed=4, count=6)


def write_lines(path, text_lines) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(text_lines) + "\n")
    return str(path)


def wider_export(cards: list[dict]) -> list[str]:
    """Return CSV lines with an unnamed index, two extra columns and the card columns reversed."""
    columns = ["street", *reversed(schemas.CARD.names[1:]), "job"]
    rows = (
        [card["row_id"], *(card.get(name, "a, b") for name in columns)]
        for card in cards
    )
    return [learnable.csv_line(fields) for fields in (["", *columns], *rows)]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        write_lines(
            tmp_path / f"{name}.csv", (f"{name}{line_no}" for line_no in range(1, 501))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = lines.read_card_files(spark, {"train": str(tmp_path)})
        rows = collect_rows(lines_df.orderBy("line_id"))
    assert get_column_values(rows, "line_id") == list(range(1000))
    assert get_column_values(rows, "line") == [
        f"{name}{n}" for name in "ab" for n in range(1, 501)
    ]
    assert all(row["line"] == f"{row['file_name'][0]}{row['line_no']}" for row in rows)


def test_preserves_all_lines_when_split_size_changes_before_collect(spark, tmp_path):
    path = write_lines(tmp_path / "a.log", map(str, range(3000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = lines.read_log_files(spark, {"producer": path})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        rows = collect_rows(lines_df)
    assert sorted(get_column_values(rows, "line_id")) == list(range(3000))
    assert all(row["line"] == str(row["line_id"]) for row in rows)


def test_reads_files_in_natural_sort_order(spark, tmp_path):
    for part_number in (100, 9, 10):
        write_lines(tmp_path / f"part-{part_number}.log", [str(part_number)])
    lines_df = lines.read_log_files(spark, {"producer": str(tmp_path)})
    assert get_column_values(collect_rows(lines_df.orderBy("line_id")), "line") == [
        "9",
        "10",
        "100",
    ]


def test_dataset_filter_is_pushed_down_to_materialized_lines(spark, tmp_path, capsys):
    source = {name: write_lines(tmp_path / f"{name}.csv", "xyz") for name in ("a", "b")}
    filtered_df = lines.read_card_files(spark, source).filter(F.col("dataset") == "b")
    filtered_df.explain("formatted")
    assert "EqualTo(dataset,b)" in capsys.readouterr().out
    assert not any(path.endswith(".csv") for path in filtered_df.inputFiles())
    assert sorted(filtered_df.select("line_id", "line_no").collect()) == [
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write_lines(tmp_path / "files" / "a.csv", learnable.csv_lines(CARDS[:2]))
    write_lines(tmp_path / "files" / "b.csv", wider_export(CARDS[2:]))
    table_paths = ingest.ingest_cards(
        spark, {"train": f"{tmp_path}/files"}, f"{tmp_path}/tables"
    )
    compute_roc_auc(
        spark.read.parquet(table_paths["train"]).drop("line_id", "dataset"), CARDS
    )


def test_stream_started_on_empty_directory_reads_headers_of_new_files(spark, tmp_path):
    (tmp_path / "files").mkdir()
    source = {"train": f"{tmp_path}/files"}
    table_path = f"{tmp_path}/table"
    query = merging.merge_cards(spark, source, table_path, StreamConfig(seconds=0.1))
    try:
        write_lines(tmp_path / "next.csv", wider_export(CARDS))
        (tmp_path / "next.csv").rename(tmp_path / "files" / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    compute_roc_auc(
        merging.read_merged_cards(spark, table_path).select(*schemas.CARD.names), CARDS
    )


@pytest.mark.parametrize("export", [learnable.csv_lines, wider_export])
def test_card_ingestion_is_idempotent(spark, tmp_path, caplog, export):
    csv_path = write_lines(
        tmp_path / "train.csv", export([*CARDS, CARDS[0] | {"amt": 1.0}])
    )
    source = {"train": csv_path, "test": f"{tmp_path}/absent.csv"}
    with caplog.at_level(logging.INFO, "cardsieve"):
        for _ in range(2):
            table_paths = ingest.ingest_cards(spark, source, f"{tmp_path}/tables")
    assert list(table_paths) == ["train"]
    compute_roc_auc(
        spark.read.parquet(table_paths["train"]).drop("line_id", "dataset"), CARDS
    )
    assert "7 raw records" in caplog.text
    assert "no dataset 'test'" in caplog.text


def test_unsafe_dataset_names_get_distinct_sanitized_directories(spark, tmp_path):
    names = ["../up", "Train", "train", "é *" * 900]
    record = learnable.csv_lines(CARDS)[1]
    input_rows = [
        {"line_id": line_id, "dataset": name, "line_no": 2, "line": record}
        for line_id, name in enumerate(names)
    ]
    source = write_rows(tmp_path / "lines.parquet", input_rows, schemas.CARD_LINE)
    ingest.ingest_cards(spark, source, f"{tmp_path}/tables")
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/tables/cards_*"))
    assert sorted(get_column_values(output_rows, "dataset")) == names


def test_merges_files_in_arrival_order(spark, tmp_path):
    source = {"train": f"{tmp_path}/files"}
    table_path = f"{tmp_path}/table"
    for name, cards in (("z", CARDS[:4]), ("a", [CARDS[0] | {"amt": 1.0}, *CARDS[4:]])):
        write_lines(tmp_path / "files" / f"{name}.csv", wider_export(cards))
        merging.merge_cards(spark, source, table_path, DRAIN).awaitTermination()
    expected = [card | {"copies": 2 if card is CARDS[0] else 1} for card in CARDS]
    compute_roc_auc(
        merging.read_merged_cards(spark, table_path).drop("line_id", "dataset"),
        expected,
    )


def test_audit_checks_field_count_against_header(spark, tmp_path):
    csv_path = write_lines(
        tmp_path / "a.csv", [*wider_export([*CARDS, CARDS[0]]), "", "9,short"]
    )
    (audit,) = ingest.audit_cards(
        spark, {"train": csv_path}, f"{tmp_path}/audit"
    ).collect()
    assert tuple(audit) == ("train", "a.csv", 8, 1, 1, 6, 1)


def test_plain_log_files_are_parsed_in_line_order(spark, tmp_path):
    message = "[Producer] Sent [FRAUD] transaction a-1 — $12.50"
    log_path = write_lines(
        tmp_path / "producer.log", ["started", "", f"2024-07-01T00:00:00Z {message}\r"]
    )
    parsed_df = ingest.ingest_logs(
        spark, {"producer": log_path}, f"{tmp_path}/table"
    ).orderBy("line_id")
    assert list(map(tuple, parsed_df.collect())) == [
        (0, "producer", None, "started", "log", None, None, None),
        (
            2,
            "producer",
            "2024-07-01T00:00:00Z",
            message,
            "transaction",
            "FRAUD",
            "a-1",
            12.5,
        ),
    ]


def test_rejects_invalid_or_missing_input(spark, tmp_path):
    csv_path = write_lines(tmp_path / "usual.csv", learnable.csv_lines(CARDS))
    with pytest.raises(UnusableInputError, match="single file"):
        merging.merge_cards(spark, {"train": csv_path}, f"{tmp_path}/table")
    with pytest.raises(MissingInputError, match="No card files"):
        tables.read_card_lines(spark, {"train": f"{tmp_path}/absent.csv"})
    with pytest.raises(UnusableInputError, match="oldbalanceorg"):
        tables.read_table(spark, csv_path, schemas.LEDGER)


def test_reads_csv_export_without_ingestion(spark, tmp_path):
    path = write_lines(tmp_path / "cards.csv", wider_export(CARDS))
    compute_roc_auc(tables.read_cards(spark, path), CARDS)


def test_parses_quoted_csv_fields(spark):
    records = ['1,,"a,""b""", padded ,""', '2,"never closed,x']
    input_rows = [
        {"line_id": n, "line_no": 2, "line": line} for n, line in enumerate(records)
    ]
    parsed_df = cleaning.parse_raw_records(frame(spark, input_rows, schemas.CARD_LINE))
    assert [
        tuple(row) for row in parsed_df.select(*schemas.CARD.names[:5]).collect()
    ] == [
        ("1", None, 'a,"b"', " padded ", None),
        ("2", "never closed,x", None, None, None),
    ]


def test_late_data_appends_to_existing_partitions_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    payments = read_table_rows(awkward_dir, "payment_history")
    previous_files = set()
    for part in (0, 1):
        source = write_rows(
            tmp_path / f"load{part}.parquet", payments[part::2], schemas.PAYMENT
        )
        table_path = ingest.append_payments(spark, source, str(tmp_path), "payments")
        current_files = {
            (p, p.stat().st_mtime_ns) for p in tmp_path.glob("payments/*=*/*.parquet")
        }
        assert previous_files < current_files
        previous_files = current_files
    assert spark.read.parquet(table_path).columns == [
        *schemas.PAYMENT.names,
        "event_date",
    ]
    expected = run_reference_sql(awkward_dir, "append_payments_by_date")
    compute_roc_auc(ingest.summarize_payments_by_date(spark, table_path), expected)


def test_quarantines_invalid_messages_unchanged(spark, awkward_dir, tmp_path):
    quarantine_path = f"{tmp_path}/quarantine"
    ingest.quarantine_payments(
        spark, f"{awkward_dir}/payment_messages.parquet", quarantine_path
    )
    messages_by_id = {
        row["message_id"]: row
        for row in read_table_rows(awkward_dir, "payment_messages")
    }
    expected = [
        messages_by_id[result["message_id"]] | {"problems": result["problems"]}
        for result in run_reference_sql(awkward_dir, "validate_payment_messages")
        if not result["is_valid"]
    ]
    compute_roc_auc(spark.read.parquet(quarantine_path), expected)


def test_append_batch_overwrites_partial_batch_and_skips_committed_batch(
    spark, tmp_path
):
    partial_file = tmp_path / "batch_id=0" / "part.parquet"
    write_rows(partial_file, [{"id": 99}], schemas.build_schema(id=schemas.LONG))
    for num_rows in (3, 5):
        append_batch(spark.range(num_rows), str(tmp_path), batch_id=0)
    assert sorted(
        get_column_values(collect_rows(spark.read.parquet(str(tmp_path))), "id")
    ) == [0, 1, 2]


def test_keyed_table_upsert_is_idempotent_across_compaction(spark, tmp_path):
    def merge(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    table = KeyedTable(spark, str(tmp_path), merge, compact_every=2)
    with pytest.raises(MissingInputError):
        table.read()
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(spark.range(batch_id + 1).withColumn("seen", F.lit(1)), batch_id)
    assert dict(table.read().collect()) == {0: 3, 1: 2, 2: 1}
    superseded = [path.split("/")[-2:] for path in table.superseded_folders()]
    assert superseded == [["changes", "batch_id=0"], ["changes", "batch_id=1"]]


def test_latest_scores_reads_only_latest_batch_partitions(spark, tmp_path):
    file_schema = schemas.build_schema(
        **{f.name: f.dataType for f in schemas.SCORED if f.name != "batch_id"}
    )
    for batch_id in range(7, 13):
        write_rows(
            tmp_path / f"batch_id={batch_id}" / "rows.parquet", [{}], file_schema
        )
    latest_df = tables.read_latest_scores(spark, str(tmp_path), batches=2)
    assert sorted(get_column_values(collect_rows(latest_df), "batch_id")) == [11, 12]
    assert len(latest_df.inputFiles()) == 2


def test_latest_scores_skips_empty_batch_partitions(spark, tmp_path):
    file_schema = schemas.build_schema(transaction_id=schemas.TEXT)
    for batch_id in range(9):
        rows = [{}] if batch_id < 6 else []
        write_rows(
            tmp_path / f"batch_id={batch_id}" / "rows.parquet", rows, file_schema
        )
    (tmp_path / "batch_id=9" / "_temporary").mkdir(parents=True)
    latest_df = tables.read_latest_scores(spark, str(tmp_path), batches=5)
    assert sorted(get_column_values(collect_rows(latest_df), "batch_id")) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_latest_batch_manifest_avoids_directory_listing(spark, tmp_path, monkeypatch):
    for batch_id in (0, 1, 4, 4):
        append_batch(
            frame(spark, [{}], "transaction_id string"), str(tmp_path), batch_id
        )
        record_latest_batch(spark, str(tmp_path), batch_id)
    monkeypatch.delattr(tables.files, "matching")
    latest_df = tables.read_latest_scores(spark, str(tmp_path), batches=2)
    assert sorted(get_column_values(collect_rows(latest_df), "batch_id")) == [1, 4]


def test_dashboard_json_contains_metrics_and_feeds(spark, awkward_dir, tmp_path):
    log_path, scores_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("service_logs", "scored_txns")
    )
    reports.refresh_dashboard(spark, log_path, scores_path, f"{tmp_path}/now.json")
    dashboard = json.loads((tmp_path / "now.json").read_text())
    assert (
        run_reference_sql(awkward_dir, "monitor_refresh")[0].items()
        <= dashboard.items()
    )
    compute_roc_auc(
        dashboard["fraud_caught"], run_reference_sql(awkward_dir, "fraud_caught_feed")
    )
    compute_roc_auc(
        dashboard["live_predictions"],
        run_reference_sql(awkward_dir, "live_prediction_feed"),
    )


@pytest.mark.parametrize(
    "present", ["other", "scores/_checkpoint", "scores/batch_id=0/_temporary"]
)
def test_dashboard_shows_zeros_when_no_scores_exist(spark, tmp_path, present):
    (tmp_path / present).mkdir(parents=True)
    log_source = {"producer": f"{tmp_path}/log"}
    reports.refresh_dashboard(
        spark, log_source, f"{tmp_path}/scores", f"{tmp_path}/now.json"
    )
    dashboard = json.loads((tmp_path / "now.json").read_text())
    assert dashboard["total_seen"] == dashboard["total_processed"] == 0
    assert "run the evaluation first" in dashboard.pop("notice")
    assert all(value in (0, []) for value in dashboard.values())


def test_dashboard_shows_latest_model_comparison(spark, tmp_path):
    report_path = f"{tmp_path}/{reports.COMPARISON_FILE}"
    metrics = dict.fromkeys(["threshold", *STANDARD_RATES, *AUC_METRICS], 0.5) | {
        "recall": 0.6667
    }
    metrics |= {
        "tp": 2,
        "fp": 0,
        "tn": 381,
        "fn": 1,
        "test_rows": 384,
        "test_fraud_rows": 3,
    }
    for seconds in (1.0, 2.5):
        timings = {"training_seconds": seconds, "scoring_seconds": 0.25}
        reports.write_comparison(
            spark, report_path, [metrics | timings | {"model": m} for m in MODELS]
        )
    expected = metrics | {"test_fraud_pct": 0.7813, "fraud_catch_rate": 66.67}
    expected |= {"training_time": 2.5, "inference_time": 0.25}
    assert collect_rows(reports.read_comparison(spark, report_path, "rf")) == [
        expected | {"model": "rf"}
    ]
    reports.refresh_dashboard(spark, {}, f"{tmp_path}/scores", f"{tmp_path}/now.json")
    dashboard = json.loads((tmp_path / "now.json").read_text())
    assert dashboard["model_comparison"] == [
        expected | {"model": model} for model in MODELS
    ]
    # Synthetic report, deliberately truncated.
    (tmp_path / "cut.json").write_text('{"models": {')
    with pytest.raises(MissingInputError, match="evaluation first"):
        reports.read_comparison(spark, f"{tmp_path}/cut.json")


def test_kafka_topic_builds_options_and_keyed_records(spark):
    topic = resolve_topic("kafka://broker:9092/cards?startingOffsets=latest")
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "startingOffsets": "latest",
    }
    assert topic._reading == common_options | {"subscribe": "cards"}
    assert topic._writing == common_options | {"topic": "cards"}
    envelopes_df = frame(spark, [{"message_id": 7, "payload": "{}"}], schemas.ENVELOPE)
    assert collect_rows(topic.records(envelopes_df)) == [{"key": "7", "value": "{}"}]


def test_converts_kafka_records_to_envelopes_with_unique_ids(spark):
    timestamp = datetime(2024, 11, 1, 12, tzinfo=UTC)
    rows = [
        {"partition": n, "offset": 5, "timestamp": timestamp, "value": "é".encode()}
        for n in (0, 1)
    ]
    records_df = frame(
        spark, rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    first, second = collect_rows(KafkaTopic.envelopes(records_df))
    assert first == {
        "message_id": 5,
        "received_at": timestamp.replace(tzinfo=None),
        "payload": "é",
    }
    assert second["message_id"] != first["message_id"]


def test_resolves_topic_from_kafka_uri_or_path(spark, awkward_dir):
    kafka_uri = "kafka://broker:9092/cards?startingOffsets=latest"
    assert resolve_topic(kafka_uri) == KafkaTopic(
        "broker:9092", "cards", {"startingOffsets": "latest"}
    )
    assert resolve_topic("hdfs:///topics/cards") == FolderTopic("hdfs:///topics/cards")
    with pytest.raises(JobError, match="needs a checkpoint"):
        routing.republish_payments(
            spark, f"{awkward_dir}/payment_messages.parquet", kafka_uri
        )


def test_checkpoints_and_scratch_files_use_shared_directory(spark):
    shared_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert checkpoint_frame(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert work_folder(spark, "x").startswith(shared_dir)
    assert work_folder(spark, "x") != work_folder(spark, "x")
