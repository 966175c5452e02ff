"""Tests that streaming results are unaffected by batch boundaries, restarts and retries."""

import json
import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cardsieve import schemas
from cardsieve.errors import JobError, MissingInputError
from cardsieve.operators import logs, messages
from cardsieve.plans.ingest.queries import CARD_RUN_TIME
from cardsieve.plans.streams.queries import (
    stream_dedupe_messages,
    stream_dedupe_within_horizon,
)
from cardsieve.sources import tables
from cardsieve.sources.topics import resolve_topic
from cardsieve.streaming import merging, monitors, replay, resends, routing
from cardsieve.streaming.running import DRAIN, StreamConfig, RunningTotals
from tests import awkward, learnable
from tests.support import (
    compute_roc_auc,
    get_column_values,
    frame,
    collect_rows,
    run_reference_sql,
    read_table_rows,
    write_rows,
)


def read_parquet(spark, output):
    return spark.read.parquet(output)


def read_enriched(spark, output):
    envelopes_df = resolve_topic(output).read(spark)
    return messages.from_envelopes(envelopes_df, schemas.ENRICHED_PAYMENT).drop(
        "received_at"
    )


def make_metrics_reader(schema):
    return lambda spark, output: monitors.read_metrics(spark, output, schema)


def make_keyed_table_reader(table_factory):
    return lambda spark, output: table_factory(spark, output).read()


# Maps each reference SQL query name to (streaming job, source table, output reader).
JOBS = {
    "stream_parse_flat_messages": (routing.land_cards, "card_messages", read_parquet),
    "stream_rule_flags": (routing.flag_payments, "payment_messages", read_parquet),
    "stream_enriched_topic": (
        routing.republish_payments,
        "payment_messages",
        read_enriched,
    ),
    "stream_fraud_log_lines": (
        routing.follow_fraud_lines,
        "service_logs",
        read_parquet,
    ),
    "ingest_incremental_merge": (
        merging.merge_cards,
        "card_csv_lines",
        merging.read_merged_cards,
    ),
    "stream_live_counters": (
        monitors.count_traffic,
        "service_logs",
        make_metrics_reader(monitors.TRAFFIC_METRICS_SCHEMA),
    ),
    "stream_model_agreement": (
        monitors.tally_agreement,
        "scored_txns",
        make_metrics_reader(monitors.AGREEMENT_METRICS_SCHEMA),
    ),
    "stream_send_rate": (
        monitors.track_send_rate,
        "card_messages",
        make_keyed_table_reader(monitors.send_rate_table),
    ),
    "stream_daily_quality": (
        monitors.track_daily_quality,
        "scored_txns",
        make_keyed_table_reader(monitors.daily_quality_table),
    ),
    "stream_upsert_latest_scores": (
        merging.upsert_scores,
        "scored_txns",
        make_keyed_table_reader(merging.latest_scores_table),
    ),
}


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash right after the batch was written."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_with_crash_recovery(
    start_query, data_dir: str, table_name: str, work_dir: Path
) -> str:
    """Stream a table in two batches with a simulated crash in between; return the output path."""
    rows = read_table_rows(data_dir, table_name)
    source = work_dir / "source"
    output = str(work_dir / "output")
    write_rows(source / "first.parquet", rows[1::2], awkward.TABLE_SCHEMAS[table_name])
    start_query(str(source), output).awaitTermination()
    delete_last_commit(output)
    write_rows(source / "second.parquet", rows[0::2], awkward.TABLE_SCHEMAS[table_name])
    resumed_query = start_query(str(source), output)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [0, 1]
    return output


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_crash(spark, awkward_dir, tmp_path, name):
    job, table_name, read_output = JOBS[name]
    output = run_with_crash_recovery(
        lambda source, output: job(spark, source, output, DRAIN),
        awkward_dir,
        table_name,
        tmp_path,
    )
    compute_roc_auc(read_output(spark, output), run_reference_sql(awkward_dir, name))


def test_unseen_values_are_reported_and_recovered_after_crash(
    spark, awkward_dir, tmp_path, caplog
):
    def start_query(topic: str, table_path: str):
        train_path = f"{awkward_dir}/card_train.parquet"
        return monitors.watch_unseen_values(spark, topic, train_path, table_path, DRAIN)

    table_path = run_with_crash_recovery(
        start_query, awkward_dir, "card_messages", tmp_path
    )
    unseen_df = monitors.unseen_values_table(spark, table_path).read()
    compute_roc_auc(unseen_df, run_reference_sql(awkward_dir, "unseen_category_values"))
    assert "values that training never saw" in caplog.text


def test_replay_sends_logs_and_counts_each_record_exactly_once(
    spark, learnable_dir, tmp_path
):
    topic = f"{tmp_path}/topic"

    def start_query(source: str, log_dir: str):
        return replay.replay_cards(
            spark, source, topic, log_dir, run_time=CARD_RUN_TIME
        )

    log_dir = run_with_crash_recovery(
        start_query, learnable_dir, "card_csv_lines", tmp_path
    )
    expected = run_reference_sql(learnable_dir, "replay_flat_messages")
    sent_df = messages.read_card_messages(resolve_topic(topic).read(spark)).drop(
        "received_at"
    )
    compute_roc_auc(sent_df.withColumnRenamed("message_id", "line_id"), expected)
    log_rows = collect_rows(
        logs.parse_sent_transactions(
            tables.read_log_lines(spark, {"producer": log_dir})
        )
    )
    assert sorted(get_column_values(log_rows, "transaction_id")) == sorted(
        get_column_values(expected, "transaction_id")
    )
    assert sorted(get_column_values(log_rows, "amount")) == sorted(
        get_column_values(expected, "amt")
    )
    fraud_count = sum(get_column_values(expected, "actual_is_fraud"))
    expected_totals = {"sent": len(expected), "frauds": fraud_count, "unread_lines": 0}
    assert RunningTotals(spark, log_dir).current() == expected_totals


def write_card_csv(directory: Path, cards: list[dict]) -> dict[str, str]:
    (directory / "test.csv").write_text("\n".join(learnable.csv_lines(cards)))
    return {"test": f"{directory}/test.csv"}


def test_replay_logs_refunds_unchanged_and_counts_unparseable_lines(spark, tmp_path):
    regular, refund, invalid_id_card = learnable.generate_clean_cards(seed=1, count=3)
    cards = [
        regular,
        refund | {"trans_num": "a", "amt": -4.2},
        invalid_id_card | {"trans_num": "b_c"},
    ]
    log_dir = f"{tmp_path}/log"
    replay.replay_cards(
        spark, write_card_csv(tmp_path, cards), f"{tmp_path}/t", log_dir
    ).awaitTermination()
    log_rows = collect_rows(
        logs.parse_lines(tables.read_log_lines(spark, {"producer": log_dir}))
    )
    assert sorted(get_column_values(log_rows, "kind")) == ["log", "log", "transaction"]
    assert any(row["message"].endswith("transaction a — $-4.20") for row in log_rows)
    assert RunningTotals(spark, log_dir).current()["unread_lines"] == 2


def test_topic_accepts_messages_from_multiple_producers(spark, tmp_path):
    source = write_card_csv(tmp_path, learnable.generate_clean_cards(seed=1, count=10))
    topic = f"{tmp_path}/topic"
    for producer in ("first", "second", "second"):
        replay.replay_cards(
            spark, source, topic, f"{tmp_path}/{producer}"
        ).awaitTermination()
        delete_last_commit(f"{tmp_path}/{producer}")
    routing.land_cards(spark, topic, f"{tmp_path}/landed", DRAIN).awaitTermination()
    for received_df in (
        resolve_topic(topic).read(spark),
        spark.read.parquet(f"{tmp_path}/landed"),
    ):
        message_ids = get_column_values(collect_rows(received_df), "message_id")
        assert len(message_ids) == len(set(message_ids)) == 20


@pytest.mark.parametrize("name", ["stream_rule_flags", "stream_upsert_latest_scores"])
def test_sink_rejects_stream_with_different_checkpoint(
    spark, awkward_dir, tmp_path, name
):
    job, table_name, read_output = JOBS[name]
    source = f"{awkward_dir}/{table_name}.parquet"
    output = f"{tmp_path}/output"
    other_config = StreamConfig(drain=True, checkpoint=f"{tmp_path}/other")
    job(spark, source, output, DRAIN).awaitTermination()
    for _ in ("a new checkpoint", "a used one"):
        with pytest.raises(JobError, match="another checkpoint"):
            job(spark, source, output, other_config)
        job(spark, source, f"{tmp_path}/elsewhere", other_config).awaitTermination()
    job(spark, source, output, DRAIN).awaitTermination()
    compute_roc_auc(read_output(spark, output), run_reference_sql(awkward_dir, name))


def test_rejects_json_payloads_with_injected_brackets(spark):
    # Synthetic payloads, deliberately malformed.
    injections = ['],"x":[1', '],"items":[{"transaction_id":"b"}']
    suffixes = ["]}", "]} junk", *injections, ",{}", ",{}]}", " "]
    payloads = ['{"transaction_id":"a"}' + suffix for suffix in suffixes]
    rows = [{"message_id": n, "payload": payload} for n, payload in enumerate(payloads)]
    envelopes_df = frame(spark, rows, schemas.ENVELOPE)
    assert get_column_values(
        collect_rows(messages.read_card_messages(envelopes_df)), "message_id"
    ) == [6]
    errors = get_column_values(
        collect_rows(messages.validate_payments(envelopes_df)), "problems"
    )
    assert [error == "payload" for error in errors] == [True] * 6 + [False]
    assert set(
        get_column_values(
            collect_rows(messages.field_drift(envelopes_df)), "message_count"
        )
    ) == {1}


def test_restamp_sets_replayed_payment_timestamps_to_run_time(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/card_csv_lines.parquet"
    topic = f"{tmp_path}/topic"
    replay.replay_payments(
        spark,
        source,
        topic,
        f"{tmp_path}/log",
        run_time="2030-01-01T00:00:00Z",
        restamp=True,
    ).awaitTermination()
    sent_rows = collect_rows(
        messages.read_payment_messages(resolve_topic(topic).read(spark))
    )
    assert set(get_column_values(sent_rows, "timestamp")) == {"2030-01-01T00:00:00Z"}


def assert_one_message_per_transaction(rows: list[dict], data_dir: str) -> None:
    messages_by_id = {
        row["message_id"]: row
        for row in run_reference_sql(data_dir, "stream_parse_flat_messages")
    }
    transaction_ids = {message["transaction_id"] for message in messages_by_id.values()}
    assert sorted(get_column_values(rows, "transaction_id")) == sorted(transaction_ids)
    assert all(row.items() <= messages_by_id[row["message_id"]].items() for row in rows)


@pytest.mark.parametrize(
    "query", [stream_dedupe_messages, stream_dedupe_within_horizon]
)
def test_dedupe_keeps_one_intact_message_per_transaction(spark, awkward_dir, query):
    rows = collect_rows(query(spark, awkward_dir).drop("outcome"))
    assert_one_message_per_transaction(rows, awkward_dir)


def test_dedupe_state_is_recovered_after_crash(spark, awkward_dir, tmp_path):
    def start_query(topic: str, table_path: str):
        return resends.pass_once(spark, topic, table_path, DRAIN)

    table_path = run_with_crash_recovery(
        start_query, awkward_dir, "card_messages", tmp_path
    )
    passed_rows = collect_rows(spark.read.parquet(table_path))
    assert_one_message_per_transaction(passed_rows, awkward_dir)
    assert spark.read.format("statestore").load(
        f"{table_path}/_checkpoint"
    ).count() == len(passed_rows)


@pytest.mark.parametrize("restarts", [True, False])
def test_dedupe_expires_state_and_routes_late_messages_separately(
    spark, tmp_path, restarts
):
    # Each batch maps a message ID to (transaction ID, arrival hour).
    batches = [
        {1: ("a", 0), 2: ("b", 1)},
        {3: ("a", 2), 4: ("c", 100)},
        {5: ("a", 101), 6: ("c", 102), 7: ("d", 3)},
        {
            8: ("e", 78),
            9: ("e", 79),
            10: ("a", 90),
            **{n: ("hot", n) for n in range(100, 124)},
        },
    ]
    topic = tmp_path / "topic"
    output = f"{tmp_path}/output"
    for batch_index, batch in enumerate(batches):
        envelopes = [
            {
                "message_id": message_id,
                "received_at": awkward.START_TIME + timedelta(hours=hour),
                "payload": json.dumps({"transaction_id": transaction_id}),
            }
            for message_id, (transaction_id, hour) in batch.items()
        ]
        write_rows(topic / f"{batch_index}.parquet", envelopes, schemas.ENVELOPE)
        os.utime(
            topic / f"{batch_index}.parquet", (batch_index + 1e9, batch_index + 1e9)
        )
        if restarts or batch is batches[-1]:
            config = StreamConfig(drain=True, files_per_batch=1)
            resends.pass_once_within(
                spark, str(topic), output, config
            ).awaitTermination()
    passed_rows, late_rows = (
        collect_rows(spark.read.parquet(f"{output}/{name}"))
        for name in ("passed", "late")
    )
    assert sorted(get_column_values(passed_rows, "message_id")) == [1, 2, 4, 5, 9, 100]
    assert sorted(get_column_values(late_rows, "message_id")) == [7, 8]


def test_earliest_on_time_message_is_kept_and_starts_dedupe_window(spark, tmp_path):
    batches = [
        {1: ("a", 100)},
        {2: ("b", 70), 3: ("b", 90), 4: ("b", 80), 5: ("b", 99), 6: ("c", 105)},
        {7: ("b", 106)},
    ]
    topic = tmp_path / "topic"
    output = f"{tmp_path}/output"
    for batch_index, batch in enumerate(batches):
        envelopes = [
            {
                "message_id": message_id,
                "received_at": awkward.START_TIME + timedelta(hours=hour),
                "payload": json.dumps({"transaction_id": transaction_id}),
            }
            for message_id, (transaction_id, hour) in batch.items()
        ]
        write_rows(topic / f"{batch_index}.parquet", envelopes, schemas.ENVELOPE)
        resends.pass_once_within(spark, str(topic), output, DRAIN).awaitTermination()
    outcomes = (
        resends.read_outcomes(spark, output).select("message_id", "outcome").collect()
    )
    assert dict(outcomes) == {2: "late"} | dict.fromkeys([1, 4, 6, 7], "passed")


def test_ids_sharing_state_rows_are_deduplicated_independently(spark, tmp_path):
    num_ids = 3000
    topic = tmp_path / "topic"
    output = f"{tmp_path}/output"
    # Only duplicates of IDs first emitted at hour 0 fall outside the deduplication window.
    for batch_index, hours in enumerate([(0, 30), (31, 31)]):
        envelopes = [
            {
                "message_id": batch_index * num_ids + n,
                "received_at": awkward.START_TIME + timedelta(hours=hours[n % 2]),
                "payload": json.dumps({"transaction_id": f"t{n}"}),
            }
            for n in range(num_ids)
        ]
        write_rows(topic / f"{batch_index}.parquet", envelopes, schemas.ENVELOPE)
        query = resends.pass_once_within(spark, str(topic), output, DRAIN)
        query.awaitTermination()
        assert 0 < query.lastProgress.stateOperators[0].numRowsTotal < num_ids / 2
    outcomes = (
        resends.read_outcomes(spark, output).select("message_id", "outcome").collect()
    )
    assert sorted(outcomes) == [
        (n, "passed") for n in (*range(num_ids), *range(num_ids, 2 * num_ids, 2))
    ]


def test_running_stream_upserts_scores_from_new_batch_partitions(spark, tmp_path):
    scores_dir = tmp_path / "scored"
    output = f"{tmp_path}/output"
    file_schema = schemas.build_schema(
        **{f.name: f.dataType for f in schemas.SCORED if f.name != "batch_id"}
    )
    row = {"transaction_id": "a", "prediction_timestamp": awkward.START_TIME}
    scores_dir.mkdir()
    query = merging.upsert_scores(
        spark, str(scores_dir), output, StreamConfig(seconds=0.1)
    )
    try:
        for batch_id in (1, 2):
            write_rows(tmp_path / "next" / "rows.parquet", [row], file_schema)
            (tmp_path / "next").rename(scores_dir / f"batch_id={batch_id}")
            query.processAllAvailable()
            latest = merging.latest_scores_table(spark, output).read().first()
            assert (latest.batch_id, latest.times_scored) == (batch_id, batch_id)
    finally:
        query.stop()


def test_failed_batch_stops_stream_and_is_retried_on_restart(spark, tmp_path):
    source = tmp_path / "scored"
    output = f"{tmp_path}/output"
    source.mkdir()
    # Synthetic file, deliberately corrupted.
    (source / "rows.parquet").write_text("not a Parquet file")
    with pytest.raises(StreamingQueryException):
        merging.upsert_scores(spark, str(source), output, DRAIN).awaitTermination()
    write_rows(
        source / "rows.parquet",
        [{"transaction_id": "a", "batch_id": 1}],
        schemas.SCORED,
    )
    merging.upsert_scores(spark, str(source), output, DRAIN).awaitTermination()
    assert merging.latest_scores_table(spark, output).read().count() == 1


def test_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="test delivery"):
        replay.replay_cards(spark, {"test": f"{tmp_path}/absent.csv"}, "topic", "log")
    with pytest.raises(MissingInputError, match="absent"):
        routing.land_cards(spark, f"{tmp_path}/absent", f"{tmp_path}/table")


@pytest.mark.parametrize(
    ("name", "seconds"), [("stream_rule_flags", 10), ("stream_model_agreement", 3)]
)
def test_long_running_stream_uses_default_trigger_interval(
    spark, awkward_dir, tmp_path, monkeypatch, name, seconds
):
    job, table_name, _ = JOBS[name]
    monkeypatch.setattr(DataStreamWriter, "trigger", mock_trigger := Mock())
    job(spark, f"{awkward_dir}/{table_name}.parquet", str(tmp_path))
    mock_trigger.assert_called_once_with(
        processingTime=f"{1000 * seconds} milliseconds"
    )
