"""Tests for streaming rotated text logs, using synthetic log lines."""

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.errors import UnusableInputError
from cardsieve.streaming import monitors, routing
from cardsieve.streaming.log_lines import follow_logs
from cardsieve.streaming.running import DRAIN
from tests.support import get_column_values, collect_rows
from tests.test_streams import delete_last_commit

FRAUD = "[Producer] Sent [FRAUD] transaction a-1 — $12.50"


def write_rotated_log(log_dir, part_number: int, *lines: str) -> str:
    log_dir.mkdir(parents=True, exist_ok=True)
    (log_dir / f"part-{part_number}.log").write_text(
        "".join(f"{line}\n" for line in lines)
    )
    return str(log_dir)


@pytest.mark.parametrize("by_name", [True, False])
def test_preserves_line_numbers_across_files_batches_and_crash(
    spark, tmp_path, by_name
):
    producer_dir = tmp_path / "logs" / "producer"
    other_dir = tmp_path / "logs" / "a b+c"
    dirs_by_service = {
        "producer": write_rotated_log(producer_dir, 8, "one", "", "three"),
        "a b+c": write_rotated_log(other_dir, 1, "x"),
    }
    source = dirs_by_service if by_name else f"{tmp_path}/logs"
    table_path = f"{tmp_path}/table"
    follow_logs(spark, source, table_path, DRAIN).awaitTermination()
    delete_last_commit(table_path)
    write_rotated_log(producer_dir, 10, FRAUD, FRAUD)
    write_rotated_log(producer_dir, 9, "Error response from the collector", "five")
    follow_logs(spark, source, table_path, DRAIN).awaitTermination()
    write_rotated_log(other_dir, 2, "y")
    follow_logs(spark, source, table_path, DRAIN).awaitTermination()
    rows = (
        spark.read.parquet(table_path).select("service", "line_no", "message").collect()
    )
    producer_lines = [(1, "one"), (3, "three"), (5, "five"), (6, FRAUD), (7, FRAUD)]
    other_rows = [("a b+c", 1, "x"), ("a b+c", 2, "y")]
    assert sorted(rows) == other_rows + [("producer", *line) for line in producer_lines]


def test_stream_fails_on_out_of_order_or_appended_file(spark, tmp_path):
    source = {"producer": write_rotated_log(tmp_path / "log", 5, "one")}
    table_path = f"{tmp_path}/table"
    follow_logs(spark, source, table_path, DRAIN).awaitTermination()
    write_rotated_log(tmp_path / "log", 4, "zero")
    with pytest.raises(
        StreamingQueryException, match="part-4.log came after a later file"
    ):
        follow_logs(spark, source, table_path, DRAIN).awaitTermination()
    write_rotated_log(tmp_path / "log", 5, "one", "two")
    with pytest.raises(UnusableInputError, match="part-5.log grew"):
        follow_logs(spark, source, table_path, DRAIN)


@pytest.mark.parametrize(
    "job", [follow_logs, routing.follow_fraud_lines, monitors.count_traffic]
)
def test_stream_rejects_single_file_source(spark, tmp_path, job):
    source = {"producer": f"{write_rotated_log(tmp_path / 'log', 1, FRAUD)}/part-1.log"}
    with pytest.raises(UnusableInputError, match="single file"):
        job(spark, source, f"{tmp_path}/output", DRAIN)


def test_new_files_get_unique_fraud_line_ids_and_update_counters(spark, tmp_path):
    for part_number in (1, 2):
        source = {
            "producer": write_rotated_log(
                tmp_path / "log", part_number, FRAUD, "other", FRAUD
            )
        }
        routing.follow_fraud_lines(
            spark, source, f"{tmp_path}/frauds", DRAIN
        ).awaitTermination()
        monitors.count_traffic(
            spark, source, f"{tmp_path}/counts", DRAIN
        ).awaitTermination()
    line_ids = get_column_values(
        collect_rows(spark.read.parquet(f"{tmp_path}/frauds")), "line_id"
    )
    assert len(line_ids) == len(set(line_ids) - {None}) == 4
    metrics_df = monitors.read_metrics(
        spark, f"{tmp_path}/counts", monitors.TRAFFIC_METRICS_SCHEMA
    )
    assert metrics_df.first().total_seen == 4
