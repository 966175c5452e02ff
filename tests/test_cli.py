"""Tests for running jobs from the command line."""

import inspect

import pytest

from cardsieve import cli
from tests import learnable
from tests.support import compute_roc_auc, run_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_required_arguments(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    usage = capsys.readouterr().out
    _, *parameters = inspect.signature(cli.JOBS[job]).parameters.values()
    assert all(p.name in usage for p in parameters if p.default is p.empty)


def test_ingest_accepts_dataset_path_pairs(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(learnable.csv_lines(learnable.generate_clean_cards(1, 3)))
    )
    assert cli.main(["ingest", f"train={tmp_path}/a.csv", f"{tmp_path}/tables"]) == 0
    assert spark.read.parquet(f"{tmp_path}/tables/cards_train").count() == 3
    assert cli.line_source("/lines/day=1") == "/lines/day=1"


def test_drains_stream_with_custom_checkpoint(spark, awkward_dir, tmp_path):
    paths = [f"{awkward_dir}/payment_messages.parquet", f"{tmp_path}/flagged"]
    options = [
        "--drain",
        "--files-per-batch",
        "1",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    assert cli.main(["flag-payments", *paths, *options]) == 0
    flagged_df = spark.read.parquet(f"{tmp_path}/flagged")
    compute_roc_auc(flagged_df, run_reference_sql(awkward_dir, "stream_rule_flags"))
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()


def test_query_writes_output_and_refuses_to_overwrite(spark, awkward_dir, tmp_path):
    output_path = f"{tmp_path}/table"
    assert (
        cli.main(["query", "bucket_index", awkward_dir, "--output", output_path]) == 0
    )
    assert (
        cli.main(["query", "split_stable", awkward_dir, "--output", output_path])
        == cli.BAD_INPUT
    )
    compute_roc_auc(
        spark.read.parquet(output_path), run_reference_sql(awkward_dir, "bucket_index")
    )


def test_invalid_input_prints_error_message(tmp_path, capsys):
    assert (
        cli.main(["train", f"{tmp_path}/absent", f"{tmp_path}/models"]) == cli.BAD_INPUT
    )
    assert "The training table was not found" in capsys.readouterr().err
    assert cli.main(["query", "nonsense", str(tmp_path)]) == cli.BAD_INPUT
    assert "model_leaderboard" in capsys.readouterr().err


def test_failed_stream_returns_failure_exit_code(tmp_path):
    # Write a deliberately corrupt Parquet file to make the stream fail.
    (tmp_path / "topic.parquet").write_text("not a Parquet file")
    args = [
        "flag-payments",
        f"{tmp_path}/topic.parquet",
        f"{tmp_path}/flagged",
        "--drain",
    ]
    assert cli.main(args) == cli.STREAM_FAILED
