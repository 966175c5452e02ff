"""Tests that archiving older scoring batches neither drops nor duplicates rows."""

from datetime import timedelta

import pytest

from cardsieve import schemas
from cardsieve.jobs.archive import archive_scores, read_all_scores
from cardsieve.sources import files, tables
from tests import awkward
from tests.support import compute_roc_auc, collect_rows, write_rows

STORED_SCHEMA = schemas.build_schema(
    **{f.name: f.dataType for f in schemas.SCORED if f.name != "batch_id"}
)


def build_batch(batch_id: int) -> list[dict]:
    """Build two identical rows and a next-day row, each with nulls, NaN and an empty string."""
    row = dict.fromkeys(schemas.SCORED.names)
    row |= {"batch_id": batch_id, "amt": float("nan"), "city": ""}
    timestamps = (
        awkward.START_TIME + timedelta(days=batch_id + days) for days in (0, 0, 1)
    )
    return [row | {"prediction_timestamp": timestamp} for timestamp in timestamps]


def write_live_batches(live_dir, batch_ids) -> None:
    for batch_id in batch_ids:
        write_rows(
            live_dir / f"batch_id={batch_id}" / "rows.parquet",
            build_batch(batch_id),
            STORED_SCHEMA,
        )


def build_expected_rows(batch_ids, live_batch_ids) -> list[dict]:
    return [
        row
        | {"store": "live" if batch_id in live_batch_ids else "archive"}
        | {"scored_date": row["prediction_timestamp"].date().isoformat()}
        for batch_id in batch_ids
        for row in build_batch(batch_id)
    ]


def test_incremental_archiving_preserves_all_rows(spark, tmp_path):
    live_dir = str(tmp_path / "live")
    archive_dir = str(tmp_path / "archive")
    written_ids = []
    (tmp_path / "live" / "batch_id=99" / "_temporary").mkdir(parents=True)
    for new_ids, archived_ids in (
        ([2, 3], []),
        ([4, 9], [2, 3]),
        ([], []),
        ([1, 10], [1, 4]),
    ):
        write_live_batches(tmp_path / "live", new_ids)
        written_ids += new_ids
        latest_rows = collect_rows(tables.read_latest_scores(spark, live_dir, 2))
        assert (
            archive_scores(spark, live_dir, archive_dir, keep_batches=2) == archived_ids
        )
        expected = build_expected_rows(written_ids, sorted(written_ids)[-2:])
        compute_roc_auc(read_all_scores(spark, live_dir, archive_dir), expected)
        compute_roc_auc(tables.read_latest_scores(spark, live_dir, 2), latest_rows)
    assert len(tables.archived_folders(spark, live_dir)) == 4
    assert len(list(tmp_path.glob("archive/scored_date=*"))) == 5


@pytest.mark.parametrize(
    ("step", "calls"), [("write_document", 0), ("publish", 1), ("write_document", 2)]
)
def test_rerun_completes_interrupted_archiving(
    spark, tmp_path, monkeypatch, step, calls
):
    live_dir = str(tmp_path / "live")
    archive_dir = str(tmp_path / "archive")
    write_live_batches(tmp_path / "live", range(5))
    successful_calls = iter([getattr(files, step)] * calls)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, step, lambda *args: next(successful_calls)(*args))
        archive_scores(spark, live_dir, archive_dir, keep_batches=2)
    archive_scores(spark, live_dir, archive_dir, keep_batches=2)
    compute_roc_auc(
        read_all_scores(spark, live_dir, archive_dir),
        build_expected_rows(range(5), [3, 4]),
    )
