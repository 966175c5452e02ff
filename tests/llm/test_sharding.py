import random

import pytest

from cardsieve.errors import JobError
from cardsieve.llm import sharding
from cardsieve.llm.sharding import SlotMap, assign_shards, rebalance_slot_map, with_slot
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_column_values, group_rows, collect_rows


def compute_shard_sizes(slot_map: SlotMap, slot_sizes: list[int]) -> list[int]:
    assignments = list(zip(slot_map.owners, slot_sizes))
    return [
        sum(size for shard_id, size in assignments if shard_id == n)
        for n in range(slot_map.shards)
    ]


def compute_moved_fraction(
    old_map: SlotMap, new_map: SlotMap, slot_sizes: list[int]
) -> float:
    return sum(
        size for a, b, size in zip(old_map.owners, new_map.owners, slot_sizes) if a != b
    ) / sum(slot_sizes)


def assert_contiguous_positions(rows: list[dict]) -> None:
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(get_column_values(shard_rows, "position")) == list(
            range(len(shard_rows))
        )


@pytest.mark.parametrize(("shards", "least_moved"), [(17, 1 / 17), (12, 4 / 16)])
def test_resharding_keeps_data_movement_near_minimum(shards, least_moved):
    slot_sizes = random.Random(3).choices(range(1000), k=4096)
    initial_map = rebalance_slot_map(slot_sizes, 16)
    resized_map = rebalance_slot_map(slot_sizes, shards, initial_map)
    assert (initial_map.version, resized_map.version) == (1, 2)
    assert (
        max(compute_shard_sizes(resized_map, slot_sizes))
        - min(compute_shard_sizes(resized_map, slot_sizes))
        <= 0.01 * sum(slot_sizes) / shards
    )
    assert (
        compute_moved_fraction(initial_map, resized_map, slot_sizes)
        < 1.05 * least_moved
    )


def test_slot_map_is_rebalanced_only_when_shards_are_skewed():
    slot_sizes = random.Random(4).choices(range(1000), k=4096)
    initial_map = rebalance_slot_map(slot_sizes, 8)
    assert rebalance_slot_map(slot_sizes, 8, initial_map) is initial_map
    skewed_sizes = [
        size * (2 if shard_id == 0 else 1)
        for size, shard_id in zip(slot_sizes, initial_map.owners)
    ]
    rebalanced_map = rebalance_slot_map(skewed_sizes, 8, initial_map)
    assert max(compute_shard_sizes(rebalanced_map, skewed_sizes)) < 1.02 * min(
        compute_shard_sizes(rebalanced_map, skewed_sizes)
    )
    assert compute_moved_fraction(initial_map, rebalanced_map, skewed_sizes) < 0.11


def test_isolates_oversized_slot_and_balances_remaining_shards():
    slot_sizes = [10] * 400
    skewed_sizes = [5000, *slot_sizes[1:]]
    assert sorted(
        compute_shard_sizes(
            rebalance_slot_map(skewed_sizes, 4, rebalance_slot_map(slot_sizes, 4), 0),
            skewed_sizes,
        )
    ) == [
        *[1330] * 3,
        5000,
    ]


def test_shards_are_balanced_when_a_third_of_texts_are_identical(spark, tmp_path):
    rng = random.Random(5)
    rows = [
        (i, "é" * rng.randint(0, 300) if i % 3 else "copy" * 70) for i in range(5000)
    ]
    slotted_df = with_slot(create_documents_df(spark, rows))
    maps_dir = str(tmp_path / "maps")
    initial_rows = collect_rows(assign_shards(slotted_df, 16, maps_dir))
    assert sorted(get_column_values(initial_rows, "doc_id")) == list(range(len(rows)))
    assert all(
        row["size"] == len(rows[row["doc_id"]][1].encode()) + 1 for row in initial_rows
    )
    shard_sizes = [
        sum(get_column_values(shard_rows, "size"))
        for shard_rows in group_rows(initial_rows, "shard").values()
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.01 * min(shard_sizes)
    assert_contiguous_positions(initial_rows)

    resharded_df = assign_shards(slotted_df, 17, maps_dir)
    initial_shard_by_id = {row["doc_id"]: row["shard"] for row in initial_rows}
    assert {
        row["shard"]
        for row in collect_rows(resharded_df)
        if row["shard"] != initial_shard_by_id[row["doc_id"]]
    } == {16}
    assert (
        SlotMap.load(spark, maps_dir).version,
        SlotMap.load(spark, maps_dir, 1).shards,
    ) == (2, 16)

    sharding.write_shards(resharded_df, str(tmp_path / "shards"), rows_per_file=100)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 17
    assert_contiguous_positions(
        collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    )
    with pytest.raises(JobError, match="slots"):
        assign_shards(slotted_df, 16, maps_dir, slots=64)


def test_all_edge_case_rows_are_assigned_to_shards(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_rows())
    )
    rows = collect_rows(assign_shards(with_slot(docs_df), 3, str(tmp_path)))
    expected_sizes = (
        len((text or "").encode()) + 1 for _, text in generate_edge_case_rows()
    )
    assert sorted(get_column_values(rows, "size")) == sorted(expected_sizes)
    assert set(get_column_values(rows, "a.b")) == {"mine"}
    assert_contiguous_positions(rows)


def test_empty_input_returns_no_rows_and_saves_round_robin_map(spark, tmp_path):
    assert assign_shards(
        with_slot(create_documents_df(spark, [])), 4, str(tmp_path)
    ).isEmpty()
    assert SlotMap.load(spark, str(tmp_path)).owners[:5] == [0, 1, 2, 3, 0]
