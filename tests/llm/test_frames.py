import pytest

from cardsieve.llm import frames
from tests.llm.corpus import create_documents_df, numbered, generate_edge_case_rows
from tests.support import compute_roc_auc, frame, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(
    spark, large_tables, monkeypatch, how
):
    monkeypatch.setattr(frames, "SIEVE_ROWS", 1)
    docs_df = create_documents_df(
        spark, numbered(["text"] * 900) + generate_edge_case_rows()
    )
    ids = [None, -5, -6, -6, *range(0, 900, 3)]
    lookup_df = frame(
        spark, [{"doc_id": i, "mark": 1} for i in ids], "doc_id int, mark int"
    )
    expected = collect_rows(docs_df.join(lookup_df, "doc_id", how))
    compute_roc_auc(
        frames.selective_join(docs_df, lookup_df, ["doc_id"], how), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_ROWS", 100)
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(100_000), spark.range(10_000), ["id"]
    )
    assert unmatched_df.filter("id < 10000").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 13_000


def test_bloom_filter_is_applied_before_shuffle(spark, large_tables, capsys):
    frames.selective_join(spark.range(1000), spark.range(10), ["id"]).explain()
    plan = capsys.readouterr().out
    assert (
        0 < plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
    )
    assert "NestedLoop" not in plan
