"""Tests for the named queries and the pipeline on provided, edge-case and empty tables."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from cardsieve.llm import queries, simhash, statements
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    compute_roc_auc,
    get_column_values,
    group_rows,
    roc_area,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_rows,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicates, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    compute_roc_auc(query(spark, data_dir), run_duckdb_query(data_dir, statement))


def test_quality_scores_separate_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_rows(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_labels = [labels[row["doc_id"]] for row in held_out_rows]
    assert roc_area(get_column_values(held_out_rows, "score"), true_labels) > 0.98
    assert sum(
        row["predicted"] == label for row, label in zip(held_out_rows, true_labels)
    ) > 0.97 * len(true_labels)


def test_class_model_outperforms_unigrams_on_held_out_documents(spark, data_dir):
    rows = collect_rows(queries.class_model_scores(spark, data_dir))
    splits = group_rows(rows, "held_out")
    assert rows[0]["train_tokens"] == sum(get_column_values(splits[False,], "n_tokens"))
    assert all(row["n_known"] == row["n_tokens"] for row in splits[False,])
    gain = sum(row["score"] - row["base_score"] for row in splits[True,])
    assert gain > 0.2 * sum(get_column_values(splits[True,], "n_tokens"))


def test_mixing_sharding_and_fingerprints_avoid_python_udfs_and_cartesian_joins(
    spark, data_dir, capsys
):
    queries.source_mix(spark, data_dir).explain()
    queries.slot_shards(spark, data_dir).explain()
    simhash.compute_fingerprints(queries.read_table(spark, data_dir)).explain()
    plans = capsys.readouterr().out
    assert not any(node in plans for node in ("Python", "Arrow", "Pandas", "Cartesian"))


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs_df = queries.read_table(spark, data_dir)
    columns = docs_df.columns
    ids_by_stage = {
        "input": Counter(get_column_values(collect_rows(docs_df), "doc_id"))
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        docs_df = queries.read_table(spark, tmp_path / name)
        ids_by_stage[name] = Counter(get_column_values(collect_rows(docs_df), "doc_id"))

    labels = read_table_rows(data_dir, "labels")
    num_correct = sum(
        row["quality"] == ids_by_stage["quality"][row["doc_id"]] for row in labels
    )
    assert num_correct > 0.98 * len(labels)
    groups = run_duckdb_query(tmp_path / "quality", statements.NEAR_DUPLICATES_SQL)
    assert ids_by_stage["near_dedup"] == Counter(
        row["doc_id"] for row in groups if row["kept"]
    )
    overlaps = run_duckdb_query(data_dir, statements.BENCHMARK_OVERLAP_SQL)
    contaminated_ids = Counter(row["doc_id"] for row in overlaps if row["contaminated"])
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["near_dedup"] - contaminated_ids
        != ids_by_stage["near_dedup"]
    )
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert set(get_column_values(collect_rows(docs_df), "shard")) == set(range(16))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, data_dir, stage):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, generate_edge_case_rows())
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    assert result_df.columns == docs_df.columns
    assert {(row["doc_id"], row["text"]) for row in collect_rows(result_df)} == set(
        generate_edge_case_rows()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema_ddl in schemas.items():
        write_rows(tmp_path / f"{name}.parquet", [], StructType.fromDDL(schema_ddl))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
