"""CLI tests using synthetic documents and a deliberately corrupted archive."""

import pytest
from pyspark.sql.types import StructType

from cardsieve import cli
from cardsieve.llm import class_model, jobs
from cardsieve.llm.queries import TOKENIZER
from cardsieve.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import compute_roc_auc, get_column_values, collect_rows, write_rows

TEXTS = [
    *(generate_text(80, seed) for seed in range(20)),
    generate_text(80, 0),
    *(f"$$ {n} !!" for n in range(9)),
]
HIGH_QUALITY_DOC_IDS = set(range(21))


@pytest.fixture
def table(tmp_path):
    def write_table(name: str, schema_ddl: str, rows: list[tuple]):
        schema = StructType.fromDDL(schema_ddl)
        path = tmp_path / f"{name}.parquet"
        write_rows(path, [dict(zip(schema.names, row)) for row in rows], schema)
        return path

    return write_table


@pytest.fixture
def docs(table):
    return table(
        "documents",
        DOCUMENT_SCHEMA,
        [(i, text, "ab"[i % 2]) for i, text in enumerate(TEXTS)],
    )


@pytest.fixture
def status_of(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: jobs.main(list(map(str, args)))


@pytest.fixture
def output_of(spark, status_of, tmp_path):
    def run_job(*args) -> list[dict]:
        output_path = tmp_path / args[0]
        assert status_of(*args, output_path) == 0
        return collect_rows(spark.read.parquet(str(output_path)))

    return run_job


def test_recovers_intact_pages_from_truncated_archive(
    table, status_of, output_of, tmp_path
):
    schema_ddl = "page_id long, url string, html string"
    pages_path = table(
        "pages", schema_ddl, [(i, None, text) for i, text in enumerate(TEXTS)]
    )
    assert status_of("archive-pages", pages_path, tmp_path / "archives") == 0
    archive_path = next((tmp_path / "archives").glob("*.warc.gz"))
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    problems = get_column_values(
        output_of("salvage-archives", tmp_path / "archives"), "problem"
    )
    assert (len(problems), problems.count(None)) == (len(TEXTS), len(TEXTS) - 1)


def test_saved_classifier_filters_out_low_quality_documents(
    table, docs, status_of, output_of, tmp_path
):
    label_rows = [(i, int(i in HIGH_QUALITY_DOC_IDS)) for i in range(len(TEXTS))]
    labels_path = table("labels", "doc_id long, quality int", label_rows)
    assert status_of("train-quality", docs, labels_path, tmp_path / "model") == 0
    assert (
        set(
            get_column_values(
                output_of("filter-quality", docs, tmp_path / "model"), "doc_id"
            )
        )
        == HIGH_QUALITY_DOC_IDS
    )


def test_saved_language_model_scores_match_in_memory_model(
    spark, docs, status_of, output_of, tmp_path
):
    assert (
        status_of("train-language-model", docs, tmp_path / "model", "--classes", 4) == 0
    )
    corpus_df = spark.read.parquet(str(docs))
    expected_df = class_model.score_texts(
        corpus_df, class_model.fit_class_model(corpus_df, classes=4)
    )
    compute_roc_auc(
        expected_df, output_of("score-perplexity", docs, tmp_path / "model")
    )


def test_deduplication_jobs_detect_exact_duplicate(docs, output_of):
    retained_ids = get_column_values(output_of("drop-near-duplicates", docs), "doc_id")
    assert set(range(len(TEXTS))) - set(retained_ids) == {20}
    assert {
        row["doc_id"] for row in output_of("cut-repeats", docs) if not row["text"]
    } == {0, 20}
    near_duplicate_ids = {
        row["doc_id"] for row in output_of("fingerprint", docs) if row["n_near"]
    }
    assert near_duplicate_ids & HIGH_QUALITY_DOC_IDS == {0, 20}


def test_decontaminate_removes_benchmark_spans(table, docs, output_of):
    benchmark_path = table("benchmark", "item_id long, text string", [(1, TEXTS[3])])
    rows = output_of("decontaminate", "--cut-spans", docs, benchmark_path)
    assert {row["doc_id"] for row in rows if row["text"] != TEXTS[row["doc_id"]]} == {3}


def test_count_tokens_mix_and_shard_jobs(docs, output_of, tmp_path):
    token_counts = output_of("count-tokens", docs, resolve_tokenizer_path(TOKENIZER))
    assert (
        len(token_counts) == len(TEXTS)
        and min(get_column_values(token_counts, "n_tokens")) > 0
    )
    assert set(
        get_column_values(output_of("mix", "--share", 0.3, docs, "a=1"), "source")
    ) == {"a"}
    shards = get_column_values(
        output_of("shard", "--shards", 3, docs, tmp_path / "maps"), "shard"
    )
    assert (len(shards), set(shards)) == (len(TEXTS), {0, 1, 2})


def test_rejects_missing_input_existing_output_and_invalid_weights(
    docs, status_of, tmp_path
):
    assert (
        status_of("cut-repeats", tmp_path / "nothing", tmp_path / "new")
        == cli.BAD_INPUT
    )
    assert (
        status_of("score-perplexity", docs, tmp_path, tmp_path / "new") == cli.BAD_INPUT
    )
    assert status_of("cut-repeats", docs, docs) == cli.BAD_INPUT
    assert status_of("mix", docs, "a:1", tmp_path / "new") == cli.BAD_INPUT
