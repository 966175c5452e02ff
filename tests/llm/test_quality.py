import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import quality
from cardsieve.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    with_quality,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_column_values, frame, group_rows, collect_rows

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "###" for word in words],
    lambda words: [word for word in words[:5] for _ in range(20)],
    lambda words: words[:8] * 12,
)


def text(number: int) -> str:
    words = generate_words(30 + number % 90, seed=number)
    return " ".join(words if number % 5 else TEXT_CORRUPTIONS[number % 4](words))


def create_labels_df(spark, label_rows):
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in label_rows]
    return frame(spark, rows, "doc_id long, quality int")


LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, numbered(list(map(text, range(600)))))
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_quality(docs, create_labels_df(spark, LABELS))


def test_drops_only_low_quality_held_out_documents(docs, model):
    filtered_df = drop_low_quality(docs.filter("doc_id >= 400"), model)
    assert filtered_df.columns == docs.columns
    assert sorted(get_column_values(collect_rows(filtered_df), "doc_id")) == [
        n for n in range(400, 600) if n % 5
    ]


def test_log_count_ratios_use_all_examples_regardless_of_sample_size(
    spark, docs, model
):
    counts = np.zeros((2, quality.FEATURES))
    for doc_id, label in LABELS:
        counts[
            label, quality.extract_binary_features(pa.array([text(doc_id).encode()]))[1]
        ] += 1
    observed_mask = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, observed_mask] + 1
    sampled_model = fit_quality(
        docs, create_labels_df(spark, LABELS), max_sample_values=20_000
    )
    assert sampled_model.ratios[observed_mask] == pytest.approx(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )
    assert 0 < np.count_nonzero(sampled_model.weights) < np.count_nonzero(model.weights)


def test_invalid_labels_and_repartitioning_do_not_change_model(
    spark, docs, model, either_plan
):
    edge_case_labels = [
        (None, 0),
        (500, None),
        (501, 7),
        (502, 0),
        (502, 1),
        (9999, 0),
        *LABELS[:50],
    ]
    refitted_model = fit_quality(
        docs.repartition(7), create_labels_df(spark, LABELS + edge_case_labels)
    )
    assert (
        refitted_model.weights == model.weights
    ).all() and refitted_model.bias == model.bias


def test_dual_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(7)
    ratios = rng.normal(size=6)
    rows = [rng.choice(6, rng.integers(0, 4), replace=False) for _ in range(40)]
    labels = rng.choice([-1, 1], 40)
    vectors = np.zeros((40, 7))
    for vector, row in zip(vectors, rows):
        vector[row], vector[-1] = ratios[row] / (np.linalg.norm(ratios[row]) or 1), 1

    def objective(weights):
        return (
            weights @ weights / 2
            + 2.0 * np.maximum(0, 1 - labels * (vectors @ weights)).sum()
        )

    fitted_weights = np.append(
        *quality.dual_coordinate_descent(rows, labels, ratios, 2.0, 5000, 1e-9)
    )
    perturbed_weights = fitted_weights + rng.normal(scale=0.01, size=(500, 7))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights)) + 1e-6


def test_reloaded_model_scores_edge_case_rows_by_text_only(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    reloaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    assert (
        reloaded_model.weights == model.weights
    ).all() and reloaded_model.bias == model.bias
    scored_rows = collect_rows(
        with_quality(
            create_documents_df(spark, generate_edge_case_rows()), reloaded_model
        )
    )
    assert len(scored_rows) == len(generate_edge_case_rows())
    assert all(0 <= score <= 1 for score in get_column_values(scored_rows, "score"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored_rows)
    assert all(
        len(set(get_column_values(group, "score"))) == 1
        for group in group_rows(scored_rows, "text").values()
    )
    assert (
        len({row["score"] for row in scored_rows if not (row["text"] or "").strip()})
        == 1
    )


@pytest.mark.parametrize("pairs", [[], [(1, 1), (2, 1)], [(5, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, docs, pairs):
    scored_df = with_quality(docs, fit_quality(docs, create_labels_df(spark, pairs)))
    assert scored_df.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert with_quality(
        empty_df, fit_quality(empty_df, create_labels_df(spark, LABELS))
    ).isEmpty()
