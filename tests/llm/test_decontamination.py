import re

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import arrays, decontamination
from cardsieve.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_spans,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import compute_roc_auc, get_column_values, frame, collect_rows

LONG_ITEM_WORDS = generate_words(30, seed=1)
BENCHMARK_ITEMS = [
    (2, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:18])),
    (10, "École 日本語"),
    (3, "What is 2+2?"),
    (3, "What is 2+2?"),
    (4, "lonely"),
    (5, "?!"),
    (6, None),
    (None, "item without id"),
]
TEXTS = [
    f"{generate_text(9, 2)} {' '.join(LONG_ITEM_WORDS[3:20]).upper()} {generate_text(9, 3)}",
    f"{generate_text(9, 2)}, {'; '.join(LONG_ITEM_WORDS[3:20])}... {generate_text(9, 3)}",
    " ".join(LONG_ITEM_WORDS[:9]),
    " ".join(LONG_ITEM_WORDS[9:14]),
    " ".join(LONG_ITEM_WORDS[20:] + LONG_ITEM_WORDS[20:]),
    "WHAT_is 2 2 lonely, or is what 2 2 lonelyness",
    "école 日本語 and École 日本語",
    "an item without id",
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return frame(spark, rows, "item_id long, text string")


def compute_expected_contamination(doc_id, text) -> dict:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    doc_words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return {
        "doc_id": doc_id,
        "n_words": len(doc_words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(item_ids),
    }


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 120])
def test_contamination_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, part_bytes
):
    rows = numbered(TEXTS) + generate_edge_case_rows()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    marked_df = mark_contamination(
        docs_df, create_benchmark_df(spark), part_bytes=part_bytes
    )
    expected = [compute_expected_contamination(*row) for row in rows]
    assert sum(row["n_hit"] > 0 for row in expected) >= 5
    compute_roc_auc(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(arrays, "scrambled", np.zeros_like)
    items = pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]})
    (window_index,) = decontamination._build_window_index(items, 2)
    words = arrays.split_words(pa.array([b"a c d b a", b"b"]))
    starts, _ = decontamination._find_verified_matches(
        words, words.hashes(), window_index
    )
    assert starts.tolist() == [1]


def test_removes_contaminated_documents_or_spans(spark):
    texts = ["Before: what is 2+2? After. So lonely!", "clean", None]
    docs_df = with_conflicting_columns(create_documents_df(spark, numbered(texts)))
    filtered_df = drop_contaminated(docs_df, create_benchmark_df(spark))
    spans_removed_df = remove_spans(docs_df, create_benchmark_df(spark))
    assert filtered_df.columns == spans_removed_df.columns == docs_df.columns
    assert sorted(get_column_values(collect_rows(filtered_df), "doc_id")) == [1, 2]
    assert get_column_values(
        collect_rows(spans_removed_df.orderBy("doc_id")), "text"
    ) == ["Before: After. So ", "clean", None]


def test_handles_empty_documents_or_benchmark(spark):
    assert mark_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    docs_df = create_documents_df(spark, numbered(TEXTS))
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == len(
        TEXTS
    )
