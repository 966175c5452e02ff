import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import suffix_sorting
from cardsieve.llm.repeated_passages import (
    remove_repeated_passages,
    without_repeated_passages,
)
from cardsieve.llm.suffix_sorting import DIFFERENCE_COVER, COVER_PERIOD, SHIFTS
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import compute_roc_auc, collect_rows


def test_shifts_map_every_position_pair_into_difference_cover():
    for i, j in np.ndindex(COVER_PERIOD, COVER_PERIOD):
        assert {
            (i + int(SHIFTS[i, j])) % COVER_PERIOD,
            (j + int(SHIFTS[i, j])) % COVER_PERIOD,
        } <= set(DIFFERENCE_COVER)


BYTE_PATTERNS = st.sampled_from([b"\x00", b"a", b"ab", b"\xff\x00a", b"abaab"])
REPEATED_PATTERNS = st.tuples(BYTE_PATTERNS, st.integers(1, 150))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(REPEATED_PATTERNS, min_size=1, max_size=6),
    st.integers(1, 3),
    st.integers(1, 200),
)
def test_concatenated_buckets_equal_suffix_array(repeats, stride, bucket_size):
    text = b"".join(pattern * count for pattern, count in repeats * 2)
    positions = np.arange(0, len(text), stride)
    actual = np.concatenate(
        list(suffix_sorting.iter_sorted_buckets(text, positions, bucket_size))
    )
    assert actual.tolist() == sorted(positions.tolist(), key=lambda start: text[start:])


def find_repeats_brute_force(rows: list[tuple], window: int) -> list[dict]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\x01" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "removed": removed_spans,
                "kept": retained_bytes,
            }
        )
    return results


def test_removal_matches_brute_force(spark, either_plan):
    def generate_digits(count: int, seed: int) -> str:
        return "".join(random.Random(seed).choices("0123456789", k=count))

    passage = generate_text(120, 1)
    long_text = generate_text(150_000, seed=901)
    texts = [
        f"{generate_text(n, 10 + n)} {passage[n:]} {generate_text(40, 50 + n)}"
        for n in range(30)
    ]
    texts += [
        f"a{generate_digits(200, 1)}b",
        f"c{generate_digits(200, 1)}d",
        f"e{generate_digits(199, 2)}f",
        generate_digits(199, 2),
    ]
    texts += [
        generate_digits(300, 3)[:150],
        generate_digits(300, 3)[150:],
        generate_digits(300, 3),
    ]
    texts += [
        generate_digits(200, 4) + generate_digits(200, 5),
        generate_digits(200, 4),
        generate_digits(200, 5),
    ]
    texts += [
        f"{generate_text(50, 6)} between {generate_text(50, 6)}",
        "y" * 200,
        "z" * 201,
        "abc" * 68,
        "日本" * 90,
    ]
    texts += [
        f"é{generate_digits(199, 7)}",
        f"ũ{generate_digits(199, 7)}",
        long_text[61_000:66_000],
        long_text[-300:],
    ]
    rows = numbered(texts) + generate_edge_case_rows()
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    compute_roc_auc(result_df, find_repeats_brute_force(rows, 200))


@pytest.mark.parametrize(
    ("window", "max_anchor_runs"), [(17, 3), (18, 100_000), (2, 1)]
)
def test_splitting_skewed_anchors_does_not_change_result(
    spark, window, max_anchor_runs
):
    rng = random.Random(window)
    rows = numbered(
        ["".join(rng.choices("ab", k=rng.randint(0, 600))) for _ in range(150)]
    )
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, max_anchor_runs
    )
    compute_roc_auc(result_df, find_repeats_brute_force(rows, window))


def test_removal_preserves_columns_and_utf8_character_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and ñ and ö share their first byte.
    passage = generate_text(60, 1)
    texts = [f"aé{passage}ñb", f"cũ{passage}öd", None, "", generate_text(60, 2)]
    docs_df = with_conflicting_columns(create_documents_df(spark, numbered(texts)))
    cleaned_df = without_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        {"doc_id": i, "text": text} for i, text in numbered(["ab", "cd", *texts[2:]])
    ]
    compute_roc_auc(cleaned_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(create_documents_df(spark, []))) == []
