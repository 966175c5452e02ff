import random
from collections import Counter

import pytest

from cardsieve.llm import mixing
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows

SHARES = (0.1, 0.7, 1.5)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Compute reference targets by iteratively capping sources and redistributing the excess."""
    capped_targets = {}
    while len(capped_targets) < len(sizes):
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in uncapped_weights
            if budget_per_weight * uncapped_weights[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
    return capped_targets


@pytest.fixture(scope="module")
def mixes(spark):
    rng = random.Random(2)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "￿", "😀", "", None]
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(sources)) for i in range(6000)]
    rows += [
        (-1, None, "wordless"),
        (-2, "one\tlonely\x0bdocument", "tiny"),
        (-3, None, "hot"),
    ]
    sized_df = mixing.measure_documents(create_documents_df(spark, rows))
    plan = mixing.plan_mix(sized_df, (3, 1, 2), SHARES)
    return rows, {
        share: collect_rows(mixing.with_copy_counts(sized_df, plan, share))
        for share in SHARES
    }


@pytest.mark.parametrize("share", SHARES)
def test_targets_respect_weights_and_caps_and_are_met_within_half_a_document(
    mixes, share
):
    rows, rows_by_share = mixes
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, share * sizes.total(), 2)
    assert len(rows_by_share[share]) == len(rows)
    for (source,), source_rows in group_rows(rows_by_share[share], "source").items():
        assert source_rows[0]["source_size"] == sizes[source]
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2
        )
        copies = [
            row["copies"] for row in sorted(source_rows, key=lambda row: row["draw"])
        ]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            2, copies[-1] + 1
        )


def test_smaller_budget_samples_are_subsets_of_larger_ones(mixes):
    copies = [
        {row["doc_id"]: row["copies"] for row in mixes[1][share]} for share in SHARES
    ]
    assert all(copies[0][i] <= copies[1][i] <= copies[2][i] for i in copies[0])


def test_mix_preserves_columns_and_is_independent_of_partitioning(spark):
    rows = [(*row, None) for row in generate_edge_case_rows()]
    rows += [(i, "a b c d", ("web", "unwanted")[i % 2]) for i in range(100)]
    results = []
    for num_partitions in (1, 5):
        docs_df = with_conflicting_columns(
            create_documents_df(spark, rows, num_partitions)
        )
        mixed_df = mixing.mix(docs_df, {"web": 1, None: 1}, share=0.002, max_repeats=3)
        assert mixed_df.columns == docs_df.columns
        results.append(
            Counter((row["doc_id"], row["source"]) for row in collect_rows(mixed_df))
        )
    assert results[0] == results[1]
    source_counts = Counter(source for _, source in results[0].elements())
    assert (source_counts["web"], source_counts["unwanted"]) == (38, 0)


def test_budget_exceeding_all_caps_repeats_every_row(spark):
    docs_df = create_documents_df(spark, generate_edge_case_rows())
    assert mixing.mix(docs_df, (1,), share=5).count() == 2 * len(
        generate_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(create_documents_df(spark, []), (3, 1, 2)).isEmpty()
