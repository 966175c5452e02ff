import random
from itertools import combinations

import pyarrow as pa
import pytest

from cardsieve.llm.components import find_connected_components
from cardsieve.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import compute_roc_auc, frame, collect_rows


def extract_shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def lowest_linked(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def deduplicate_brute_force(rows: list[tuple]) -> list[dict]:
    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_sets, 2)
        if 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = lowest_linked(dict(shingle_sets), edges)
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i, shingles in shingle_sets
    ]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(8)
    chain_words = generate_words(900, 1)
    passage = generate_text(60, 2)
    texts = [
        "a b",
        "A\tb\n",
        "a b c",
        "b a",
        "É a",
        "é a",
        "a a a a a",
        "a a a a a a a",
    ]
    # Pairs exactly at and just below the Jaccard similarity threshold.
    texts += [
        " ".join(generate_words(104, seed)[:count])
        for seed, count in ((3, 104), (3, 79))
    ]
    texts += [
        " ".join(generate_words(104, seed)[:count])
        for seed, count in ((4, 104), (4, 78))
    ]
    # A chain in which only adjacent documents are near-duplicates.
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 10)]
    # Many documents sharing a passage, with suffix lengths that put pairs around the threshold.
    texts += [
        f"{passage} {generate_text(rng.randint(6, 40), 100 + n)}" for n in range(80)
    ]
    # Edited copies of one text, some below the threshold, followed by many exact duplicates.
    for _ in range(60):
        edited_words = generate_words(120, 5)
        for index in rng.sample(range(120), rng.randint(1, 4)):
            edited_words[index] = "changed"
        texts.append(" ".join(edited_words))
    texts += [generate_text(30, 6)] * 100
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    rows = numbered(generate_edge_case_texts()) + generate_edge_case_rows()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    compute_roc_auc(groups_df, deduplicate_brute_force(rows))


def test_finds_pair_when_its_only_bucket_has_unrelated_representative(spark):
    class SingleBucketConfig(MinHashConfig):
        def signatures(self, shingles, sizes):
            return super().signatures(shingles, sizes) * 0

    rows = numbered([generate_text(50, seed) for seed in range(20)])
    rows += numbered(
        [f"{generate_text(50, seed)} more" for seed in range(1, 20)], first=100
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SingleBucketConfig(bands=1)
    )
    compute_roc_auc(groups_df, deduplicate_brute_force(rows))


@pytest.mark.parametrize("size", [4, 30, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    config = MinHashConfig(shingle_words=1)
    match_rates = []
    for seed in range(60):
        terms = [f"{seed}-{i}" for i in range(size + size // 2)]
        texts = pa.array(
            [" ".join(words).encode() for words in (terms[:size], terms[size // 2 :])]
        )
        signature_a, signature_b = config.signatures(*config.shingle_sets(texts))
        assert signature_a.all() and signature_b.all()
        match_rates.append((signature_a == signature_b).mean())
    assert sum(match_rates) / len(match_rates) == pytest.approx(1 / 3, abs=0.02)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    edges = [(n, n + 1) for n in range(100)] + [(900, n) for n in range(500, 900)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(150)]
    component_ids = lowest_linked({node for edge in edges for node in edge}, edges)
    edges_df = frame(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    expected = [
        {"node": node, "root": root}
        for node, root in component_ids.items()
        if node != root
    ]
    compute_roc_auc(find_connected_components(edges_df), expected)


def test_keeps_one_row_per_duplicate_group(spark, either_plan):
    duplicate_rows = [
        (7, generate_text(80, 1)),
        (3, generate_text(80, 1) + " end"),
        (9, generate_text(80, 1)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, duplicate_rows + generate_edge_case_rows())
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in {duplicate_rows[1], *generate_edge_case_rows()}
    ]
    compute_roc_auc(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(create_documents_df(spark, []))) == []
