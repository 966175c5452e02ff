import random
from itertools import combinations

import pytest
import xxhash

from cardsieve.llm import simhash
from tests.llm.corpus import (
    create_documents_df,
    numbered,
    generate_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import compute_roc_auc, frame, collect_rows

SPARK_HASH_SEED = 42


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def compute_expected_simhash(text: str | None) -> int:
    terms = {word.decode() for word in (text or "").lower().encode().split()}
    weighted_hashes = [
        (xxhash.xxh64_intdigest(t.encode(), SPARK_HASH_SEED), min(len(t), 12))
        for t in terms
    ]
    bit_sums = (
        sum(w if term_hash >> i & 1 else -w for term_hash, w in weighted_hashes)
        for i in range(64)
    )
    return signed(sum((bit_sum > 0) << i for i, bit_sum in enumerate(bit_sums)))


def test_fingerprints_match_reference_simhash(spark):
    rows = (
        numbered([generate_text(200, 1), generate_text(200, 1).upper(), "ab cd", "one"])
        + generate_edge_case_rows()
    )
    fingerprints_df = simhash.compute_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    compute_roc_auc(
        fingerprints_df,
        [
            {"doc_id": i, "fingerprint": compute_expected_simhash(text)}
            for i, text in set(rows)
        ],
    )


def test_small_edit_flips_few_bits_and_unrelated_text_flips_about_half():
    text = generate_text(400, 1)
    assert (
        hamming_distance(
            compute_expected_simhash(text),
            compute_expected_simhash(text + " one more word"),
        )
        <= 6
    )
    assert (
        20
        <= hamming_distance(
            compute_expected_simhash(text),
            compute_expected_simhash(generate_text(400, 2)),
        )
        <= 44
    )


@pytest.fixture(scope="module")
def values() -> list[int]:
    """Return fingerprints with one large cluster, several small clusters and many duplicates."""
    rng = random.Random(6)
    fingerprints = [0, 2**63, 2**64 - 1]
    for cluster_size in (250, *[4] * 30):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints += [centre ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    return list(map(signed, fingerprints))


@pytest.mark.parametrize(
    ("radius", "key_blocks", "tile"), [(3, 3, 512), (5, 1, 16), (1, 2, 50)]
)
def test_finds_each_pair_within_hamming_radius_exactly_once(
    spark, values, radius, key_blocks, tile
):
    fingerprints_df = frame(
        spark, [{"fingerprint": v} for v in [*values, None]], "fingerprint long"
    )
    expected = [
        {"low": low, "high": high, "distance": hamming_distance(low, high)}
        for low, high in combinations(sorted(set(values)), 2)
        if hamming_distance(low, high) <= radius
    ]
    compute_roc_auc(
        simhash.find_similar_pairs(fingerprints_df, radius, key_blocks, tile), expected
    )


def test_neighbour_counts_include_exact_duplicates(spark, values):
    fingerprints_df = frame(
        spark, [{"fingerprint": v} for v in values], "fingerprint long"
    )
    counts_df = simhash.with_neighbour_counts(
        fingerprints_df.selectExpr("*", "0 AS n_near", "0 AS rows")
    )
    expected = [
        {
            "fingerprint": fingerprint,
            "n_near": sum(hamming_distance(fingerprint, other) <= 3 for other in values)
            - 1,
        }
        for fingerprint in values
    ]
    compute_roc_auc(counts_df.select("fingerprint", "n_near"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            simhash.with_neighbour_counts(
                simhash.compute_fingerprints(create_documents_df(spark, []))
            )
        )
        == []
    )
