"""Near-duplicate detection using one-permutation MinHash.

Each document is represented as a set of 64-bit word shingle hashes. The hash space is split into
bins whose minima form the signature; empty bins are filled by optimal densification
(Shrivastava, 2017). Documents that agree on a band of bins share an LSH bucket. Instead of
generating all pairs, each bucket pairs its members with one centre, and every candidate pair is
verified on the full shingle sets. Members that remain in different components are compared with
additional centres, so no match within a bucket is lost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import arrays
from cardsieve.llm.components import find_connected_components
from cardsieve.llm.frames import (
    coalesce_by_cores,
    selective_join,
    broadcast_if_small,
    map_batches,
    aggregate_for_skew_join,
    materialize_coalesced,
    to_utf8_bytes,
    with_arrow_columns,
)
from cardsieve.session import stored

_CENTRE_GROWTH = 16
_PARITY_WORDS = 32


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    With the defaults, the false negative rate for pairs at the threshold is about 2 in 100,000.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_bins: int = 5

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and the count per text."""
        words = arrays.split_words(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.ids) + padding * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, words.sizes)] = words.hashes()
        counts = np.maximum(words.sizes - padding, words.sizes > 0)
        shingles = arrays.ngram_hashes(padded, self.shingle_words)[
            arrays.concat_ranges(starts, counts)
        ]
        for doc_shingles in _split(shingles, counts):
            doc_shingles.sort()
        rows = arrays.owners(counts)
        is_first = arrays.changes(shingles, rows)
        return shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one signature row of bin minima per set. Empty sets get all zeros."""
        num_bins = self.bands * self.band_bins
        bin_indices = arrays.owners(sizes) * num_bins + (
            (shingles >> 32) * num_bins >> 32
        ).astype(np.int64)
        is_min = arrays.changes(bin_indices)
        minima = np.zeros(len(sizes) * num_bins, np.uint64)
        filled = np.zeros(len(sizes) * num_bins, bool)
        minima[bin_indices[is_min]], filled[bin_indices[is_min]] = (
            shingles[is_min],
            True,
        )
        # Densification: each bin has its own random probe sequence, shared by all documents.
        probe_hashes = arrays.scrambled(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
            * arrays.GOLDEN_RATIO_64
        )
        probe_offsets = np.argsort(
            probe_hashes.reshape(num_bins, num_bins), axis=0
        ) - np.arange(num_bins)
        empty_bins = np.flatnonzero(~filled & np.repeat(sizes > 0, num_bins))
        for offsets in probe_offsets:
            probed_bins = empty_bins + offsets[empty_bins % num_bins]
            found = filled[probed_bins]
            minima[empty_bins[found]] = minima[probed_bins[found]]
            empty_bins = empty_bins[~found]
        return minima.reshape(-1, num_bins)

    def sketch(self, texts: pa.Array):
        """Return each text's shingle count, shingle set digest and LSH bucket for every band."""
        shingles, sizes = self.shingle_sets(texts)
        minima = self.signatures(shingles, sizes).ravel()
        band_hashes = arrays.ngram_hashes(minima, self.band_bins)[:: self.band_bins]
        buckets = band_hashes.reshape(-1, self.bands) + np.arange(
            self.bands, dtype=np.uint64
        )
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in _split(shingles, sizes)
        ]
        valid_buckets = buckets[sizes > 0].ravel().view(np.int64)
        return (
            sizes,
            digests,
            arrays.to_list_array(valid_buckets, self.bands * (sizes > 0)),
        )

    def packed_sets(self, texts: pa.Array):
        """Serialize each text's shingle set to bytes."""
        return [
            [
                doc_shingles.tobytes()
                for doc_shingles in _split(*self.shingle_sets(texts))
            ]
        ]

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and sizes."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _split(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    offsets = arrays.sizes_to_offsets(sizes).tolist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _count_overlaps(ones: pa.Array, others: pa.Array):
    counts = []
    for left, right in zip(ones, others):
        left, right = (
            np.frombuffer(packed.as_buffer(), np.uint64) for packed in (left, right)
        )
        merged = np.sort(np.concatenate([left, right]))
        counts.append(
            (np.count_nonzero(merged[1:] == merged[:-1]), len(left), len(right))
        )
    return list(zip(*counts))


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the (doc_id, centre) pairs whose full shingle sets meet the Jaccard threshold.

    The centre's set is joined last, so a hot centre produces a skewed partition that AQE can split.
    """
    pairs = coalesce_by_cores(
        candidates.select("doc_id", "centre")
        .distinct()
        .join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("centre", "centre_set"), "centre")
    )
    overlaps = with_arrow_columns(
        pairs, _count_overlaps, "common long, a long, b long", "set", "centre_set"
    )
    is_match = config.links(F.col("common"), F.col("a"), F.col("b"))
    return overlaps.filter(is_match).select("doc_id", "centre")


def _filter_by_doc_ids(df: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return the rows whose doc_id appears in ``selected_docs``."""
    ids = materialize_coalesced(
        selected_docs.select("doc_id").distinct(), "minhash-ids"
    )
    return selective_join(df, ids, ["doc_id"], "left_semi", 16)


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _get_multi_component_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple connected components.

    Adds ``main``, the bucket's largest component; ``others``, the number of members outside that
    component; and ``smallest``, the bucket's minimum shingle count.
    """
    labelled = _with_component(members, roots)
    component_stats = labelled.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"), F.min("n_shingles").alias("smallest")
    )
    largest_id = F.max(F.struct("size", "component_id"))["component_id"]
    num_others = F.sum("size") - F.max("size")
    buckets = aggregate_for_skew_join(
        component_stats,
        "bucket",
        main=largest_id,
        others=num_others,
        smallest=F.min("smallest"),
    )
    return materialize_coalesced(
        labelled.join(buckets.filter("others > 0"), "bucket"), "minhash-divided"
    )


def _unpack_sets(batches):
    for batch in batches:
        for row_slice in arrays.row_slices(batch["set"]):
            data, offsets = arrays.flatten_bytes(batch["set"][row_slice])
            row_indices = arrays.owners(np.diff(offsets) // 8) + row_slice.start
            yield batch["doc_id"].take(row_indices), batch["component_id"].take(
                row_indices
            ), data.view(np.int64)


def _prune_members(
    members: DataFrame, shingle_sets: DataFrame, roots: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop members that share too few shingles with other components to reach the threshold.

    Only cross-component shingles can contribute to a new match. Their count, ``shared``, rules
    out large groups that only quote the same passage, without pairwise comparisons. ``parity`` is
    a bitmap over 2,048 hash bins, with a bit set if its bin holds an odd number of shared shingles.
    """
    labelled = _with_component(_filter_by_doc_ids(shingle_sets, members), roots)
    shingles = map_batches(
        labelled, _unpack_sets, "doc_id long, component long, shingle long"
    )
    shingle_stats = aggregate_for_skew_join(
        shingles, "shingle", shared=F.min("component") < F.max("component")
    )
    word_index = F.expr(f"pmod(shingle >> 6, {_PARITY_WORDS})")
    bit_mask = F.expr("1L << int(shingle & 63)")
    parity = (
        F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0))
        for n in range(_PARITY_WORDS)
    )
    summaries = (
        shingles.join(shingle_stats.filter("shared"), "shingle")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"), F.array(*parity).alias("parity"))
    )
    can_match = config.links(
        F.col("shared"), F.col("n_shingles"), F.greatest("shared", "smallest")
    )
    candidates = members.join(summaries, "doc_id").filter(can_match)
    columns = ["bucket", "n_shingles", *summaries.columns]
    return materialize_coalesced(candidates.select(*columns), "minhash-hopeful")


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the shingle overlap between a member and a centre (``hub``).

    Each differing parity bit implies a cross-component shingle that only one of them contains.
    """
    hamming_sql = " + ".join(
        f"bit_count(parity[{n}] ^ hub.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    return F.least(
        "shared", "hub.shared", F.expr(f"(shared + hub.shared - ({hamming_sql})) DIV 2")
    )


def _merge_remaining_components(
    members: DataFrame, shingle_sets: DataFrame, roots: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Update ``roots`` until no bucket has an untested pair that could merge two components.

    Each iteration samples centres from outside a bucket's largest component, compares them with
    the members of other components, and excludes them from later iterations. The number of
    centres grows with each iteration.
    """
    members = _get_multi_component_members(members, roots)
    if members.isEmpty():
        return roots
    pending = _prune_members(members, shingle_sets, roots, config)
    shingle_sets = stored(_filter_by_doc_ids(shingle_sets, pending), "minhash-sets")
    num_centres = _CENTRE_GROWTH
    while not (members := _get_multi_component_members(pending, roots)).isEmpty():
        sample_hash = F.pmod(F.xxhash64("doc_id", F.lit(num_centres)), "others")
        is_centre = (F.col("component_id") != F.col("main")) & (
            sample_hash < num_centres
        )
        centre_rows = members.filter(is_centre).select(
            "bucket", F.struct("*").alias("hub")
        )
        candidates = members.join(centre_rows, "bucket").filter(
            (F.col("component_id") != F.col("hub.component_id"))
            & config.links(
                _overlap_upper_bound(), F.col("n_shingles"), F.col("hub.n_shingles")
            )
        )
        edges = _verify_candidates(
            candidates.withColumn("centre", F.col("hub.doc_id")), shingle_sets, config
        )
        roots = find_connected_components(roots.union(edges))
        pending = members.filter(~is_centre).select(*pending.columns)
        num_centres *= _CENTRE_GROWTH
    return roots


def find_near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle yields
    one shingle. ``component_id`` is the smallest doc_id in the connected component, and that
    document is marked ``kept``. Null or blank text never matches. Rows with a null ID never match
    either, and are kept with a null component. Rows that share an ID are treated as one document,
    which can match through any of its texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = stored(
        with_arrow_columns(texts, config.sketch, sketch_schema, "text").drop("text"),
        "minhash",
    )

    # Match identical shingle sets by digest, and only bucket the smallest doc_id of each group.
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    canonical_ids = materialize_coalesced(
        canonical_ids.filter("n > 1").drop("n"), "minhash-copies"
    )
    valid_sketches = valid_sketches.join(
        broadcast_if_small(canonical_ids, 64), "digest", "left"
    )
    bucket_entries = valid_sketches.filter("first IS NULL OR first = doc_id").select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    centres = aggregate_for_skew_join(
        bucket_entries, "bucket", centre=F.min("doc_id"), last=F.max("doc_id")
    )
    centres = stored(centres.filter("centre < last").drop("last"), "minhash-centres")
    members = bucket_entries.join(broadcast_if_small(centres), "bucket").distinct()
    members = materialize_coalesced(members, "minhash-members")

    shingle_sets = with_arrow_columns(
        _filter_by_doc_ids(texts, members).distinct(),
        config.packed_sets,
        "set binary",
        "text",
    )
    shingle_sets = materialize_coalesced(shingle_sets.drop("text"), "minhash-sets")
    candidates = members.filter("doc_id != centre")
    exact_matches = valid_sketches.select("doc_id", "first")
    roots = find_connected_components(
        _verify_candidates(candidates, shingle_sets, config).union(exact_matches)
    )
    roots = _merge_remaining_components(
        candidates.drop("centre"), shingle_sets, roots, config
    )
    groups = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the original rows that ``find_near_duplicate_groups`` marks as kept.

    Retained rows are also deduplicated on (doc_id, text). Rows with a null ID are always kept.
    """
    id_counts = (
        find_near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize_coalesced(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)), "minhash-dropped"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unaffected_rows = selective_join(rows, duplicate_ids, ["doc_id"], "left_anti")
    repeated_id_rows = selective_join(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id", "row.text").agg(
        F.first("row").alias("row")
    )
    return unaffected_rows.select("row.*").union(deduplicated.select("row.*"))
