"""Benchmark decontamination: detect and remove benchmark passages in training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The hashes
of the benchmark's word windows (n-grams) are broadcast as an index. Every document window is
looked up in the index and each match is verified word by word, so hash collisions cannot cause
false positives. Documents are scanned without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import arrays
from cardsieve.llm.frames import to_utf8_bytes, with_arrow_columns
from cardsieve.session import stored

WINDOW_WORDS = 10
PART_BYTES = 8 << 20
_PREFILTER_SHIFT = 64 - 23
_WORD_PATTERN = re.compile(b"[^" + re.escape(arrays.ASCII_NON_ALPHANUMERIC) + b"]+")
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, hit_edges array<long>, item_ids array<string>"
)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the benchmark into parts of at most ``part_bytes`` plus one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), to_utf8_bytes().alias("text")
    ).distinct()
    item_bytes, num_parts = F.length("text") + F.octet_length("item_id") + 8, 1
    while True:
        part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
        part_sizes = items.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if (part_sizes.agg(F.max("load")).first()[0] or 0) <= part_bytes:
            return (items.filter(part_id == i).toArrow() for i in range(num_parts))
        num_parts *= 2


def _build_window_index(items: pa.Table, window: int) -> list[dict]:
    """Build one index per window length, mapping distinct windows, sorted by hash, to items."""
    words = arrays.split_words(
        items["text"].combine_chunks(), arrays.ASCII_NON_ALPHANUMERIC
    )
    hashes = words.hashes()
    widths = np.minimum(words.sizes, window)
    indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        counts = np.where(widths == width, words.sizes - width + 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        window_word_ids = np.lib.stride_tricks.sliding_window_view(words.ids, width)[
            starts
        ]
        keys = arrays.ngram_hashes(hashes, width)[starts]
        order = np.lexsort([*window_word_ids.T, keys])
        is_first = arrays.changes(*window_word_ids[order].T)
        prefilter = np.zeros(1 << (64 - _PREFILTER_SHIFT), bool)
        prefilter[keys >> _PREFILTER_SHIFT] = True
        indexes.append(
            {
                "sieve": np.packbits(prefilter, bitorder="little"),
                "keys": keys[order][is_first],
                "spelled": window_word_ids[order][is_first],
                "vocabulary": words.vocabulary,
                "item_bounds": np.append(np.flatnonzero(is_first), len(is_first)),
                "item_rows": arrays.owners(counts)[order],
                "item_ids": items["item_id"].combine_chunks(),
            }
        )
    return indexes


def _find_verified_matches(
    words: arrays.TokenizedTexts, hashes: np.ndarray, index: dict
):
    """Return the starting word offset and the indexed window ID of every exact match."""
    width = index["spelled"].shape[1]
    starts = words.ngram_starts(width)
    keys = arrays.ngram_hashes(hashes, width)[starts]
    bit_positions = (keys >> _PREFILTER_SHIFT).astype(np.int32)
    candidates = np.flatnonzero(
        (index["sieve"][bit_positions >> 3] >> (bit_positions & 7)) & 1
    )
    low, high = (
        np.searchsorted(index["keys"], keys[candidates], side)
        for side in ("left", "right")
    )
    starts = np.repeat(starts[candidates], high - low)
    window_ids = arrays.concat_ranges(low, high - low)
    for offset in range(width):
        doc_words = words.vocabulary.take(words.ids[starts + offset])
        benchmark_words = index["vocabulary"].take(index["spelled"][window_ids, offset])
        is_match = pc.equal(doc_words, benchmark_words).to_numpy(zero_copy_only=False)
        starts = starts[is_match]
        window_ids = window_ids[is_match]
    return starts, window_ids


def _accumulate_matches(
    window_sets: Broadcast,
    texts: pa.Array,
    known_edges: pa.Array,
    known_items: pa.Array,
):
    """Merge the matches for one benchmark part with those from earlier parts."""
    words = arrays.split_words(texts, arrays.ASCII_NON_ALPHANUMERIC)
    hashes = words.hashes()
    item_ids = [set(ids) for ids in known_items.to_pylist()]
    spans = [
        [np.reshape(edges, (-1, 2))] if edges else []
        for edges in known_edges.to_pylist()
    ]
    for index in window_sets.value:
        starts, window_ids = _find_verified_matches(words, hashes, index)
        match_bounds = np.searchsorted(starts, words.bounds)
        item_bounds = index["item_bounds"]
        for row in np.flatnonzero(np.diff(match_bounds)):
            row_slice = slice(match_bounds[row], match_bounds[row + 1])
            row_starts = starts[row_slice] - words.bounds[row]
            row_windows = np.unique(window_ids[row_slice])
            spans[row].append(
                np.column_stack([row_starts, row_starts + index["spelled"].shape[1]])
            )
            postings = arrays.concat_ranges(
                item_bounds[row_windows],
                item_bounds[row_windows + 1] - item_bounds[row_windows],
            )
            matched_ids = index["item_ids"].take(
                np.unique(index["item_rows"][postings])
            )
            item_ids[row].update(matched_ids.to_pylist())
    edges = [
        _merge_spans(np.concatenate(row_spans)) if row_spans else []
        for row_spans in spans
    ]
    n_hit = [sum(row[1::2]) - sum(row[::2]) for row in edges]
    return words.sizes, n_hit, edges, [sorted(ids) for ids in item_ids]


def _merge_spans(spans: np.ndarray) -> list[int]:
    """Return the union of half-open spans as a flat list: [start, end, start, end, ...]."""
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return np.sort(
        np.r_[starts[0], starts[1:][has_gap], ends[:-1][has_gap], ends[-1]]
    ).tolist()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of (item_id, text) rows.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Adds
    ``n_words``; ``n_hit``, the number of words covered by matching windows; ``hit_edges``, the
    half-open word offsets of each matched span; and ``item_ids``, sorted lexicographically.

    Rows are evaluated independently of their IDs, so duplicate rows get identical results. Null
    text counts as empty in both tables. Items that share an ID are reported as one item, and a
    null item ID becomes an empty string. An empty benchmark produces no matches. A benchmark
    larger than ``part_bytes`` is broadcast in parts, with one pass over the documents per part.
    """
    sc = docs.sparkSession.sparkContext
    prior_matches = [F.array().cast("array<long>"), F.array().cast("array<string>")]
    for part_id, items in enumerate(_split_benchmark(benchmark, part_bytes)):
        if part_id:
            docs = stored(docs, "contamination")
            prior_matches = ["hit_edges", "item_ids"]
        scan = partial(
            _accumulate_matches, sc.broadcast(_build_window_index(items, window))
        )
        docs = with_arrow_columns(
            docs, scan, _CONTAMINATION_SCHEMA, to_utf8_bytes(), *prior_matches
        )
    return docs


def _mark_rows(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", F.col("row.text"))
    return mark_contamination(rows, benchmark, window)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by ``mark_contamination``. Other rows, including null texts, are unchanged."""
    return _mark_rows(docs, benchmark, window).filter("n_hit = 0").select("row.*")


def _remove_spans(texts: pa.Array, hit_edges: pa.Array):
    cleaned_texts = [None] * len(texts)
    for row, edges in enumerate(hit_edges.to_pylist()):
        if edges:
            text = texts[row].as_py()
            word_starts = [word.start() for word in _WORD_PATTERN.finditer(text)] + [
                len(text)
            ]
            offsets = [0, *(word_starts[edge] for edge in edges), len(text)]
            cleaned_texts[row] = b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
    return [cleaned_texts]


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched span and its trailing separators from ``text``, keeping all rows.

    Matching runs on the original text only. Texts with no matches, including nulls, are unchanged.
    """
    marked = _mark_rows(docs, benchmark, window)
    contaminated_text = to_utf8_bytes(F.when(F.col("n_hit") > 0, F.col("text")))
    cleaned = with_arrow_columns(
        marked, _remove_spans, "rest binary", contaminated_text, "hit_edges"
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("rest").cast("string"), "text")
    )
    return cleaned.select(row.alias("row")).select("row.*")
