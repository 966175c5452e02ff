"""Exact substring deduplication using suffix arrays.

A *window* is a fixed-length byte substring at any offset in a text. Its *anchor* is its minimizer,
the lowest hash among the shorter n-grams it contains. Equal windows therefore have equal anchors,
and consecutive windows that share one form a *run*. The anchor is the partition key for sorting:

1. Count the anchors alone. A run whose anchor occurs once needs no suffix comparison.
2. Extract the remaining runs and deduplicate them, keeping a copy count.
3. Replace hot anchors, which still have too many runs, with anchors from longer n-grams.
4. Repartition the runs by anchor. Each task sorts its suffixes by block and bucket
   (see ``suffix_sorting``), which makes equal windows adjacent.

Each step reports the *unique* windows. These occur exactly once, so results are never joined back
to the many occurrences of a frequent passage, and fully unique texts skip the later steps. Hashes
are only used for routing; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm import arrays, suffix_sorting
from cardsieve.llm.frames import (
    selective_join,
    broadcast_if_small,
    map_batches,
    to_utf8_bytes,
    with_arrow_columns,
)
from cardsieve.session import stored

WINDOW_BYTES = 200
MAX_ANCHOR_RUNS = 8192
_PACK_BYTES = 1 << 16
_POSITION_BITS = 20
_BLOCK_RUNS = 4096
_KEY_COLUMNS = ("id_key", "text_key")
_SPAN_SCHEMA = "id_key long, text_key int, start long, end long"


class _WindowRuns(NamedTuple):
    """Runs of windows found in a buffer of concatenated text segments."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    pack: bytes
    places: np.ndarray


def _find_minimizers(
    buffer: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's leftmost minimizer and the hash of every n-gram."""
    covered = min(gram, 8)
    hashes = np.ndarray(len(buffer), "<u8", buffer + bytes(8), strides=(1,)) << 8 * (
        8 - covered
    )
    while covered < gram:
        step = min(covered, gram - covered)
        hashes = (
            hashes[:-step] ^ (hashes[:-step] >> 29)
        ) * arrays.GOLDEN_RATIO_64 + hashes[step:]
        covered += step
    hashes = arrays.scrambled(hashes)
    min_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (
        min_keys[: len(buffer) - window + 1].view(np.int64)
        & ((1 << _POSITION_BITS) - 1),
        hashes,
    )


def _find_runs_in_pack(
    chunks: list[tuple[int, int, bytes]], window: int, gram: int
) -> _WindowRuns:
    rows, offsets, texts = zip(*chunks)
    buffer = b"".join(texts)
    bounds = arrays.sizes_to_offsets([len(text) for text in texts])
    minimizer_positions, hashes = _find_minimizers(buffer, window, gram)
    is_run_start = arrays.changes(minimizer_positions)
    is_run_start[bounds[:-1]] = True
    positions = np.flatnonzero(is_run_start)
    chunk_ids = np.searchsorted(bounds, positions, "right") - 1
    sizes = (
        np.minimum(
            np.append(positions[1:], len(buffer)), bounds[chunk_ids + 1] - window + 1
        )
        - positions
    )
    positions = positions[sizes > 0]
    chunk_ids = chunk_ids[sizes > 0]
    sizes = sizes[sizes > 0]
    starts = np.array(offsets)[chunk_ids] + positions - bounds[chunk_ids]
    anchors = hashes[minimizer_positions[positions]].view(np.int64)
    return _WindowRuns(
        np.array(rows)[chunk_ids], starts, sizes, anchors, buffer, positions
    )


def _iter_runs(
    segments: Iterable[tuple[int, int, bytes]], window: int, gram: int
) -> Iterator[_WindowRuns]:
    """Yield the runs in (row, offset, bytes) segments, using buffers that fit in the CPU cache."""
    chunks, buffered_bytes = [], 0
    for row, offset, text in segments:
        for start in range(0, len(text) - window + 1, _PACK_BYTES):
            chunks.append(
                (row, offset + start, text[start : start + _PACK_BYTES + window - 1])
            )
            if (buffered_bytes := buffered_bytes + len(chunks[-1][2])) >= _PACK_BYTES:
                yield _find_runs_in_pack(chunks, window, gram)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield _find_runs_in_pack(chunks, window, gram)


def _non_unique_spans(
    size: int, unique_edges: list[int] | None, window: int
) -> list[tuple[int, int]]:
    """Return the byte span covered by each range of windows not marked as unique."""
    edges = [0, *(unique_edges or ()), size - window + 1]
    return [(a, b + window - 1) for a, b in zip(edges[::2], edges[1::2]) if a < b]


def _extract_anchors(window: int, gram: int, batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        segments = ((row, 0, text.as_py()) for row, text in enumerate(batch["text"]))
        for runs in _iter_runs(segments, window, gram):
            keys = [batch[name].take(runs.rows) for name in _KEY_COLUMNS]
            yield *keys, runs.starts, runs.starts + runs.sizes, runs.anchors


def _extract_runs(window: int, gram: int, batches: Iterator[pa.RecordBatch]):
    def iter_segments(batch: pa.RecordBatch):
        columns = (
            batch["text"],
            batch["start"].to_pylist(),
            batch["unique_edges"].to_pylist(),
        )
        for row, (text, offset, unique_edges) in enumerate(zip(*columns)):
            text = text.as_py()
            for start, end in _non_unique_spans(len(text), unique_edges, window):
                yield row, offset + start, text[start:end]

    for batch in batches:
        for runs in _iter_runs(iter_segments(batch), window, gram):
            ends = runs.places + runs.sizes + window - 1
            texts = [
                runs.pack[a:b] for a, b in zip(runs.places.tolist(), ends.tolist())
            ]
            passthrough = [
                batch[name].take(runs.rows) for name in (*_KEY_COLUMNS, "copies")
            ]
            yield *passthrough, runs.starts, runs.anchors, texts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch runs sorted by anchor into blocks, keeping each anchor's runs in one block."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > _BLOCK_RUNS:
            anchors = pending["anchor"].to_numpy()
            split_index = int(
                np.searchsorted(anchors, anchors[_BLOCK_RUNS - 1], "right")
            )
            if split_index == len(pending):
                break
            yield pending[:split_index]
            pending = pending[split_index:]
    if pending is not None:
        yield pending


def _find_unique_spans(window: int, batches: Iterator[pa.RecordBatch]):
    """Yield spans of windows that have a copy count of 1 and match neither suffix array neighbour."""
    for block in _blocks(batches):
        data, bounds = arrays.flatten_bytes(block["text"])
        text = data.tobytes()
        sizes = np.diff(bounds) - window + 1
        positions = arrays.concat_ranges(bounds[:-1], sizes)
        windows = suffix_sorting.sliding_windows(text, window)
        is_unique = np.zeros(len(text), bool)
        is_unique[positions] = np.repeat(block["copies"].to_numpy() == 1, sizes)
        for suffixes in suffix_sorting.iter_sorted_buckets(text, positions):
            last_bytes = data[suffixes + window - 1]
            pairs = np.flatnonzero(last_bytes[:-1] == last_bytes[1:])
            pairs = pairs[windows[suffixes[pairs]] == windows[suffixes[pairs + 1]]]
            is_unique[suffixes[pairs]] = is_unique[suffixes[pairs + 1]] = False
        edges = np.flatnonzero(np.diff(is_unique, prepend=False))
        rows = np.searchsorted(bounds, edges[::2], "right") - 1
        shift = block["start"].to_numpy()[rows] - bounds[rows]
        yield *(block[name].take(rows) for name in _KEY_COLUMNS), edges[
            ::2
        ] + shift, edges[1::2] + shift


def _any_value_aggregates(*names: str) -> list[Column]:
    """Build aggregates that preserve single-row groups; the values for larger groups are unused."""
    return [F.min(name).alias(name) for name in names]


def _find_affected_texts(texts: DataFrame, unique_spans: DataFrame) -> DataFrame:
    """Materialize the keys of texts with ``windows`` outside their disjoint ``unique_spans``.

    ``unique_edges`` lists those spans as [start, end, start, end, ...], with adjacent spans merged.
    """
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    edges = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    merged = (
        unique_spans.select(*_KEY_COLUMNS, "start", "end")
        .unionByName(texts.select(*_KEY_COLUMNS, "windows"), allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max("windows").alias("windows"), edges.alias("unique_edges"))
    )
    affected = merged.filter("windows > 0 AND unique_edges != array(0, windows)")
    return stored(affected, "passage-edges")


def _explode_spans(edges: DataFrame) -> DataFrame:
    span_expr = "named_struct('start', unique_edges[i], 'end', unique_edges[i + 1])"
    spans_expr = f"transform(sequence(0, size(unique_edges) - 1, 2), i -> {span_expr})"
    return edges.filter("size(unique_edges) > 0").selectExpr(
        *_KEY_COLUMNS, f"inline({spans_expr})"
    )


def _join_span_bounds(texts: DataFrame, affected: DataFrame, how: str) -> DataFrame:
    return selective_join(
        texts,
        affected.drop("windows"),
        _KEY_COLUMNS,
        how,
        64 + 8 * F.size("unique_edges"),
    )


def _deduplicate_runs(
    segments: DataFrame, window: int, gram_sizes: list[int], max_anchor_runs: int
) -> DataFrame:
    """Return distinct runs and their copy counts, with at most ``max_anchor_runs`` per anchor.

    The last n-gram size equals the window size, at which each anchor has a single distinct run.
    """
    schema = (
        "id_key long, text_key int, copies long, start long, anchor long, text binary"
    )
    completed_runs = []
    for gram in gram_sizes:
        runs = map_batches(segments, partial(_extract_runs, window, gram), schema)
        aggregates = [
            F.sum("copies").alias("copies"),
            *_any_value_aggregates(*_KEY_COLUMNS, "start"),
        ]
        runs = stored(runs.groupBy("anchor", "text").agg(*aggregates), "passage-runs")
        hot_anchors = (
            runs.groupBy("anchor").count().filter(F.col("count") > max_anchor_runs)
        )
        hot_anchors = stored(hot_anchors.select("anchor"), "passage-crowds")
        if gram == window or hot_anchors.isEmpty():
            break
        hot_anchors = broadcast_if_small(hot_anchors)
        completed_runs.append(runs.join(hot_anchors, "anchor", "left_anti"))
        segments = runs.join(hot_anchors, "anchor", "left_semi")
        segments = segments.withColumn("unique_edges", F.array().cast("array<long>"))
    return reduce(DataFrame.unionByName, completed_runs, runs)


def _with_unique_span_bounds(
    docs: DataFrame, passthrough: Column, window: int, max_anchor_runs: int
) -> DataFrame:
    """Return each row's ``passthrough`` as ``carried``, its text bytes and its unique span bounds."""
    if not 2 <= window <= _PACK_BYTES:
        raise ValueError(f"The window must have 2 to {_PACK_BYTES} bytes.")
    gram_sizes = sorted({max(window // 4, 1), window * 7 // 8, window})
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(to_utf8_bytes()))
    rows = docs.select(
        passthrough, id_key, F.hash(to_utf8_bytes()), to_utf8_bytes()
    ).toDF("carried", *_KEY_COLUMNS, "text")
    texts = rows.drop("carried")
    num_windows = F.length("text").cast("long") - window + 1

    anchors = map_batches(
        texts,
        partial(_extract_anchors, window, gram_sizes[0]),
        f"{_SPAN_SCHEMA}, anchor long",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), *_any_value_aggregates(*_KEY_COLUMNS, "start", "end")
    )
    candidates = _find_affected_texts(
        texts.withColumn("windows", num_windows), anchor_counts.filter("n = 1")
    )

    initial_columns = {"start": F.lit(0), "copies": F.lit(1)}
    segments = _join_span_bounds(texts, candidates, "inner").withColumns(
        initial_columns
    )
    runs = _deduplicate_runs(segments, window, gram_sizes, max_anchor_runs)
    partitioned = runs.repartition("anchor").sortWithinPartitions("anchor")
    unique_spans = map_batches(
        partitioned, partial(_find_unique_spans, window), _SPAN_SCHEMA
    )

    marked = _join_span_bounds(
        rows,
        _find_affected_texts(
            candidates, unique_spans.union(_explode_spans(candidates))
        ),
        "left",
    )
    return marked.withColumn(
        "unique_edges", F.coalesce("unique_edges", F.array(F.lit(0), num_windows))
    )


def _split_on_repeated_spans(
    text: bytes, unique_edges: list[int], window: int
) -> tuple[list[tuple], list[bytes]]:
    """Return the maximal spans covered by repeated windows and the text segments around them."""
    edges = []
    for start, end in _non_unique_spans(len(text), unique_edges, window):
        if edges and start <= edges[-1]:
            edges[-1] = end
        else:
            edges += [start, end]
    split_points = [0, *edges, len(text)]
    return list(zip(edges[::2], edges[1::2])), [
        text[a:b] for a, b in zip(split_points[::2], split_points[1::2])
    ]


def _remove_repeated_bytes(window: int, texts: pa.Array, unique_edges: pa.Array):
    rows = []
    for text, edges in zip(texts.to_pylist(), unique_edges.to_pylist()):
        removed, segments = _split_on_repeated_spans(text, edges, window)
        rows.append((len(text), removed, b"".join(segments)))
    return list(zip(*rows))


def _remove_repeated_characters(window: int, texts: pa.Array, unique_edges: pa.Array):
    cleaned_texts = []
    for text, edges in zip(texts.to_pylist(), unique_edges.to_pylist()):
        removed, segments = _split_on_repeated_spans(text, edges, window)
        valid_segments = (
            segment.decode(errors="ignore").encode() for segment in segments
        )
        cleaned_texts.append(b"".join(valid_segments) if removed else text)
    return [cleaned_texts]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, max_anchor_runs: int = MAX_ANCHOR_RUNS
) -> DataFrame:
    """Remove repeated passages, returning (doc_id, n_bytes, removed, kept) for each input row.

    A UTF-8 byte is removed if it lies in a ``window``-byte substring that also occurs elsewhere, in
    the same text or another. Every occurrence is removed. ``removed`` lists the maximal half-open
    spans and ``kept`` holds the remaining bytes, which may begin or end mid-character.

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a
    separate text regardless of its ID, so duplicate rows count as repeats of each other.
    ``max_anchor_runs`` limits how much a task sorts at once and does not affect the result.
    """
    marked = _with_unique_span_bounds(docs, F.col("doc_id"), window, max_anchor_runs)
    schema = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    cleaned = with_arrow_columns(
        marked, partial(_remove_repeated_bytes, window), schema, "text", "unique_edges"
    )
    return cleaned.select(
        F.col("carried").alias("doc_id"), "n_bytes", "removed", "kept"
    )


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all rows and columns.

    Partially removed characters are dropped to keep the UTF-8 valid. Null text stays null.
    """
    row = F.struct("*").withField("text", F.when(F.isnotnull("text"), ""))
    marked = _with_unique_span_bounds(docs, row, window, MAX_ANCHOR_RUNS)
    remove_repeats = partial(_remove_repeated_characters, window)
    cleaned = with_arrow_columns(
        marked, remove_repeats, "rest binary", "text", "unique_edges"
    )
    text = F.when(F.isnotnull("carried.text"), F.col("rest").cast("string"))
    return cleaned.select(F.col("carried").withField("text", text).alias("row")).select(
        "row.*"
    )
