"""A class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(its class | previous class) * P(word | its class)

Classes are learned by distributed exchange clustering (Uszkoreit and Brants, 2008): Spark counts
the classes adjacent to each word across the corpus, then half of the words are reassigned to the
class that most increases the likelihood. Clustering operates on *units*: either a single word that
occurs at least 20 times, or all rarer words with the same leading and trailing bytes. Every word
therefore has a class, even if it is out of vocabulary. Emissions still use per-word counts.

The number of units is unbounded. Context counts and class assignments are stored in tables with
one row per block of units, and tasks reassign each block's units using the class bigram counts.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import arrays
from cardsieve.llm.frames import (
    selective_join,
    map_batches,
    to_utf8_bytes,
    with_arrow_columns,
)
from cardsieve.llm.neighbours import (
    AFTER,
    BEFORE,
    BLOCK_UNITS,
    REPEAT,
    SIDES,
    BigramShards,
    pack_integers,
    pack_counts,
    unpack_integers,
    unpack_counts,
)
from cardsieve.session import stored
from cardsieve.sinks.tables import create_table
from cardsieve.sources import files

NUM_CLASSES = 32
EXCHANGE_STEPS = 6
SMOOTHING = 0.1
HEAD_VOCAB_SIZE = 1 << 17
_MAX_HEAD_WORD_BYTES = 64
_MAX_CLASSES = 256
_MIN_WORD_UNIT_COUNT = 20
_EXCHANGE_BATCH_SIZE = 64
_MODEL_FILE = "model.json"
_COUNTS_TABLE = "word_counts"
_WORD_SCHEMA = "word binary, count long, own_class int"

# Unit 0, the only member of class 0, is the end token and also the context of the first word.
_AFFIX_UNITS = 4096
_FIRST_WORD_UNIT = 1 + _AFFIX_UNITS
# Hot units have too many neighbours for one task each, so their counting is spread over all tasks.
_HOT_UNITS = _FIRST_WORD_UNIT + 1024


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Only ``word_counts`` grows with the corpus, and it stays distributed."""

    word_counts: DataFrame  # word, count, own_class (null for words in an affix unit)
    head: Broadcast  # the most frequent words and their counts
    class_of_unit: np.ndarray  # covers the end token, affix units and head words
    transitions: np.ndarray  # P(class | previous class), indexed by previous class
    class_mass: np.ndarray  # P(word | class) is (count + smoothing) / class_mass
    texts: int
    tokens: int
    distinct_tokens: int
    smoothing: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. A partially written model cannot be loaded."""
        create_table(self.word_counts, f"{folder}/{_COUNTS_TABLE}")
        scalar_fields = ("texts", "tokens", "distinct_tokens", "smoothing")
        content = {
            "head_words": len(self.head.value[0]),
            "class_of_unit": self.class_of_unit.tolist(),
            "transitions": self.transitions.tolist(),
            "class_mass": self.class_mass.tolist(),
            "totals": {name: getattr(self, name) for name in scalar_fields},
        }
        files.write_document(spark, f"{folder}/{_MODEL_FILE}", content)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ClassModel":
        """Load a model written by ``save``."""
        files.require_path(spark, f"{folder}/{_MODEL_FILE}", "A trained language model")
        content = files.read_json(spark, f"{folder}/{_MODEL_FILE}")
        counts_df = spark.read.schema(_WORD_SCHEMA).parquet(f"{folder}/{_COUNTS_TABLE}")
        return ClassModel(
            counts_df,
            spark.sparkContext.broadcast(
                _get_top_words(counts_df, content["head_words"])
            ),
            np.array(content["class_of_unit"], np.int16),
            np.array(content["transitions"]),
            np.array(content["class_mass"]),
            **content["totals"],
        )


def _count_words(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        partial_counts = []
        for row_slice in arrays.row_slices(batch["text"]):
            words = arrays.split_words(batch["text"][row_slice])
            partial_counts.append(
                pa.table({"word": words.vocabulary, "n": np.bincount(words.ids)})
            )
        grouped = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        for counts in grouped.aggregate([("n", "sum")]).to_batches():
            yield counts["word"], counts["n_sum"]


def _get_top_words(counts_df: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent short words and their counts.

    A plain top-k would send ``limit`` words from every partition to one task, so the minimum
    qualifying count is computed first. A corpus of n tokens has at most sqrt(2n) distinct counts.
    """
    short_words_df = counts_df.filter(F.length("word") <= _MAX_HEAD_WORD_BYTES)
    min_count = 0
    total_words = 0
    histogram = (
        short_words_df.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(limit)
    )
    for min_count, words in histogram:
        if (total_words := total_words + words) >= limit:
            break
    top_df = (
        short_words_df.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
    )
    words, frequencies = top_df.select("word", "count").toArrow().columns
    return words.combine_chunks().cast(pa.large_binary()), frequencies.to_numpy()


def _assign_word_units(counts_df: DataFrame) -> tuple[DataFrame, int]:
    """Assign unit ids to frequent words. Return (word, count, unit) rows and the total unit count.

    Ids follow the head vocabulary order, so a head word's unit can be derived from its rank.
    """
    sort_keys = F.length("word") > _MAX_HEAD_WORD_BYTES, F.desc("count"), "word"
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    frequent_df = (
        counts_df.filter(F.col("count") >= _MIN_WORD_UNIT_COUNT)
        .orderBy(*sort_keys)
        .withColumns(position_cols)
    )
    frequent_df = stored(frequent_df, "own-words")
    offsets = {}
    num_units = _FIRST_WORD_UNIT
    partition_stats_df = frequent_df.groupBy("part").agg(F.min("place"), F.count("*"))
    for partition_id, first_id, num_words in sorted(partition_stats_df.collect()):
        offsets[partition_id], num_units = num_units - first_id, num_units + num_words
    offset_array = np.array(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    unit = F.col("place") + F.get(F.lit(offset_array), "part")
    return frequent_df.select("word", "count", unit.alias("unit")), num_units


def _lookup_units(
    head: Broadcast, head_units: int, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's unit and count. Tail words get their affix unit and 0 until joined."""
    head_words, head_counts = head.value
    ranks = pc.index_in(vocabulary, head_words).fill_null(len(head_words)).to_numpy()
    counts = np.append(head_counts, 0)[ranks]
    data, offsets = arrays.flatten_bytes(vocabulary)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    inner_idx = np.minimum(first_idx + 1, last_idx), np.maximum(last_idx - 1, first_idx)
    affix_idx = np.column_stack([first_idx, *inner_idx, last_idx])
    affix_hashes = arrays.scrambled(
        data[affix_idx].ravel().view("<u4").astype(np.uint64)
    )
    units = _FIRST_WORD_UNIT + ranks
    is_word_unit = (units < head_units) & (counts >= _MIN_WORD_UNIT_COUNT)
    return (
        np.where(
            is_word_unit, units, 1 + (affix_hashes % _AFFIX_UNITS).astype(np.int32)
        ),
        counts,
    )


def _build_unit_sequence(words: arrays.TokenizedTexts, units: np.ndarray) -> np.ndarray:
    """Concatenate the units of all texts, with unit 0 before the first text and after each text."""
    return np.insert(units[words.ids], words.bounds, 0)


def _encode_unit_sequences(
    head: Broadcast, head_units: int, batches: Iterator[pa.RecordBatch]
):
    """Encode texts as unit sequences, using ``head_units + n`` for the row's nth tail word."""
    for batch in batches:
        for row_slice in arrays.row_slices(batch["text"]):
            words = arrays.split_words(batch["text"][row_slice])
            units, counts = _lookup_units(head, head_units, words.vocabulary)
            tail_idx = np.flatnonzero(counts == 0)
            affixes, units[tail_idx] = pack_integers(
                units[tail_idx]
            ), head_units + np.arange(len(tail_idx))
            tail_words = arrays.to_list_array(
                words.vocabulary.take(tail_idx), [len(tail_idx)]
            )
            yield [pack_integers(_build_unit_sequence(words, units))], [
                affixes
            ], tail_words


def _count_unit_bigrams(
    texts_df: DataFrame,
    head: Broadcast,
    head_units: int,
    word_units_df: DataFrame,
    shards: BigramShards,
) -> DataFrame:
    """Count unit bigrams across all texts, resolving the units of tail words with a join."""
    schema = "units binary, affixes binary, tail array<binary>"
    encoded_df = map_batches(
        texts_df, partial(_encode_unit_sequences, head, head_units), schema
    )
    encoded_df = stored(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "word-units"
    )
    tail_words_df = encoded_df.select(
        "row", F.posexplode("tail").alias("place", "word")
    )
    tail_units_df = word_units_df.filter(F.col("unit") >= head_units).select(
        "word", "unit"
    )
    matched_df = (
        selective_join(
            tail_words_df, tail_units_df, ["word"], row_bytes=F.length("word") + 48
        )
        .groupBy("row")
        .agg(F.collect_list(F.struct("place", "unit")).alias("found"))
    )

    def decode_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for units, affixes, matches in zip(
                batch["units"], batch["affixes"], batch["found"]
            ):
                tail_units = unpack_integers(affixes.as_py())
                if matches.is_valid:
                    positions, word_units = matches.values.flatten()
                    tail_units[positions.to_numpy()] = word_units.to_numpy()
                yield np.concatenate([np.arange(head_units), tail_units])[
                    unpack_integers(units.as_py())
                ]

    joined_df = encoded_df.drop("tail").join(matched_df, "row", "left")
    schema = "shard long, counts array<binary>"
    return shards.neighbours(
        map_batches(
            joined_df, lambda batches: shards.deal(decode_sequences(batches)), schema
        )
    )


@dataclass(frozen=True)
class Contexts:
    """Counts of how often each unit follows a class, precedes a class, and follows itself."""

    before: np.ndarray
    after: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(
        cls, indices: np.ndarray, counts: np.ndarray, num_units: int, classes: int
    ) -> "Contexts":
        """Build contexts from a block's sparse counts, indexed by flattened (unit, side, class)."""
        dense_counts = np.zeros((num_units, SIDES, classes))
        dense_counts.ravel()[indices] = counts
        return cls(
            dense_counts[:, BEFORE],
            dense_counts[:, AFTER],
            dense_counts[:, REPEAT].sum(axis=1),
        )

    def class_pairs(self, class_of_unit: np.ndarray) -> np.ndarray:
        """Return the matrix of class bigram counts."""
        classes = self.after.shape[1]
        bigrams = np.diag(np.bincount(class_of_unit, self.repeats, classes))
        np.add.at(bigrams, class_of_unit, self.after)
        return bigrams

    def gains(
        self, class_of_unit: np.ndarray, bigrams: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        """Return the log likelihood of moving each unit to each class, up to a per-unit constant."""
        before = self.before[units]
        after = self.after[units]
        repeats = self.repeats[units]
        rows = np.arange(len(units))
        unit_classes = class_of_unit[units]
        diagonal = np.arange(len(bigrams))
        without_unit = np.repeat(bigrams[None], len(units), axis=0)
        without_unit[rows, unit_classes, :] -= after
        without_unit[rows, :, unit_classes] -= before
        without_unit[rows, unit_classes, unit_classes] -= repeats
        baseline = _x_log_x(without_unit)
        row_gain = _x_log_x(without_unit + after[:, None, :]) - baseline
        column_gain = _x_log_x(without_unit + before[:, :, None]) - baseline
        row_gain[:, diagonal, diagonal] = column_gain[:, diagonal, diagonal] = 0
        within_class = without_unit[:, diagonal, diagonal]
        class_totals = without_unit.sum(axis=2) + before
        diagonal_gain = _x_log_x(
            within_class + before + after + repeats[:, None]
        ) - _x_log_x(within_class)
        unigram_delta = _x_log_x(
            class_totals + (after.sum(axis=1) + repeats)[:, None]
        ) - _x_log_x(class_totals)
        return (
            row_gain.sum(axis=2)
            + column_gain.sum(axis=1)
            + diagonal_gain
            - 2 * unigram_delta
        )

    def exchanged(
        self, class_of_unit: np.ndarray, bigrams: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move each candidate unit to its best class; return the new classes and bigram counts.

        The most frequent units move first, one at a time. Later moves use the updated counts.
        """
        bigrams = bigrams.copy()
        new_classes = class_of_unit.copy()
        candidates = candidates[
            np.argsort(-self.after[candidates].sum(axis=1), kind="stable")
        ]
        splits = [
            *range(1, _EXCHANGE_BATCH_SIZE),
            *range(_EXCHANGE_BATCH_SIZE, len(candidates), _EXCHANGE_BATCH_SIZE),
        ]
        for units in filter(len, np.split(candidates, splits)):
            best_classes = 1 + self.gains(new_classes, bigrams, units)[:, 1:].argmax(
                axis=1
            )
            for sign, unit_classes in ((-1, new_classes[units]), (1, best_classes)):
                np.add.at(bigrams, unit_classes, sign * self.after[units])
                np.add.at(bigrams.T, unit_classes, sign * self.before[units])
                np.add.at(
                    bigrams, (unit_classes, unit_classes), sign * self.repeats[units]
                )
            new_classes[units] = best_classes
        return new_classes, bigrams


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _log_likelihood(bigrams: np.ndarray) -> float:
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def _count_contexts(
    shards: BigramShards,
    neighbours_df: DataFrame,
    assignment_df: DataFrame,
    classes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return each block's classes and context counts, and the global class bigram counts."""
    schema = "block long, classes binary, counts array<binary>, pairs array<long>"

    def merge_counts(partials: pa.Table, block: pa.Table) -> pa.Table:
        unit_classes = np.frombuffer(block["classes"][0].as_py(), np.uint8)
        counts = np.zeros(len(unit_classes) * SIDES * classes, np.int64)
        for packed_counts in partials["counts"]:
            np.add.at(counts, *unpack_counts(packed_counts.as_py()))
        indices = np.flatnonzero(counts)
        bigrams = Contexts.of(
            indices, counts[indices], len(unit_classes), classes
        ).class_pairs(unit_classes)
        block = block.append_column(
            "counts", pa.array([pack_counts(indices, counts[indices])])
        )
        return block.append_column(
            "pairs", pa.array([bigrams.ravel().astype(np.int64)])
        )

    partials = shards.contexts(neighbours_df, assignment_df, classes).groupBy("block")
    merged_df = partials.cogroup(assignment_df.groupBy("block")).applyInArrow(
        merge_counts, schema
    )
    contexts_df = stored(merged_df, "contexts")
    bigrams = np.zeros((classes, classes))
    cells_df = contexts_df.select(F.posexplode("pairs").alias("cell", "n"))
    for cell, count in cells_df.groupBy("cell").sum("n").collect():
        bigrams.flat[cell] = count
    return contexts_df.drop("pairs"), bigrams


def _run_exchange_step(
    contexts_df: DataFrame, bigrams: np.ndarray, subset: slice
) -> DataFrame:
    """Reassign the units in ``subset``; return each block's classes and a ``changed`` flag.

    Block 0 holds the most frequent words and dominates the clustering, so it is processed first.
    The remaining blocks then run in parallel against the updated class bigram counts.
    """

    def reassign_block(
        class_bytes: bytes, counts: list[bytes], initial_bigrams: np.ndarray
    ):
        unit_classes = np.frombuffer(class_bytes, np.uint8)
        contexts = Contexts.of(
            *unpack_counts(counts), len(unit_classes), len(initial_bigrams)
        )
        observed_units = np.flatnonzero(contexts.after.any(axis=1) & (unit_classes > 0))
        return contexts.exchanged(unit_classes, initial_bigrams, observed_units[subset])

    (first_block,) = contexts_df.filter(F.col("block") == 0).collect()
    first_block_classes, new_bigrams = reassign_block(
        first_block["classes"], first_block["counts"], bigrams
    )

    def reassign_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in zip(batch["block"], batch["classes"], batch["counts"]):
                block, old, counts = (value.as_py() for value in row)
                new = (
                    reassign_block(old, counts, new_bigrams)[0]
                    if block
                    else first_block_classes
                ).tobytes()
                yield [block], [new], [new != old]

    schema = "block long, classes binary, changed boolean"
    return stored(map_batches(contexts_df, reassign_batches, schema), "classes")


def _cluster_units(
    shards: BigramShards, neighbours_df: DataFrame, classes: int, steps: int
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering. Return (unit, own_class) rows and their class bigram counts."""

    def assign_round_robin(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for block in batch["id"].to_pylist():
                units = np.arange(
                    block * BLOCK_UNITS, min((block + 1) * BLOCK_UNITS, shards.units)
                )
                unit_classes = np.where(units > 0, 1 + units % (classes - 1), 0)
                yield [block], [unit_classes.astype(np.uint8).tobytes()]

    def explode_blocks(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for block, class_bytes in zip(batch["block"].to_pylist(), batch["classes"]):
                unit_classes = np.frombuffer(class_bytes.as_py(), np.uint8)
                yield block * BLOCK_UNITS + np.arange(len(unit_classes)), unit_classes

    blocks_df = neighbours_df.sparkSession.range(shards.blocks)
    initial_df = stored(
        map_batches(blocks_df, assign_round_robin, "block long, classes binary"),
        "classes",
    )
    (contexts_df, bigrams), num_subsets = (
        _count_contexts(shards, neighbours_df, initial_df, classes),
        2,
    )
    for step in range(steps):
        reassigned_df = _run_exchange_step(
            contexts_df, bigrams, slice(step % num_subsets, None, num_subsets)
        )
        if reassigned_df.filter("changed").isEmpty():
            continue
        new_contexts_df, new_bigrams = _count_contexts(
            shards, neighbours_df, reassigned_df.drop("changed"), classes
        )
        if _log_likelihood(new_bigrams) > _log_likelihood(bigrams):
            contexts_df = new_contexts_df
            bigrams = new_bigrams
        else:
            # Simultaneous moves of neighbours cancelled out their gains, so move fewer per step.
            num_subsets *= 2
    return (
        map_batches(
            contexts_df.drop("counts"), explode_blocks, "unit long, own_class int"
        ),
        bigrams,
    )


def _with_word_class(
    words_df: DataFrame, head: Broadcast, class_of_unit: np.ndarray
) -> DataFrame:
    def classify(vocabulary: pa.Array):
        return [class_of_unit[_lookup_units(head, len(class_of_unit), vocabulary)[0]]]

    words_df = with_arrow_columns(words_df, classify, "word_class int", "word")
    return words_df.withColumn(
        "word_class", F.coalesce("own_class", "word_class")
    ).drop("own_class")


def get_word_classes(model: ClassModel) -> DataFrame:
    """Return every word in the training vocabulary with its count and class."""
    classified_df = _with_word_class(model.word_counts, model.head, model.class_of_unit)
    return classified_df.withColumn("word", F.col("word").cast("string"))


def fit_class_model(
    docs_df: DataFrame,
    classes: int = NUM_CLASSES,
    steps: int = EXCHANGE_STEPS,
    smoothing: float = SMOOTHING,
    head_words: int = HEAD_VOCAB_SIZE,
) -> ClassModel:
    """Count and cluster the words in the corpus, then estimate the model probabilities.

    Emissions add ``smoothing`` to each count and to one unknown word per class. Transitions are
    smoothed towards the class priors with one pseudo-count per class. ``head_words`` limits how
    many counts and classes are broadcast; the rest are joined, so it does not affect accuracy.

    Null texts are treated as empty and duplicate rows all count. Empty input gives a model with
    an empty vocabulary.
    """
    if not 2 <= classes <= _MAX_CLASSES:
        raise ValueError(f"There must be 2 to {_MAX_CLASSES} classes.")
    texts_df = docs_df.select(to_utf8_bytes().alias("text"))
    partial_counts_df = map_batches(texts_df, _count_words, "word binary, count long")
    counts_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    head = docs_df.sparkSession.sparkContext.broadcast(
        _get_top_words(counts_df, head_words)
    )

    head_units = _FIRST_WORD_UNIT + int((head.value[1] >= _MIN_WORD_UNIT_COUNT).sum())
    word_units_df, num_units = _assign_word_units(counts_df)
    shards = BigramShards(
        num_units, _HOT_UNITS, counts_df.agg(F.sum("count")).first()[0] or 0
    )
    neighbours_df = _count_unit_bigrams(
        texts_df, head, head_units, word_units_df, shards
    )
    assignment_df, bigrams = _cluster_units(shards, neighbours_df, classes, steps)

    head_assignment = (
        assignment_df.filter(F.col("unit") < head_units).toArrow().sort_by("unit")
    )
    class_of_unit = head_assignment["own_class"].to_numpy().astype(np.int16)
    classified_df = stored(
        word_units_df.join(assignment_df, "unit").drop("unit"), "word-classes"
    )
    rare_df = counts_df.filter(F.col("count") < _MIN_WORD_UNIT_COUNT)
    counts_df = classified_df.unionByName(rare_df, allowMissingColumns=True)

    vocab_sizes = np.zeros(classes)
    vocab_sizes_df = (
        _with_word_class(counts_df, head, class_of_unit).groupBy("word_class").count()
    )
    for word_class, count in vocab_sizes_df.collect():
        vocab_sizes[word_class] = count
    # Class 0 also emits the end token, and any class with an affix unit also emits an unknown word.
    has_special_token = np.isin(np.arange(classes), class_of_unit[:_FIRST_WORD_UNIT])
    token_counts = bigrams.sum(axis=0)
    class_mass = token_counts + smoothing * (vocab_sizes + has_special_token)
    transitions = (bigrams + classes * class_mass / class_mass.sum()) / (
        token_counts[:, None] + classes
    )
    distinct_tokens = int(vocab_sizes.sum()) + int(token_counts[0] > 0)
    totals = int(token_counts[0]), int(token_counts.sum()), distinct_tokens
    return ClassModel(
        counts_df, head, class_of_unit, transitions, class_mass, *totals, smoothing
    )


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(arrays.sizes_to_offsets(sizes)),
        pa.py_buffer(values.astype(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _make_head_scorer(model: ClassModel):
    """Build a function that scores each text's head words and returns its tail words for joining.

    The function also returns two bytes per token: its provisional class and a tail word flag.
    """
    head = model.head
    class_of_unit = model.class_of_unit
    smoothing = model.smoothing

    def score(texts: pa.Array):
        words = arrays.split_words(texts)
        units, counts = _lookup_units(head, len(class_of_unit), words.vocabulary)
        class_paths, tail_masks = (
            _to_binary_array(_build_unit_sequence(words, values)[1:], words.sizes + 1)
            for values in (class_of_unit[units], counts == 0)
        )
        row_idx = arrays.owners(words.sizes)
        in_tail = (counts == 0)[words.ids]
        log_counts = np.where(counts > 0, np.log10(counts + smoothing), 0.0)[words.ids]
        tail_sizes = np.bincount(row_idx[in_tail], minlength=len(texts))
        tail_words = arrays.to_list_array(
            words.vocabulary.take(words.ids[in_tail]), tail_sizes
        )
        head_part = np.bincount(row_idx, log_counts, len(texts))
        return (
            words.sizes + 1,
            words.sizes - tail_sizes,
            head_part,
            tail_words,
            class_paths,
            tail_masks,
        )

    return score


def _make_class_scorer(model: ClassModel):
    """Build a function that computes the class term of each text's score after the tail join."""
    has_mass = model.class_mass > 0
    log_weights = np.zeros_like(model.transitions)
    log_weights[:, has_mass] = np.log10(
        model.transitions[:, has_mass] / model.class_mass[has_mass]
    )

    def score(class_paths: pa.Array, tail_masks: pa.Array, matches: pa.Array):
        provisional_classes, offsets = arrays.flatten_bytes(class_paths)
        class_ids = provisional_classes.copy()
        tail_idx = np.flatnonzero(arrays.flatten_bytes(tail_masks)[0])
        tail_starts = np.searchsorted(tail_idx, offsets[:-1])
        match_counts = pc.list_value_length(matches).fill_null(0).to_numpy()
        positions, word_classes = np.divmod(matches.flatten().to_numpy(), _MAX_CLASSES)
        class_ids[tail_idx[np.repeat(tail_starts, match_counts) + positions]] = (
            word_classes
        )
        # Every text ends in class 0, which is also the context of the next text's first word.
        return [
            np.bincount(
                arrays.owners(np.diff(offsets)),
                log_weights[np.roll(class_ids, 1), class_ids],
            )
        ]

    return score


def score_texts(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each input row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a
    unigram model with the same smoothing. ``n_known`` counts the tokens seen in training. Rows are
    scored independently, regardless of ``doc_id``. A null text is scored as just the end token.
    """
    schema = "n_tokens long, n_head long, head_part double, tail array<binary>"
    schema += ", path binary, marks binary"
    head_df = with_arrow_columns(
        docs_df.select("doc_id", "text"),
        _make_head_scorer(model),
        schema,
        to_utf8_bytes(),
    )
    head_df = stored(
        head_df.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    # Frequent words never reach this join. Fixed-point integers make the sum order-independent.
    scale = float(1 << 28)
    log_count = F.rint(F.log10(F.col("count") + model.smoothing) * scale).cast("long")
    packed_position_class = F.col("place").cast("long") * _MAX_CLASSES + F.col(
        "own_class"
    )
    tail_df = (
        head_df.select("row", F.posexplode("tail").alias("place", "word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_tail"),
            (F.sum(log_count) / scale).alias("tail_part"),
            F.collect_list(packed_position_class).alias("own"),
        )
    )
    joined_df = (
        head_df.drop("tail")
        .join(tail_df, "row", "left")
        .fillna(0, ["n_tail", "tail_part"])
    )
    joined_df = with_arrow_columns(
        joined_df,
        _make_class_scorer(model),
        "class_part double",
        "path",
        "marks",
        "own",
    )
    n_tokens = F.col("n_tokens")
    known_words = F.col("n_head") + F.col("n_tail")
    word_part = (
        F.col("head_part")
        + F.col("tail_part")
        + (n_tokens - 1 - known_words) * float(np.log10(model.smoothing))
        + float(np.log10(model.texts + model.smoothing))
    )
    base_mass = model.tokens + model.smoothing * (model.distinct_tokens + 1)
    score = word_part + F.col("class_part")
    return joined_df.select(
        "doc_id",
        n_tokens,
        (known_words + int(model.texts > 0)).alias("n_known"),
        (word_part - n_tokens * float(np.log10(base_mass))).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
