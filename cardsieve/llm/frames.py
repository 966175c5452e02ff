"""DataFrame helpers that the corpus operators share."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.arrays import row_slices
from cardsieve.session import stored

BROADCAST_BYTES = 32 << 20
# A sieve has 180,000 rows of 16 words at most, which stays within BROADCAST_BYTES.
SIEVE_ROWS, _SIEVE_WORDS = 180_000, 16


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """A text's UTF-8 bytes; null counts as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    frame: DataFrame,
    compute: Callable[..., Sequence],
    fields: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add ``fields``, of which ``compute`` returns one array each for the arrays of ``inputs``.

    The first input is binary and never null. ``compute`` gets about a megabyte of it at a time,
    which bounds its memory. Only the inputs leave the JVM.
    """
    declared = StructType.fromDDL(fields)
    schema = to_arrow_schema(declared)

    def in_slices(*arrays: pa.Array) -> pa.Array:
        parts = [
            compute(*(array[rows] for array in arrays))
            for rows in row_slices(arrays[0])
        ]
        return pa.concat_arrays(
            [_to_record_batch(part, schema).to_struct_array() for part in parts]
        )

    # Declared nondeterministic only so that a later filter does not compute it a second time.
    result = F.arrow_udf(in_slices, declared).asNondeterministic()(*inputs)
    holder = f"fields_{uuid.uuid4().hex}"
    added = {name: F.col(holder)[name] for name in declared.names}
    return frame.withColumn(holder, result).withColumns(added).drop(holder)


def map_batches(
    frame: DataFrame,
    expand: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """Turn each task's batches into rows of ``fields``; ``expand`` yields an array for each."""
    declared = StructType.fromDDL(fields)
    schema = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, schema) for columns in expand(batches))

    return frame.mapInArrow(run, declared)


def coalesce_by_cores(frame: DataFrame) -> DataFrame:
    """The frame in four tasks per core at most, each working through its partitions in turn.

    Shuffle partitions are sized for texts. For a table of ids, opening a file or calling Python
    for each of them would cost more than its rows.
    """
    return frame.coalesce(4 * frame.sparkSession.sparkContext.defaultParallelism)


def materialize_coalesced(frame: DataFrame, purpose: str) -> DataFrame:
    """``stored`` in few files, for tables that are much smaller than the corpus."""
    return stored(coalesce_by_cores(frame), purpose)


def _fits_broadcast(table: DataFrame, row_bytes: Column | int) -> bool:
    return (
        table.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 48) -> DataFrame:
    """A stored table, marked for broadcast if its rows add up to ``BROADCAST_BYTES`` at most.

    A larger one is joined by shuffle, in which adaptive execution splits hot keys.
    """
    return F.broadcast(table) if _fits_broadcast(table, row_bytes) else table


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys may be in a table, and those whose keys are not, without moving any.

    The sieve is a blocked Bloom filter: each key sets three bits of one word. Its size is bounded
    whatever the table holds; more keys only let more rows through.
    """
    values = [F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    spot = F.xxhash64(*values)
    block = F.pmod(F.shiftright(spot, 24), F.lit(SIEVE_ROWS))
    word = F.pmod(F.shiftright(spot, 18), F.lit(_SIEVE_WORDS)).cast("int")
    places = (
        F.pmod(F.shiftright(spot, 6 * n), F.lit(64)).cast("int") for n in range(3)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    mask = reduce(lambda one, other: one.bitwiseOR(other), bits)

    marks = table.select(block.alias("_block"), word.alias("word"), mask.alias("mask"))
    words = (F.expr(f"bit_or(if(word = {n}, mask, 0))") for n in range(_SIEVE_WORDS))
    sieve = F.broadcast(marks.groupBy("_block").agg(F.array(*words).alias("_words")))
    passes = (block == sieve["_block"]) & (
        F.get(sieve["_words"], word).bitwiseAND(mask) == mask
    )
    for value in values:
        passes &= value.isNotNull()
    return rows.join(sieve, passes, "left_semi"), rows.join(sieve, passes, "left_anti")


def selective_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: Column | int = 48,
) -> DataFrame:
    """An inner or left join of heavy rows with a stored table that concerns only some of them.

    A table of ``BROADCAST_BYTES`` at most is broadcast. Of a larger one only a sieve is, so that
    the rows which cannot match stay out of the shuffle.
    """
    if _fits_broadcast(table, row_bytes):
        return rows.join(F.broadcast(table), list(keys), how)
    likely, unmatched = split_by_bloom_filter(rows, table, keys)
    joined = likely.join(table, list(keys), how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def aggregate_for_skew_join(
    frame: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregates by a numeric key, fit to be joined back to rows among which one key is hot.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle.
    Returning the key as an aggregate hides the grouping, so this side gets its own shuffle.
    """
    columns = [column.alias(name) for name, column in aggregates.items()]
    grouped = frame.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *columns).drop("_group")
