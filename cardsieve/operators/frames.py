"""DataFrame utilities shared by the other operators."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

BROADCAST_ROWS = 10_000


def collection_literal(value, data_type: DataType | str) -> Column:
    """Encode a list or mapping as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_small_frame(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a fitted model's parameters."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(collection_literal(rows, ArrayType(schema)))
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that expands each input row into the given rows."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def unpivot_features(
    frame: DataFrame, feature_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the given feature columns into (feature, feature_value) rows.

    Grouping these by feature is faster than a wide aggregation: Spark skips whole-stage code
    generation for an aggregate of more than 100 fields.
    """
    return frame.unpivot(list(id_cols), list(feature_cols), "feature", "feature_value")


def computed_once(frame: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that downstream filters can use without re-evaluating its expression.

    Predicate pushdown inlines a regular column's expression into every filter. Wrapping it in
    a generator, which yields exactly one row per input row, blocks the pushdown.
    """
    return frame.withColumn(name, F.explode(F.array(costly)))


def with_codegen_barrier(frame: DataFrame) -> DataFrame:
    """Force downstream operators into a separate generated method, leaving the rows unchanged.

    Spark fuses consecutive projections into one Java method. The JVM does not JIT-compile methods
    over 8,000 bytes, so they run at least ten times slower. A one-row generator ends the method.
    """
    return computed_once(frame, "_fence", F.lit(True)).drop("_fence")


def broadcast_if_small(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows; larger inputs shuffle as usual."""
    return (
        F.broadcast(frame) if frame.limit(max_rows + 1).count() <= max_rows else frame
    )


def deduplicate_by_key(
    frame: DataFrame,
    key_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Column,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key, chosen by ``agg_func`` (``min_by`` or ``max_by``), and sum ``sum_cols``.

    Unlike a window, partial aggregation reduces every key to one row per task before the shuffle,
    so a skewed key with a third of all rows costs no more than any other.
    """
    value_cols = [name for name in frame.columns if name not in (*key_cols, *sum_cols)]
    sum_exprs = alias_columns({name: F.sum(name) for name in sum_cols})
    deduplicated_df = frame.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), order_by).alias("_row"), *sum_exprs
    )
    return deduplicated_df.select(
        *(f"_row.{name}" if name in value_cols else name for name in frame.columns)
    )


def round_columns(frame: DataFrame, columns: Iterable[str], decimals: int) -> DataFrame:
    """Round the given columns, with ties rounded away from zero."""
    return frame.withColumns({name: F.round(name, decimals) for name in columns})


def records(report_df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries. Use only for reports whose size does not grow with the data."""
    return [row.asDict(recursive=True) for row in report_df.collect()]
