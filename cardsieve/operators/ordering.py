"""Exact ranks, running totals and bottom-k selection without a single-task sort.

An unpartitioned window runs in one task. This module splits the sort order into key ranges called
*bands*: each band is sorted independently, and a single task sums only one row of totals per band.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.errors import UnusableInputError
from cardsieve.operators.frames import alias_columns
from cardsieve.session import checkpoint_frame

BAND = "_band"
MAX_BANDS = 16_384
_SEARCH_BITS = 11
_MAX_COLLECTED_KEYS = 20_000
_FULL_KEY_RANGE = (-(2**63), 2**63 - 1)


def band_count(spark: SparkSession) -> int:
    """Return the number of bands needed to keep every shuffle task busy."""
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )
    return min(4 * num_partitions, MAX_BANDS)


def cut_points(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into bands of roughly equal size.

    They only affect load balancing, never the result, so a 10% sample is enough.
    """
    num_bands = band_count(df.sparkSession)
    probabilities = [step / num_bands for step in range(1, num_bands)]
    return df.sample(0.1, seed=0).approxQuantile(
        column, probabilities, 0.25 / num_bands
    )


def with_value_band(
    df: DataFrame, column: str, boundaries: Sequence[float], descending: bool = False
) -> DataFrame:
    """Assign bands by bucketing a numeric column; each boundary is an inclusive lower bound."""
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    banded = Bucketizer(splits=splits, inputCol=column, outputCol=BAND).transform(df)
    band = F.coalesce(F.col(BAND).cast("int"), F.lit(0))
    return banded.withColumn(BAND, -band if descending else band)


def with_hash_band(df: DataFrame, row_hash: Column) -> DataFrame:
    """Assign bands from the leading bits of a 64-bit hash, which are uniformly distributed."""
    num_bits = (band_count(df.sparkSession) - 1).bit_length()
    return df.withColumn(BAND, F.shiftright(row_hash, 64 - num_bits))


def with_range_band(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Assign bands by range partitioning on any sort order.

    Spark samples the range boundaries, so a checkpoint is needed to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by)
    return checkpoint_frame(partitioned.withColumn(BAND, F.spark_partition_id()))


def with_running_totals(
    banded: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    overall: Mapping[str, str] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add cumulative sums per group, up to and including the current row.

    ``banded`` needs a band column that increases with ``order_by``. ``totals`` maps output names
    to the values to sum; summing ``lit(1)`` gives the row's rank. ``overall`` maps additional
    output names to the entries of ``totals`` to sum over the whole group. Duplicate keys should
    be aggregated first, since they fall into the same band. Without ``group_by``, or with
    ``few_groups``, the per-band totals are bounded in size and are broadcast.
    """
    keys = [*group_by, BAND]
    group_window = Window.partitionBy(*group_by)
    prior_bands = group_window.orderBy(BAND).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {name: f"_before_{name}" for name in totals}
    offsets = (
        banded.groupBy(*keys)
        .agg(*alias_columns({name: F.sum(value) for name, value in totals.items()}))
        .select(
            *keys,
            *alias_columns(
                {
                    offset_cols[n]: F.coalesce(F.sum(n).over(prior_bands), F.lit(0))
                    for n in totals
                }
            ),
            *alias_columns(
                {
                    name: F.sum(total).over(group_window)
                    for name, total in (overall or {}).items()
                }
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {
        n: F.col(offset_cols[n]) + F.sum(value).over(running_window)
        for n, value in totals.items()
    }
    if few_groups or not group_by:
        offsets = F.broadcast(offsets)
    return (
        banded.join(offsets, keys)
        .withColumns(running)
        .drop(BAND, *offset_cols.values())
    )


class _CutoffSearch:
    """Search state for the cutoff key with exactly ``wanted`` rows of one group at or below it."""

    def __init__(
        self, group: Column, keys: Sequence[Column], wanted: int, rows: int | None
    ):
        self.scope = group
        self.keys = list(keys)
        self.wanted = wanted
        self.low, self.high = self.likely = _FULL_KEY_RANGE
        self.rows = rows or math.inf
        self.chosen = F.lit(False)
        if rows:
            # For uniform keys, the cutoff is within six standard deviations of its expected value.
            fraction = wanted / rows
            margin = 6 * math.sqrt(wanted + 1) / rows
            bounds = (max(fraction - margin, 0), min(fraction + margin, 1))
            self.likely = tuple(
                min(int(bound * 2**64), 2**64 - 1) - 2**63 for bound in bounds
            )

    def candidates(self) -> Column:
        return self.scope & self.keys[0].between(self.low, self.high)

    def band(self) -> Column:
        """Bucket keys into narrow bands over the likely range, clamping outliers to its ends.

        Once few rows remain, each key gets its own band.
        """
        if self.rows <= _MAX_COLLECTED_KEYS:
            return self.keys[0]
        low, high = self.likely
        shift_bits = max((high - low).bit_length() - _SEARCH_BITS, 0)
        return F.shiftright(
            F.least(F.greatest(self.keys[0], F.lit(low)), F.lit(high)), shift_bits
        )

    def narrow(self, histogram: list[tuple[int, int, int]]) -> None:
        """Accept bands that fit the quota and narrow the search to the one containing the cutoff.

        ``histogram`` holds one (min key, max key, row count) tuple per band.
        """
        key = self.keys[0]
        for low, high, row_count in sorted(histogram):
            if row_count > self.wanted:
                self.low, self.high = self.likely = low, high
                self.rows = row_count
                if low == high:
                    self._break_tie()
                return
            self.wanted -= row_count
            if self.wanted == 0:
                self.chosen |= self.scope & (key <= high)
                return
        self.chosen |= self.scope
        self.wanted = 0

    def _break_tie(self) -> None:
        """Continue the search on the next key when several rows tie at the cutoff."""
        key, *self.keys = self.keys
        if not self.keys:
            raise UnusableInputError(
                "Rows cannot be counted off: their ids are not unique."
            )
        self.chosen |= self.scope & (key < self.low)
        self.scope &= key == self.low
        self.low, self.high = self.likely = _FULL_KEY_RANGE


def lowest_keys_condition(
    df: DataFrame,
    keys: Sequence[Column],
    quotas: Mapping[Hashable, int],
    group: Column,
    hashed_group_sizes: Mapping[Hashable, int] | None = None,
) -> Column:
    """Build a predicate matching exactly the ``quotas[g]`` rows of group g with the lowest keys.

    ``keys`` are 64-bit integers that form a unique composite key. Input rows are never shuffled
    or sorted: each scan builds a histogram of about 2,000 key ranges per group, and the next
    considers only the range containing the cutoff. The predicate can then be applied anywhere
    downstream as a plain filter.

    If the keys are hashes, pass each group's size as ``hashed_group_sizes``. The first scan then
    concentrates on the expected cutoff, so a trillion rows take two scans instead of five.
    """
    sizes = hashed_group_sizes or {}
    searches = [
        _CutoffSearch(group.eqNullSafe(g), keys, quota, sizes.get(g))
        for g, quota in quotas.items()
    ]
    while active_searches := [search for search in searches if search.wanted > 0]:
        band_cases = (
            F.when(search.scope, F.array(F.lit(index), search.band(), search.keys[0]))
            for index, search in enumerate(active_searches)
        )
        assignment = F.coalesce(*band_cases)
        histogram = (
            df.filter(reduce(or_, (search.candidates() for search in active_searches)))
            .select(
                assignment[0].alias("cut"),
                assignment[1].alias("band"),
                assignment[2].alias("key"),
            )
            .groupBy("cut", "band")
            .agg(F.min("key"), F.max("key"), F.count("*"))
            .collect()
        )
        for index, search in enumerate(active_searches):
            search.narrow([row[2:] for row in histogram if row.cut == index])
    return reduce(or_, (search.chosen for search in searches))


def lowest_rows(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest unique 64-bit key, numbered from 1 as ``place``.

    A plain top-k sends ``limit`` rows from every input partition to one task. Finding the cutoff
    first leaves only the selected rows to sort, and Parquet can skip the rest of a sorted file.
    """
    selected = df.filter(lowest_keys_condition(df, [key], {True: limit}, F.lit(True)))
    return top_rows(selected, [key], limit)


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered from 1 as ``place``."""
    top = df.orderBy(*order_by).limit(limit)
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
