"""Encode features as numeric vectors for the models.

An encoding is fitted in two narrow scans, one for moments and one for value counts; the
moments of all one-hot slots are derived from the counts. Unlike a pipeline of indexer, one-hot
encoder and scaler, it accepts empty strings and all-null columns, and a missing value cannot turn
a mean into NaN.

The saved JSON lists the most frequent categories of each categorical feature. Any number of
unlisted categories are kept in a vocabulary table, and their indices are looked up with a join.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate, groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import moments
from cardsieve.operators import features
from cardsieve.operators.categories import build_frequency_index, value_counts
from cardsieve.operators.frames import (
    collection_literal,
    unpivot_features,
    with_codegen_barrier,
    create_small_frame,
    alias_columns,
)
from cardsieve.schemas import INT, LONG, NUMBER, TEXT, build_schema
from cardsieve.session import run_concurrently, stored
from cardsieve.sources import files

LISTED_VALUES = 100

_DOUBLE_ARRAY = "array<double>"

SLOT_SCHEMA = build_schema(
    slot=INT,
    feature=TEXT,
    feature_value=TEXT,
    missing_rows=LONG,
    mean=NUMBER,
    deviation=NUMBER,
)


@dataclass(frozen=True)
class FeatureSlot:
    """One element of the feature vector, scaled as ``(value - centre) / unit`` (0 if unit is 0).

    Equally frequent categories have identical slots, which are run-length encoded with ``repeats``.
    """

    mean: float
    deviation: float
    missing_rows: int = 0
    centre: float = 0.0
    unit: float = 1.0
    repeats: int = 1

    def scale(self, value):
        """Scale a number or a numeric column."""
        return (value - self.centre) * (1 / self.unit) if self.unit else 0.0


def _one_hot_array(place: Column, width: int) -> Column:
    """One-hot encode index ``place`` by slicing a literal, keeping generated code size constant."""
    template = collection_literal([0.0] * width + [1.0] + [0.0] * width, _DOUBLE_ARRAY)
    return F.slice(template, width + 1 - place, width)


@dataclass(frozen=True)
class Block:
    """The vector slots that encode one feature.

    A 'number' block has one slot and imputes nulls with the mean. A categorical feature has
    ``size`` training categories indexed from 0, and unseen values get index ``size``. An 'index'
    block holds that index in one slot. A 'one_hot' block has one slot per training category, plus
    an optional slot for unseen values. ``listed`` maps the most frequent categories to indices.
    """

    feature: str
    kind: str
    runs: list[FeatureSlot]
    size: int = 0
    listed: dict[str, int] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return sum(slot.repeats for slot in self.runs)

    @property
    def slots(self) -> list[FeatureSlot]:
        return [slot for slot in self.runs for _ in range(slot.repeats)]

    @property
    def joined_place(self) -> str | None:
        """The name of the joined category index column, or None if all categories are listed."""
        return f"_place_of_{self.feature}" if self.size > len(self.listed) else None

    def place_in_list(self) -> Column:
        """Return the value's position in ``listed``, or ``len(listed)`` if it is unlisted."""
        position = F.array_position(
            collection_literal(list(self.listed), "array<string>"), F.col(self.feature)
        )
        return F.pmod(position.cast("int") - 1, F.lit(len(self.listed) + 1))

    def place(self) -> Column:
        """Return the category index of each row's value."""
        if self.joined_place:
            return F.coalesce(self.joined_place, F.lit(self.size))
        return self.place_in_list()

    def number(self, scaled: bool) -> Column:
        """Return the single encoded value of a 'number' or 'index' block."""
        (slot,) = self.runs
        if self.kind == "number":
            value = F.coalesce(self.feature, F.lit(slot.mean))
        else:
            value = self.place().cast("double")
        return F.lit(slot.scale(value)) if scaled else value

    def flags(self, scaled: bool) -> Column:
        """Return the encoded array of a 'one_hot' block."""
        index, width = self.place(), self.width
        if not scaled or all((slot.centre, slot.unit) == (0, 1) for slot in self.runs):
            return _one_hot_array(index, width)
        scaled_zeros, scaled_ones = (
            collection_literal([s.scale(bit) for s in self.slots], _DOUBLE_ARRAY)
            for bit in (0, 1)
        )
        prefix = F.slice(scaled_zeros, 1, index)
        suffix = F.slice(scaled_zeros, index + 2, width)
        return F.concat(prefix, F.slice(scaled_ones, index + 1, 1), suffix)

    def listed_flags(self) -> Column:
        """One-hot encode the listed categories only."""
        return _one_hot_array(self.place_in_list(), len(self.listed))

    def digits(self) -> list[Column]:
        """Binary-encode an unlisted training category's 1-based index; other values are all 0."""
        if not self.joined_place:
            return []
        is_unlisted = self.place_in_list() == len(self.listed)
        code = F.coalesce(F.when(is_unlisted, F.col(self.joined_place) + 1), F.lit(0))
        return [
            F.getbit(code, F.lit(i)).cast("double")
            for i in range(self.size.bit_length())
        ]

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of this block's part of the sparse vector and ``weights``."""
        if self.kind != "one_hot":
            return self.number(scaled=True) * weights[0]
        return F.get(collection_literal([*weights, 0.0], _DOUBLE_ARRAY), self.place())

    def described(self) -> list[tuple[int, str | None, FeatureSlot]]:
        """Return each slot's index, category and statistics, excluding unlisted categories."""
        if self.kind != "one_hot":
            return [(0, None, self.runs[0])]
        slots = self.slots
        unseen_slots = dict.fromkeys(range(self.size, self.width))
        value_by_index = {
            index: value for value, index in self.listed.items()
        } | unseen_slots
        return [(index, value, slots[index]) for index, value in value_by_index.items()]

    def rescaled(self, centred: bool, unit=lambda slot: slot.deviation) -> "Block":
        """Return a copy that divides each slot by ``unit(slot)``, optionally centring it first."""
        runs = [
            replace(s, centre=s.mean if centred else 0.0, unit=unit(s))
            for s in self.runs
        ]
        return replace(self, runs=runs)


@dataclass(frozen=True)
class Encoding:
    """A fitted feature vector layout, with scaling parameters for every slot."""

    blocks: list[Block]
    vocabulary: DataFrame | None = None

    @property
    def width(self) -> int:
        return sum(block.width for block in self.blocks)

    @property
    def _starts(self) -> list[tuple[Block, int]]:
        return list(
            zip(self.blocks, accumulate((b.width for b in self.blocks), initial=0))
        )

    @property
    def joined_places(self) -> dict[str, str]:
        """A mapping from each index column added by ``with_places`` to its feature."""
        return {b.joined_place: b.feature for b in self.blocks if b.joined_place}

    def with_places(self, rows: DataFrame) -> DataFrame:
        """Join category indices from the vocabulary for features with unlisted categories."""
        for index_col, feature in self.joined_places.items():
            lookup_df = self.vocabulary.filter(F.col("feature") == feature)
            lookup_df = lookup_df.select("feature_value", "value_index").toDF(
                "_value", index_col
            )
            rows = rows.join(lookup_df, F.col(feature) == F.col("_value"), "left").drop(
                "_value"
            )
        return rows

    def with_columns(self, rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add encoded columns, temporarily joining the category indices they depend on."""
        return self.with_places(rows).withColumns(columns).drop(*self.joined_places)

    def _concatenated(self, scaled: bool, encode_one_hot) -> Column:
        arrays = []
        for is_one_hot, blocks in groupby(
            self.blocks, key=lambda block: block.kind == "one_hot"
        ):
            if is_one_hot:
                arrays += map(encode_one_hot, blocks)
            else:
                arrays.append(F.array(*(block.number(scaled) for block in blocks)))
        return F.concat(*arrays)

    def array(self, scaled: bool) -> Column:
        """Return the full feature vector as a numeric array without nulls."""
        return self._concatenated(scaled, lambda block: block.flags(scaled))

    def with_arrays(self, rows: DataFrame) -> DataFrame:
        """Add the unscaled array as ``features`` and the scaled array as ``scaled_features``."""
        rows = with_codegen_barrier(
            self.with_columns(rows, {"features": self.array(scaled=False)})
        )
        return self.with_columns(rows, {"scaled_features": self.array(scaled=True)})

    def tree_vector(self, scaled: bool = False) -> Column:
        """Build the feature vector for tree models. Requires the columns from ``with_places``.

        MLlib's tree learners keep every slot of every row in memory, even for sparse vectors.
        Only listed categories are therefore one-hot encoded; rarer ones are binary-encoded at the
        end. Unlike a single index, the bits stay distinct when the learner bins its inputs.
        """
        slots = self._concatenated(scaled, Block.listed_flags)
        bits = [bit for block in self.blocks for bit in block.digits()]
        return array_to_vector(F.concat(slots, F.array(*bits)) if bits else slots)

    def tree_inputs(self) -> list[tuple[Column, int | None]]:
        """Return a compact ``tree_vector``, with one column per feature and one per encoded bit.

        One-hot blocks are ``(active index, size)`` pairs. Single slots are ``(value, None)``.
        """
        inputs = [
            (
                (b.place_in_list(), len(b.listed))
                if b.kind == "one_hot"
                else (b.number(False), None)
            )
            for b in self.blocks
        ]
        return inputs + [(bit, None) for block in self.blocks for bit in block.digits()]

    def tree_slot_names(self) -> list[str]:
        """Return the slot names of ``tree_vector``, such as 'amount' or 'merchant_category_food'.

        The binary-encoded slots of a feature share one name.
        """
        names = []
        for block in self.blocks:
            one_hot_names = [f"{block.feature}_{value}" for value in block.listed]
            names += one_hot_names if block.kind == "one_hot" else [block.feature]
        return names + [
            f"{b.feature} (rarer values)" for b in self.blocks for _ in b.digits()
        ]

    def with_sparse_vector(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the full sparse feature vector, with scaled numeric and unscaled one-hot slots."""
        block_by_col = {f"_part_{i}": block for i, block in enumerate(self.blocks)}
        inputs = {
            c: b.place() if b.kind == "one_hot" else b.number(True)
            for c, b in block_by_col.items()
        }
        rows = with_codegen_barrier(self.with_columns(rows, inputs))
        for col_name, block in block_by_col.items():
            if block.kind == "one_hot":
                # Declare the cardinality in metadata so that fitting the encoder needs no scan.
                metadata = {"ml_attr": {"type": "nominal", "num_vals": block.size + 1}}
                rows = rows.withMetadata(col_name, metadata).withColumnRenamed(
                    col_name, "_place"
                )
                has_unseen_slot = block.width > block.size
                encoder = OneHotEncoder(
                    inputCol="_place", outputCol=col_name, dropLast=not has_unseen_slot
                )
                rows = encoder.fit(rows).transform(rows).drop("_place")
        rows = VectorAssembler(
            inputCols=list(block_by_col), outputCol=output_col
        ).transform(rows)
        return rows.drop(*block_by_col).withMetadata(
            output_col, {"ml_attr": {"num_attrs": self.width}}
        )

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the sparse vector's dot product with ``weights``, without building the vector."""
        return sum(
            b.weighted_sum(weights[offset : offset + b.width])
            for b, offset in self._starts
        )

    def for_scaled_slots(
        self, weights: Sequence[float], intercept: float
    ) -> tuple[list, float]:
        """Convert a linear model on the sparse vector into one on the fully scaled vector."""
        scaled_weights = list(weights)
        for block, offset in self._starts:
            for index, slot in enumerate(
                block.slots if block.kind == "one_hot" else [], offset
            ):
                scaled_weights[index] = weights[index] * slot.unit
                intercept += weights[index] * slot.centre
        return scaled_weights, intercept

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one ``SLOT_SCHEMA`` row per slot. Assumes categories are indexed by frequency."""
        rows = [
            {"slot": offset + index, "feature": block.feature, "feature_value": value}
            | asdict(slot)
            for block, offset in self._starts
            for index, value, slot in block.described()
        ]
        slots_df = create_small_frame(spark, rows, SLOT_SCHEMA)
        for block, offset in self._starts:
            if block.joined_place:
                index = F.col("value_index")
                is_unlisted = (F.col("feature") == block.feature) & (
                    index >= len(block.listed)
                )
                unlisted_df = self.vocabulary.filter(is_unlisted).withColumn(
                    "missing_rows", F.lit(0)
                )
                slots_df = slots_df.union(
                    unlisted_df.withColumn("slot", index + offset).select(
                        *slots_df.columns
                    )
                )
        return slots_df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoding to a new version folder."""
        if self.vocabulary is not None:
            self.vocabulary.write.parquet(f"{folder}/vocabulary")
        files.write_document(
            spark, f"{folder}/encoding.json", list(map(asdict, self.blocks))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        """Load the encoding from a version folder."""
        saved_blocks = files.read_json(spark, f"{folder}/encoding.json")
        blocks = [
            Block(**b | {"runs": [FeatureSlot(**slot) for slot in b["runs"]]})
            for b in saved_blocks
        ]
        needs_vocabulary = any(block.joined_place for block in blocks)
        return cls(
            blocks,
            spark.read.parquet(f"{folder}/vocabulary") if needs_vocabulary else None,
        )


class _FeatureProfile:
    """What a training table's features look like, and the blocks that can be made of that.

    Values are placed by falling frequency, or else in alphabetical order.
    """

    def __init__(
        self,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        by_frequency: bool,
    ):
        value = F.col("feature_value")
        aggregations = {
            "rows": F.count("*"),
            "present": F.count(value),
            "mean": moments.mean(value),
            "deviation": moments.population_deviation(value),
        }
        numeric_stats, category_counts = run_concurrently(
            df.sparkSession,
            unpivot_features(df, numeric_cols)
            .groupBy("feature")
            .agg(*alias_columns(aggregations))
            .collect,
            value_counts(df, categorical_cols)
            .limit(LISTED_VALUES * len(categorical_cols) + 1)
            .collect,
        )
        self.rows = numeric_stats[0].rows if numeric_stats else 0
        self.by_frequency = by_frequency
        self.numbers = {row.feature: row for row in numeric_stats if row.present}
        self.vocabulary = None
        # Per feature: each listed category's (index, count), and the number of categories per count.
        self.listed: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
        self.frequencies: dict[str, Counter] = defaultdict(Counter)
        if (
            max(Counter(row.feature for row in category_counts).values(), default=0)
            > LISTED_VALUES
        ):
            self._tabulate(df, categorical_cols)
            return
        for feature, category, row_count in sorted(
            category_counts, key=lambda row: (-row[2] * by_frequency, row[1])
        ):
            self.listed[feature][category] = (len(self.listed[feature]), row_count)
            self.frequencies[feature][row_count] += 1

    def _tabulate(self, df: DataFrame, categorical_cols: Sequence[str]) -> None:
        """Build the vocabulary table. For n rows, at most sqrt(2n) distinct counts are collected."""
        category_count = F.col("row_count").cast("double")
        stddev = F.sqrt(
            category_count * (self.rows - category_count) / self.rows / (self.rows - 1)
        )
        index_df = build_frequency_index(df, categorical_cols, self.by_frequency)
        index_df = index_df.withColumns(
            {"mean": category_count / self.rows, "deviation": stddev}
        )
        self.vocabulary = stored(index_df, "vocabulary")
        frequencies_df = self.vocabulary.groupBy("feature", "row_count").count()
        for feature, row_count, num_categories in frequencies_df.collect():
            self.frequencies[feature][row_count] = num_categories
        for feature in categorical_cols:
            categories_df = self.vocabulary.filter(F.col("feature") == feature)
            top_categories = categories_df.orderBy(
                category_count.desc(), "feature_value"
            ).take(LISTED_VALUES)
            for row in sorted(top_categories, key=lambda row: row.value_index):
                self.listed[feature][row.feature_value] = (
                    row.value_index,
                    row.row_count,
                )

    def _slot(self, mean: float, sum_squares: float, **kwargs) -> FeatureSlot:
        """Build a slot from its mean and its sum of squared deviations from the mean."""
        stddev = math.sqrt(sum_squares / (self.rows - 1)) if self.rows > 1 else 0.0
        return FeatureSlot(
            *(x if math.isfinite(x) else 0.0 for x in (mean, stddev)), **kwargs
        )

    def _text_block(self, feature: str, kind: str, runs: list[FeatureSlot]) -> Block:
        index_by_value = {
            value: index for value, (index, _) in self.listed[feature].items()
        }
        return Block(
            feature, kind, runs, self.frequencies[feature].total(), index_by_value
        )

    def number(self, feature: str) -> Block:
        if stats := self.numbers.get(feature):
            sum_squares = stats.present * stats.deviation * stats.deviation
            slot = self._slot(
                stats.mean, sum_squares, missing_rows=self.rows - stats.present
            )
        else:
            slot = self._slot(0.0, 0.0, missing_rows=self.rows)
        return Block(feature, "number", [slot])

    def one_hot(self, feature: str, spare_slot: bool = False) -> Block:
        """Build a one-hot block. Alphabetical slots are never scaled, so they have no moments."""
        counts = self.frequencies[feature] + Counter({0: spare_slot})
        num_rows = max(self.rows, 1)
        count_runs = (
            sorted(counts.items(), reverse=True)
            if self.by_frequency
            else [(0, counts.total())]
        )
        runs = [
            self._slot(n / num_rows, n * (num_rows - n) / num_rows, repeats=run_length)
            for n, run_length in count_runs
        ]
        return self._text_block(feature, "one_hot", runs)

    def index(self, feature: str) -> Block:
        """Build an ordinal block for a low-cardinality feature, indexed alphabetically."""
        values = sorted(self.listed[feature])
        counts = [self.listed[feature][value][1] for value in values]
        mean = sum(index * n for index, n in enumerate(counts)) / max(self.rows, 1)
        sum_squares = sum(n * (index - mean) ** 2 for index, n in enumerate(counts))
        index_by_value = {value: index for index, value in enumerate(values)}
        return Block(
            feature,
            "index",
            [self._slot(mean, sum_squares)],
            len(values),
            index_by_value,
        )


def fit_card_encoding(cards_df: DataFrame) -> Encoding:
    """Fit the standardised card encoding: categories by frequency, plus a slot for unseen ones."""
    profile = _FeatureProfile(
        cards_df, features.CARD_NUMERIC, features.CARD_CATEGORICAL, True
    )
    blocks = [
        *map(profile.number, features.CARD_NUMERIC),
        *(profile.one_hot(name, spare_slot=True) for name in features.CARD_CATEGORICAL),
    ]
    return Encoding(
        [block.rescaled(centred=True) for block in blocks], profile.vocabulary
    )


def fit_forest_encoding(payments_df: DataFrame) -> Encoding:
    """Fit the uncentred payment forest encoding: categories by frequency, ordinal amount bucket."""
    profile = _FeatureProfile(
        payments_df, features.PAYMENT_NUMERIC, features.PAYMENT_CATEGORICAL, True
    )
    blocks = [
        *map(profile.number, features.PAYMENT_NUMERIC),
        profile.one_hot("merchant_category"),
        profile.index("amount_bucket"),
    ]
    return Encoding(
        [block.rescaled(centred=False) for block in blocks], profile.vocabulary
    )


def fit_boosted_encoding(payments_df: DataFrame) -> Encoding:
    """Fit the boosted payment encoding: z-scores, then unscaled alphabetical one-hot slots."""
    profile = _FeatureProfile(
        payments_df, features.PAYMENT_NUMERIC, features.PAYMENT_CATEGORICAL, False
    )
    population_correction = math.sqrt(1 - 1 / max(profile.rows, 1))
    numeric_blocks = (
        profile.number(name).rescaled(
            True, lambda slot: slot.deviation * population_correction or 1.0
        )
        for name in features.PAYMENT_NUMERIC
    )
    one_hot_blocks = map(profile.one_hot, features.PAYMENT_CATEGORICAL)
    return Encoding([*numeric_blocks, *one_hot_blocks], profile.vocabulary)
