"""Card category grouping and categorical value indexing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.frames import (
    broadcast_if_small,
    unpivot_features,
    create_small_frame,
)
from cardsieve.operators.ordering import with_range_band, with_running_totals
from cardsieve.schemas import CATEGORY_MAP

# The card categories that make up each payment category.
CATEGORY_GROUPS = {
    "entertainment": ("entertainment",),
    "food": ("food_dining", "grocery_net", "grocery_pos"),
    "healthcare": ("health_fitness", "personal_care"),
    "retail": (
        "home",
        "kids_pets",
        "misc_net",
        "misc_pos",
        "shopping_net",
        "shopping_pos",
    ),
    "travel": ("gas_transport", "travel"),
}

# Substring replacements, applied in order, for external tables that prefix and combine categories.
CATEGORY_REPLACEMENTS = (
    ("misc_pos", "retail"),
    ("misc_net", "retail"),
    ("shopping_pos", "retail"),
    ("shopping_net", "retail"),
    ("gas_transport", "travel"),
    ("grocery_pos", "food"),
    ("grocery_net", "food"),
)

DEFAULT_GROUP = "retail"


def default_category_map(spark: SparkSession) -> DataFrame:
    """Build a lookup table from ``CATEGORY_GROUPS`` for deployments without a custom mapping."""
    rows = [
        {"category": category, "merchant_category": group}
        for group, categories in CATEGORY_GROUPS.items()
        for category in categories
    ]
    return create_small_frame(spark, rows, CATEGORY_MAP)


def with_category_group(
    df: DataFrame, category_map: DataFrame, into: str = "merchant_category"
) -> DataFrame:
    """Add the group of the lower-cased category, falling back to that category if it is unmapped."""
    lookup_df = category_map.select(
        F.col("category").alias("_listed"), F.col("merchant_category").alias("_group")
    )
    join_key = F.lower("category")
    return (
        df.join(broadcast_if_small(lookup_df), join_key == F.col("_listed"), "left")
        .withColumn(into, F.coalesce("_group", join_key))
        .drop("_listed", "_group")
    )


def apply_category_replacements(category: Column) -> Column:
    """Lower-case the category and apply ``CATEGORY_REPLACEMENTS``."""
    category = F.lower(category)
    for substring, group in CATEGORY_REPLACEMENTS:
        category = F.replace(category, F.lit(substring), F.lit(group))
    return category


def compare_category_groupings(
    df: DataFrame, category_col: str, category_map: DataFrame
) -> DataFrame:
    """Compare each category's group by lookup and by substring replacement, with its row count."""
    counts_df = (
        df.filter(F.col(category_col).isNotNull())
        .groupBy(F.lower(category_col).alias("category"))
        .agg(F.count("*").alias("row_count"))
    )
    replaced = apply_category_replacements(F.col("category"))
    return with_category_group(counts_df, category_map, into="mapped").select(
        "category",
        "mapped",
        replaced.alias("replaced"),
        (F.col("mapped") != replaced).alias("differs"),
        "row_count",
    )


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the rows for each value of each feature in one pass."""
    unpivoted_df = unpivot_features(df, features)
    return unpivoted_df.groupBy("feature", "feature_value").agg(
        F.count("*").alias("row_count")
    )


def build_frequency_index(
    df: DataFrame, features: Sequence[str], most_frequent_first: bool = True
) -> DataFrame:
    """Index each feature's values from 0, breaking ties by code point; unseen values index last."""
    sort_order = [F.col("row_count").desc()] * most_frequent_first + [
        F.col("feature_value").asc()
    ]
    banded_df = with_range_band(value_counts(df, features), sort_order)
    ranked_df = with_running_totals(
        banded_df, {"rank": F.lit(1)}, sort_order, ["feature"], {"values": "rank"}
    )
    return ranked_df.select(
        "feature",
        "feature_value",
        "row_count",
        (F.col("rank") - 1).cast("int").alias("value_index"),
        F.col("values").cast("int").alias("unseen_index"),
    )
