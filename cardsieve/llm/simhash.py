"""SimHash fingerprinting and near-duplicate search using only DataFrame functions.

See Charikar (2002) for the fingerprint, and Manku, Jain and Das Sarma (2007) for the hash tables.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.frames import broadcast_if_small
from cardsieve.session import stored

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
KEY_BLOCKS = 3
TILE_SIZE = 512
_MAX_WEIGHT = 12
_HALF_BITS = FINGERPRINT_BITS // 2


def compute_fingerprints(
    docs_df: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of each text.

    The terms are a text's distinct lowercased words. Each bit is a weighted majority vote over
    the term hashes; a tie clears the bit. A term's weight is its length, capped at 12. Length
    approximates rarity without corpus statistics, so identical texts get the same fingerprint
    in every table.

    Null or blank text has fingerprint 0. Rows are deduplicated on text and ``keep_cols``, with
    nulls treated as equal.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key_cols = [f"key_{index}" for index in range(len(keep_cols))]
    terms = F.transform(
        F.array_distinct(F.split(F.lower(text), r"\s+")),
        lambda term: F.struct(
            F.xxhash64(term).alias("bits"),
            F.least(F.length(term), F.lit(_MAX_WEIGHT)).alias("weight"),
        ),
    )
    terms_df = docs_df.select(*keep_cols, F.xxhash64(text), terms).toDF(
        *key_cols, "text_hash", "terms"
    )
    # Pack two counters into each sum: bit i in the low 32 bits and bit i + 32 in the high 32 bits.
    # Neither can overflow, since the total weight is at most the text length.
    bit_sums = [
        F.expr(f"sum(((bits >> {i}) & {1 << _HALF_BITS | 1}) * weight) AS v{i}")
        for i in range(_HALF_BITS)
    ]
    sums_df = (
        terms_df.select(*key_cols, "text_hash", F.inline_outer("terms"))
        .groupBy(*key_cols, "text_hash")
        .agg(F.sum("weight").alias("total"), *bit_sums)
    )
    bit_weights = [f"v{i} & {(1 << _HALF_BITS) - 1}" for i in range(_HALF_BITS)]
    bit_weights += [f"v{i} >> {_HALF_BITS}" for i in range(_HALF_BITS)]
    fingerprint = F.aggregate(
        F.array(*map(F.expr, reversed(bit_weights))),
        F.lit(0).cast("long"),
        lambda acc, weight: F.shiftleft(acc, 1)
        + F.when(2 * weight > sums_df.total, 1).otherwise(0),
    )
    return sums_df.select(*key_cols, fingerprint).toDF(*keep_cols, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return the signed 64-bit mask that selects each hash table's key.

    The bits are split into ``radius + key_blocks`` blocks, with one table per combination of
    ``key_blocks`` blocks. Fingerprints within ``radius`` bits differ in at most ``radius`` blocks,
    so they share a key in at least one table.
    """
    num_blocks = radius + key_blocks
    blocks = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_blocks)
        - (1 << FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = map(sum, combinations(blocks, key_blocks))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]


def find_similar_pairs(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (low, high, distance) once per pair of distinct fingerprints within ``radius`` bits.

    Fingerprints are deduplicated first, so a pair represents all documents with those values.
    Only fingerprints that share a key in some hash table are compared. Skewed keys are split into
    tiles of about ``tile_size`` rows, which are compared in separate tasks. Increasing
    ``key_blocks`` gives more tables with longer keys, which suits a larger corpus. Neither setting
    changes the result. Null fingerprints never match.
    """
    masks = table_masks(radius, key_blocks)
    fingerprint = F.col("fingerprint")
    keys = F.posexplode(
        F.array(*(fingerprint.bitwiseAND(mask) for mask in masks))
    ).alias("table", "key")
    entries_df = (
        fingerprints_df.select(fingerprint)
        .dropna()
        .distinct()
        .select(fingerprint, keys)
    )
    shared_keys_df = (
        entries_df.groupBy("table", "key").count().filter(F.col("count") > 1)
    )
    shared_keys_df = shared_keys_df.select(
        "table", "key", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    entries_df = entries_df.join(
        broadcast_if_small(stored(shared_keys_df, "simhash-keys")), ["table", "key"]
    )
    entries_df = stored(entries_df, "simhash-tables")

    def replicate_across_tiles(
        output_col: str, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        tile_id = F.pmod(F.xxhash64(fingerprint), "tiles").alias(tile_col)
        other_tile_id = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias(
            other_tile_col
        )
        return entries_df.select(
            "table", "key", fingerprint.alias(output_col), tile_id, other_tile_id
        )

    low, high = F.col("low"), F.col("high")
    key_matches = [low.bitwiseXOR(high).bitwiseAND(mask) == 0 for mask in masks]
    first_table = F.coalesce(
        *(F.when(is_match, table) for table, is_match in enumerate(key_matches))
    )
    return (
        replicate_across_tiles("low", "i", "j")
        .join(
            replicate_across_tiles("high", "j", "i").hint("merge"),
            ["table", "key", "i", "j"],
        )
        .filter(
            (low < high)
            & (hamming_distance(low, high) <= radius)
            & (first_table == F.col("table"))
        )
        .select(low, high, hamming_distance(low, high).alias("distance"))
    )


def with_neighbour_counts(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, including exact matches.

    ``fingerprints_df`` is read several times, so it should be materialized first.
    """
    row_counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.count("*").alias("rows")
    )
    pairs_df = stored(
        find_similar_pairs(fingerprints_df, radius).select("low", "high"),
        "simhash-pairs",
    )
    symmetric_df = pairs_df.union(pairs_df.select("high", "low")).toDF(
        "own", "fingerprint"
    )
    neighbours_df = symmetric_df.join(row_counts_df, "fingerprint").select(
        "own", "rows"
    )
    neighbour_counts_df = (
        row_counts_df.filter(F.col("rows") > 1)
        .withColumn("rows", F.col("rows") - 1)
        .union(neighbours_df)
        .groupBy("fingerprint")
        .agg(F.sum("rows").alias("n_near"))
    )
    neighbour_counts_df = broadcast_if_small(
        stored(neighbour_counts_df, "simhash-counts")
    )
    joined_df = fingerprints_df.drop("n_near").join(
        neighbour_counts_df, "fingerprint", "left"
    )
    return joined_df.withColumn("n_near", F.coalesce("n_near", F.lit(0)))
