"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a sampling hash, ``draw``, that defines a pseudorandom order. Each source is
included for a whole number of full passes, plus one extra copy of the documents whose hash is
below a threshold. The threshold comes from a histogram of word counts by hash, in which only the
boundary bucket is refined. Documents are filtered without being sorted or shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.frames import broadcast_if_small
from cardsieve.operators.frames import collection_literal
from cardsieve.operators.ordering import with_range_band, with_running_totals
from cardsieve.session import stored

# Weights keyed by source, or assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def _size() -> Column:
    word_count = F.regexp_count(
        F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return F.coalesce(word_count, F.lit(0)).cast("long")


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize (doc_id, source, size, draw), where size is the word count (0 for null text)."""
    source = F.col("source").cast("string")
    doc_stats = docs.select(
        "doc_id", source, _size().alias("size"), _sample_hash(seed).alias("draw")
    )
    return stored(doc_stats, "mix-sizes")


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join to a materialized lookup table on ``source`` using null-safe equality."""
    right = broadcast_if_small(
        lookup, 96 + F.coalesce(F.octet_length("source"), F.lit(0))
    )
    right = right.withColumnRenamed("source", "_source")
    return df.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = collection_literal(
            {k: v for k, v in weights.items() if k is not None}, "map<string, double>"
        )
        weight = F.when(F.isnull("source"), weights.get(None, 0)).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    order = [F.col("source").asc_nulls_last()]
    ranked = with_running_totals(
        with_range_band(sources, order), {"rank": F.lit(1)}, order
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight",
        F.get(collection_literal(list(weights), "array<double>"), weight_index),
    )


def _solve_words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Find the scale at which the targets ``min(cap, scale * weight)`` sum to the word budget."""
    scale = 0.0
    while True:
        is_capped = cap <= scale * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (share * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return scale
        scale = next_scale


def _compute_targets(
    doc_stats: DataFrame, weights: Weights, shares: Sequence[float], max_repeats: int
):
    totals = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(_with_weight(totals, weights), "mix-sources")
    cap = F.col("source_size") * float(max_repeats)
    budgets = [
        F.struct(
            F.lit(float(share)).alias("share"),
            F.least(
                cap, _solve_words_per_weight(sources, share, cap) * F.col("weight")
            ).alias("target"),
        )
        for share in sorted(set(shares))
    ]
    targets = sources.select("source", "source_size", F.inline(F.array(*budgets)))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return targets.withColumn("passes", passes)


def _find_boundary_buckets(
    doc_stats: DataFrame, searches: DataFrame, suffix_bits: int
) -> DataFrame:
    """Narrow each search to the bucket where the cumulative word count reaches ``wanted``.

    A search covers the hashes that equal its ``prefix`` after dropping the low ``suffix_bits`` bits.
    """
    histogram = (
        _join_on_source(doc_stats.filter(F.col("size") > 0), searches)
        .filter(F.shiftright("draw", suffix_bits) == F.col("prefix"))
        .withColumn("prefix", F.shiftright("draw", suffix_bits - _BUCKET_BITS))
        .groupBy("source", "share", "wanted", "prefix")
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "share").orderBy("prefix")
    )
    remaining = histogram.withColumn(
        "wanted", F.col("wanted") - (cumulative_words - F.col("words"))
    )
    return remaining.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))


def plan_mix(
    doc_stats: DataFrame,
    weights: Weights,
    shares: Sequence[float],
    max_repeats: int = 2,
) -> DataFrame:
    """Return (source, share, source_size, target, passes, threshold) for each source and budget.

    A budget is a share of the total word count, allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight. Sampled
    word counts are within half a document of their targets, and the sample for a smaller budget
    is a subset of the sample for a larger one.

    Null is treated as a regular source. Sources with no weight or no words contribute nothing.
    Duplicate rows have the same hash, so they are counted separately but sampled together.
    """
    targets = _compute_targets(doc_stats, weights, shares, max_repeats)
    remaining_words = F.col("target") - F.col("passes") * F.col("source_size")
    searches = targets.withColumns(
        {"wanted": remaining_words, "prefix": F.lit(0)}
    ).filter("wanted > 0")
    plan_parts = [targets.withColumn("threshold", F.lit(0).cast("long"))]
    for suffix_bits in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        if searches.isEmpty():
            break
        searches = searches.select("source", "share", "wanted", "prefix")
        buckets = stored(
            _find_boundary_buckets(doc_stats, searches, suffix_bits), "mix-buckets"
        )
        threshold = F.col("low") + (2 * F.col("wanted") >= F.col("words")).cast("long")
        converged = buckets.filter("low = high")
        plan_parts.append(
            converged.select("source", "share", threshold.alias("threshold"))
        )
        searches = buckets.filter("low < high")
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), plan_parts
    )
    agg_cols = [
        F.max(name).alias(name)
        for name in ("source_size", "target", "passes", "threshold")
    ]
    return stored(combined.groupBy("source", "share").agg(*agg_cols), "mix-plan")


def with_copy_counts(doc_stats: DataFrame, plan: DataFrame, share: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the row's sample count for the given budget."""
    joined = _join_on_source(
        doc_stats, plan.filter(F.col("share") == float(share)).drop("share")
    )
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
    return joined.withColumn("copies", copies.cast("int")).drop("passes", "threshold")


def mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the source weights, preserving the input columns.

    See ``plan_mix`` for the sampling rules. The result is independent of partitioning, and empty
    input produces empty output.
    """
    plan = plan_mix(measure_documents(docs, seed), weights, [share], max_repeats)
    hashed_docs = docs.select(
        F.col("source").cast("string"),
        _sample_hash(seed).alias("draw"),
        F.struct("*").alias("row"),
    )
    return with_copy_counts(hashed_docs, plan, share).select(
        F.inline(F.array_repeat("row", "copies"))
    )
