"""Command-line jobs for the corpus operators: ``python -m cardsieve.llm <job> ...``.

Inputs are Parquet tables. Each job writes to a new output path and returns what it wrote.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.cli import run_job
from cardsieve.errors import JobError
from cardsieve.llm import (
    class_model,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    warc,
)
from cardsieve.llm.queries import MIX_REPEATS, NUM_SHARDS
from cardsieve.session import stored
from cardsieve.sinks.tables import create_table
from cardsieve.sources import files


def _read_parquet(
    spark: SparkSession, path: str, description: str = "The table of documents"
) -> DataFrame:
    files.require_path(spark, path, description)
    return spark.read.parquet(path)


def _require_new_output(spark: SparkSession, output: str) -> None:
    """Fail fast if the output path already exists."""
    if files.exists(spark, output):
        raise JobError(f"{output} exists already; name a new location.")


def _parse_weights(text: str) -> dict[str, float]:
    try:
        pairs = (part.rsplit("=", 1) for part in text.split(","))
        return {source: float(weight) for source, weight in pairs}
    except ValueError:
        raise JobError(
            f"Weights are written as in web=3,books=2, not as {text!r}."
        ) from None


def archive_pages(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Write (page_id, url, html) rows as WARC files, with revisit records for duplicate payloads."""
    return warc.write_archives(
        _read_parquet(spark, pages, "The table of pages"), output
    )


def salvage_archives(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Write the valid records and corrupt byte ranges found in WARC files, and return the ranges."""
    files.require_path(spark, archives, "The folder of archives")
    return warc.get_corrupt_ranges(
        create_table(warc.scan_archives(spark, archives), output)
    )


def train_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Fit and save a quality classifier from a table of (doc_id, quality) labels."""
    _require_new_output(spark, output)
    labels_df = _read_parquet(spark, labels, "The table of labels")
    quality.fit_quality(_read_parquet(spark, documents), labels_df).save(spark, output)


def filter_quality(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Keep the documents that a saved quality classifier accepts."""
    files.require_path(spark, model, "A trained quality classifier")
    classifier = quality.QualityModel.load(spark, model)
    return create_table(
        quality.drop_low_quality(_read_parquet(spark, documents), classifier), output
    )


def train_language_model(
    spark: SparkSession,
    documents: str,
    output: str,
    classes: int = class_model.NUM_CLASSES,
) -> None:
    """Fit and save a class-based bigram language model."""
    _require_new_output(spark, output)
    class_model.fit_class_model(_read_parquet(spark, documents), classes).save(
        spark, output
    )


def score_perplexity(
    spark: SparkSession, documents: str, model: str, output: str
) -> DataFrame:
    """Write each document's probability and perplexity under a saved language model."""
    language_model = class_model.ClassModel.load(spark, model)
    return create_table(
        class_model.score_texts(_read_parquet(spark, documents), language_model), output
    )


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = near_duplicates.MinHashConfig.shingle_words,
) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id in each near-duplicate group."""
    _require_new_output(spark, output)
    config = near_duplicates.MinHashConfig(shingle_words)
    deduplicated = near_duplicates.drop_near_duplicates(
        _read_parquet(spark, documents), config
    )
    return create_table(deduplicated, output)


def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    window: int = repeated_passages.WINDOW_BYTES,
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once in the corpus."""
    _require_new_output(spark, output)
    cleaned = repeated_passages.without_repeated_passages(
        _read_parquet(spark, documents), window
    )
    return create_table(cleaned, output)


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    cut_spans: bool = False,
) -> DataFrame:
    """Drop documents that overlap a benchmark, or only the matched spans if ``cut_spans`` is set."""
    _require_new_output(spark, output)
    transform = (
        decontamination.remove_spans if cut_spans else decontamination.drop_contaminated
    )
    benchmark_df = _read_parquet(spark, benchmark, "The benchmark")
    return create_table(
        transform(_read_parquet(spark, documents), benchmark_df), output
    )


def fingerprint(
    spark: SparkSession,
    documents: str,
    output: str,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Write each document's SimHash and its neighbour count within Hamming distance ``radius``."""
    _require_new_output(spark, output)
    fingerprints = stored(
        simhash.compute_fingerprints(_read_parquet(spark, documents)), "simhash"
    )
    return create_table(simhash.with_neighbour_counts(fingerprints, radius), output)


def count_tokens(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> DataFrame:
    """Write per-document byte and token counts using a local ``.model`` or ``.json`` tokenizer."""
    counts = token_counts.with_token_counts(_read_parquet(spark, documents), tokenizer)
    return create_table(counts.select("doc_id", "n_bytes", "n_tokens"), output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_repeats: int = MIX_REPEATS,
) -> DataFrame:
    """Sample a ``share`` of the total word count, using source weights such as ``web=3,books=2``."""
    _require_new_output(spark, output)
    mixed = mixing.mix(
        _read_parquet(spark, documents), _parse_weights(weights), share, max_repeats
    )
    return create_table(mixed, output)


def shard(
    spark: SparkSession,
    documents: str,
    map_folder: str,
    output: str,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write size-balanced shards using a folder's slot map, and return their row and byte counts."""
    _require_new_output(spark, output)
    docs_with_slots = sharding.with_slot(_read_parquet(spark, documents))
    assigned = sharding.assign_shards(docs_with_slots, shards, map_folder)
    sharding.write_shards(assigned, output)
    by_shard = spark.read.schema(assigned.schema).parquet(output).groupBy("shard")
    return by_shard.agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    ).orderBy("shard")


JOBS = {
    "archive-pages": archive_pages,
    "salvage-archives": salvage_archives,
    "train-quality": train_quality,
    "filter-quality": filter_quality,
    "train-language-model": train_language_model,
    "score-perplexity": score_perplexity,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-repeats": cut_repeats,
    "decontaminate": decontaminate,
    "fingerprint": fingerprint,
    "count-tokens": count_tokens,
    "mix": mix,
    "shard": shard,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus job and return the exit status."""
    return run_job(
        "cardsieve.llm", "Jobs that prepare a text corpus on Spark.", JOBS, argv
    )
