"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import class_model, mixing, quality, sharding, warc
from cardsieve.llm.decontamination import mark_contamination
from cardsieve.llm.frames import to_utf8_bytes
from cardsieve.llm.near_duplicates import find_near_duplicate_groups
from cardsieve.llm.repeated_passages import remove_repeated_passages
from cardsieve.llm.token_counts import resolve_tokenizer_path, with_token_counts
from cardsieve.session import stored, work_folder

MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_REPEATS = 2
NUM_SHARDS = 16
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(to_utf8_bytes("doc_id")) % num_folds == fold


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the page index.

    Duplicate payloads are written as revisit records.
    """
    archive_dir = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.scan_archives(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    sized = mixing.measure_documents(read_table(spark, data_dir))
    plan = mixing.plan_mix(sized, MIX_WEIGHTS, [MIX_SHARE], MIX_REPEATS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed = mixing.with_copy_counts(sized, plan, MIX_SHARE)
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    marked = mark_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = class_model.fit_class_model(docs.filter(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes; ``slot`` is the position within a shard."""
    checksum = F.crc32(to_utf8_bytes()).alias("text_crc32")
    slotted = sharding.with_slot(read_table(spark, data_dir))
    slotted = stored(
        slotted.select("doc_id", "size", checksum, "virtual_slot"), "slots"
    )
    return sharding.assign_shards(
        slotted, NUM_SHARDS, work_folder(spark, "slot-maps")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    counted = with_token_counts(
        read_table(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_splices")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing every repeated 200-byte substring."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality classifier on ``docs``, holding out a third of the labels for testing."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality(docs, labels.filter(~_in_fold(1, 3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir)
    scored = quality.with_quality(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )
