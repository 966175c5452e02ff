"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark``
tables. All stages but the last return rows of ``docs`` with their columns unchanged. See each
stage's operator for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm import queries
from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.mixing import mix
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.quality import drop_low_quality
from cardsieve.llm.sharding import assign_shards, with_slot
from cardsieve.session import stored, work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects. No-op without both classes."""
    return drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster, and all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times, so that the sources match their target weights."""
    return mix(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_REPEATS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``shard``, ``position`` within that shard, size and virtual slot."""
    return assign_shards(
        with_slot(docs), queries.NUM_SHARDS, work_folder(spark, "slot-maps")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each result."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
