"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "ño", "ba", "or", "ish", "ve", "zu"]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row size draw copies score predicted label n_words n_hit item_ids hit_edges n_tokens n_bytes"
    " shard position virtual_slot fingerprint terms bucket centre kept count first digest start"
    " anchor payload content n_near a.b"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random synthetic words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return frame(spark, records, DOCUMENT_SCHEMA).repartition(num_partitions)


def numbered(texts: list[str | None], first: int = 0) -> list[tuple]:
    return list(enumerate(texts, first))


def generate_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII or long text and extreme, null or duplicate ids."""
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (-1, " \t\r\n\x0b\x0c"),
        (-2, "ÉCOLE École école 日本語 😀 nul\x00byte no\xa0break"),
        (-3, generate_text(150_000, seed=901)),
        (-4, "x" * 5_000),
        (None, generate_text(60, seed=902)),
        (None, None),
        (-5, generate_text(70, seed=903)),
        (-5, generate_text(70, seed=903)),
        (-6, generate_text(40, seed=904)),
        (-6, generate_text(41, seed=905)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
