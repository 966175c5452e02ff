"""Text quality classification with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by the log ratio of their counts
in good and bad texts. A linear model with hinge loss is fitted to these vectors by dual
coordinate descent (Hsieh et al., 2008). Scores depend only on the text.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm import arrays
from cardsieve.llm.frames import (
    selective_join,
    map_batches,
    to_utf8_bytes,
    with_arrow_columns,
)
from cardsieve.session import stored

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_SAMPLE_VALUES = 16_000_000
_SHAPE_FEATURES = 1 << 15
_SAMPLE_LEVELS = 1024
_ROW_OVERHEAD = 64
_SCORE_SLOPE = 3.0

# Character classes used for word shapes. Non-ASCII bytes count as lower-case letters,
# and any other unlisted byte counts as a symbol.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        1
        << next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars or b > 127),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.uint8,
)


def _hash_word_shapes(
    words: arrays.TokenizedTexts, hashes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: its character classes and whether it repeats earlier text.

    Shapes let the model learn all-caps text, symbols and repetition independently of vocabulary.
    """
    data, offsets = arrays.flatten_bytes(words.vocabulary)
    char_classes = _CHAR_CLASS_BY_BYTE[data]
    class_masks = np.bitwise_or.reduceat(char_classes, offsets[:-1]).astype(np.uint64)
    shapes = (class_masks << 16 | char_classes[offsets[1:] - 1].astype(np.uint64) << 8)[
        words.ids
    ]
    shapes[~arrays.changes(words.ids, rows)] |= 1
    starts = words.ngram_starts(4)
    ngram_keys = arrays.ngram_hashes(hashes, 4)[starts] + rows[starts].astype(np.uint64)
    order = np.argsort(ngram_keys)
    seen_before = np.ones(len(starts), bool)
    seen_before[
        np.minimum.reduceat(order, np.flatnonzero(arrays.changes(ngram_keys[order])))
    ] = False
    shapes[starts[seen_before]] |= 2
    return arrays.scrambled(shapes)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, feature) pairs for word 1- and 2-grams and shape 1- to 3-grams."""
    words = arrays.split_words(texts, lower=False)
    hashes = words.hashes()
    rows = arrays.owners(words.sizes)
    feature_groups = (
        (_hash_word_shapes(words, hashes, rows), (1, 2, 3), 0, _SHAPE_FEATURES),
        (hashes, (1, 2), _SHAPE_FEATURES, FEATURES - _SHAPE_FEATURES),
    )
    keys = []
    for token_hashes, ngram_sizes, offset, num_buckets in feature_groups:
        for n in ngram_sizes:
            starts = words.ngram_starts(n)
            feature = offset + (
                (arrays.ngram_hashes(token_hashes, n)[starts] >> 32) * num_buckets >> 32
            )
            keys.append(rows[starts] << FEATURE_BITS | feature.astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.changes(keys)]
    return keys >> FEATURE_BITS, (keys & (FEATURES - 1)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: per-feature log-count ratios and weights, plus the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet table."""
        columns = {
            "feature": np.arange(FEATURES),
            "ratio": self.ratios,
            "weight": self.weights,
        }
        df = spark.createDataFrame(pa.table(columns))
        df.withColumn("bias", F.lit(self.bias)).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        ratios = table["ratio"].to_numpy()
        weights = table["weight"].to_numpy()
        return QualityModel(ratios, weights, table["bias"][0].as_py())


def _extract_feature_lists(texts: pa.Array):
    rows, features = extract_binary_features(texts)
    sizes = np.bincount(rows, minlength=len(texts))
    return arrays.to_list_array(features, sizes), sizes


def _count_features(batches: Iterator[pa.RecordBatch]):
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for features, label in zip(batch["features"], batch["label"].to_pylist()):
            counts[label, features.values.to_numpy()] += 1
    feature_ids = np.flatnonzero(counts.any(axis=0))
    yield feature_ids, counts[0, feature_ids], counts[1, feature_ids]


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    """Compute smoothed log-count ratios over all examples.

    Each task emits, and the driver collects, at most one row per feature.
    """
    partial_counts = map_batches(
        examples, _count_features, "feature long, bad long, good long"
    )
    totals = partial_counts.groupBy("feature").sum("bad", "good").toArrow()
    feature_ids, bad, good = (column.to_numpy() for column in totals.columns)
    bad = bad + smoothing
    good = good + smoothing
    ratios = np.zeros(FEATURES)
    ratios[feature_ids] = np.log(good / good.sum()) - np.log(bad / bad.sum())
    return ratios


def _collect_bounded_sample(
    examples: DataFrame, max_values: int
) -> list[tuple[int, np.ndarray]]:
    """Collect (label, features) for the lowest-hash examples, up to ``max_values`` values in total."""
    bucket = F.floor(F.log2(F.col("draw") + 1.0) * (_SAMPLE_LEVELS / 64))
    bucket_sizes = examples.groupBy(bucket).agg(
        F.sum(F.col("n_features") + _ROW_OVERHEAD)
    )
    max_bucket, total_values = -1, 0
    for bucket_id, size in sorted(bucket_sizes.collect()):
        if (total_values := total_values + size) <= max_values:
            max_bucket = bucket_id
    sample = examples.filter(bucket <= max_bucket).toArrow()
    labels = sample["label"].to_pylist()
    features = sample["features"]
    order = np.lexsort([labels, sample["draw"].to_numpy()]).tolist()
    return [(labels[row], features[row].values.to_numpy()) for row in order]


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    signs: Sequence[int],
    ratios: np.ndarray,
    cost: float,
    max_epochs: int = 30,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise ``|w|^2 / 2 + cost * hinge loss``.

    Each row's vector consists of its L2-normalised feature ratios and a constant 1.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(rows)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            vector = ratios.take(rows[i]) / (norms[i] or 1.0)
            gradient = signs[i] * (weights.take(rows[i]) @ vector + bias) - 1
            dual = min(max(duals[i] - gradient / (2 if norms[i] else 1), 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * vector
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    return weights, float(bias)


def _fit_hinge_model(
    sample: list[tuple], ratios: np.ndarray, cost: float
) -> QualityModel:
    signs = [2 * label - 1 for label, _ in sample]
    rows = [features for _, features in sample]
    if len(set(signs)) < 2:
        return QualityModel(ratios, np.zeros(FEATURES), 0.0)
    return QualityModel(ratios, *dual_coordinate_descent(rows, signs, ratios, cost))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    smoothing: float = 1.0,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> QualityModel:
    """Train on documents whose ``label_col`` in ``labels`` is 0 or 1, joining on doc_id.

    The ratios use every labelled document. The SVM is fitted on a hash-based sample of at most
    ``max_sample_values`` n-grams (64 MB by default), which is independent of partitioning.
    Null IDs, other label values and IDs with conflicting labels are ignored. Duplicate labels
    count once, while duplicate documents each count. Unless both classes are present, every text
    scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    labelled = selective_join(texts, stored(valid_labels, "quality-labels"), ["doc_id"])
    featurized = with_arrow_columns(
        labelled, _extract_feature_lists, "features array<int>, n_features long", "text"
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "n_features"), 1).alias(
        "draw"
    )
    examples = stored(
        featurized.select(sample_hash, "label", "features", "n_features"),
        "quality-examples",
    )

    ratios = _log_count_ratios(examples.select("label", "features"), smoothing)
    model = _fit_hinge_model(
        _collect_bounded_sample(examples, max_sample_values), ratios, cost
    )
    # Arrow would otherwise hold on to the sample's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (a sigmoid of the margin) and ``predicted`` (1 if score >= 0.5, else 0).

    Each row is scored independently on its full text. Null or blank text is scored using only
    the intercept.
    """
    sc = docs.sparkSession.sparkContext
    bias = model.bias
    broadcast_tables = sc.broadcast((model.ratios * model.weights, model.ratios**2))

    def score_batch(texts: pa.Array):
        rows, features = extract_binary_features(texts)
        dot_products, squared_norms = (
            np.bincount(rows, table[features], len(texts))
            for table in broadcast_tables.value
        )
        margins = (
            dot_products / np.sqrt(np.where(squared_norms > 0, squared_norms, 1.0))
            + bias
        )
        return [0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)]

    scored = with_arrow_columns(docs, score_batch, "score double", to_utf8_bytes())
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep only the rows classified as high quality, leaving their columns unchanged."""
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", F.col("row.text"))
    return with_quality(rows, model).filter("predicted = 1").select("row.*")
