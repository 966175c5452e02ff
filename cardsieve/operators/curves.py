"""ROC and precision-recall curves, and the areas under them.

The input is a long-format table of (model, score, label). Rows are first counted per distinct
score, which collapses ties before the shuffle. Cumulative counts are then computed per score
band, so that no task sorts more than its share of a model's scores.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numbers import nan_to_null, safe_divide
from cardsieve.functions.verdicts import LIVE_LABEL, MODELS
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.frames import create_small_frame, alias_columns, stack_rows
from cardsieve.operators.ordering import (
    cut_points,
    with_running_totals,
    with_value_band,
)
from cardsieve.schemas import TEXT, build_schema
from cardsieve.session import stored

SCORE_COLUMNS = {model: f"{model}_score" for model in MODELS}


def unpivot_scores(
    scored_df: DataFrame,
    label_col: str = LIVE_LABEL,
    score_cols: Mapping[str, str] = SCORE_COLUMNS,
) -> DataFrame:
    """Unpivot labelled rows to (model, score, label), dropping null and NaN scores."""
    rows = (
        {"model": F.lit(m), "score": nan_to_null(F.col(c))}
        for m, c in score_cols.items()
    )
    scores_df = filter_labelled(scored_df, label_col).select(
        stack_rows(rows), F.col(label_col).alias("label")
    )
    return scores_df.filter(F.col("score").isNotNull())


def _class_counts() -> list[Column]:
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("legits"),
    ]


def operating_points(scores_df: DataFrame, group_col: str = "model") -> DataFrame:
    """Compute class counts at each distinct score, and cumulative ``tp`` and ``fp`` at or above it.

    Assumes few groups. Scores are scanned once; bands and totals use the materialised counts.
    """
    counts_df = stored(
        scores_df.groupBy(group_col, "score").agg(*_class_counts()), "score-counts"
    )
    boundaries = cut_points(counts_df, "score")
    return with_running_totals(
        with_value_band(counts_df, "score", boundaries, descending=True),
        {"point_no": F.lit(1), "tp": F.col("frauds"), "fp": F.col("legits")},
        order_by=[F.desc("score")],
        group_by=[group_col],
        overall={"fraud_rows": "tp", "legit_rows": "fp"},
        few_groups=True,
    )


def _precision() -> Column:
    return safe_divide(F.col("tp"), F.col("tp") + F.col("fp"))


def curve_points(scores_df: DataFrame) -> DataFrame:
    """Return each model's ROC and precision-recall points, numbered by descending score."""
    return operating_points(scores_df).select(
        "model",
        "point_no",
        "score",
        "tp",
        "fp",
        safe_divide(F.col("tp"), F.col("fraud_rows")).alias("recall"),
        safe_divide(F.col("fp"), F.col("legit_rows")).alias("false_positive_rate"),
        _precision().alias("precision"),
    )


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of correctly ranked fraud-legit pairs; ties count as half."""
    concordant_pairs = F.sum(F.col("legits") * (F.col("tp") - F.col("frauds") / 2))
    return _capped_ratio(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("legits")
    )


def _capped_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio capped at 1 to guard against accumulated floating-point error."""
    return F.least(safe_divide(numerator, denominator), F.lit(1.0))


def exact_auc(scores_df: DataFrame, group_col: str = "model") -> DataFrame:
    """Compute class counts, ROC AUC and average precision (``pr_auc``) per group."""
    agg_exprs = {
        "fraud_rows": F.sum("frauds"),
        "legit_rows": F.sum("legits"),
        "distinct_scores": F.count("*"),
        "roc_auc": _roc_auc(),
        "pr_auc": _capped_ratio(F.sum(F.col("frauds") * _precision()), F.sum("frauds")),
    }
    return (
        operating_points(scores_df, group_col)
        .groupBy(group_col)
        .agg(*alias_columns(agg_exprs))
    )


def fill_missing_models(
    metrics_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Add a row of zeros for each model that had no valid score."""
    models_df = create_small_frame(
        metrics_df.sparkSession,
        [{"model": m} for m in models],
        build_schema(model=TEXT),
    )
    return models_df.join(metrics_df, "model", "left").fillna(0)


def binned_auc(
    scored_df: DataFrame,
    label_col: str = LIVE_LABEL,
    score_cols: Mapping[str, str] = SCORE_COLUMNS,
    num_quantiles: int = 500,
) -> DataFrame:
    """Approximate ROC AUC and trapezoidal PR AUC using ``2 * num_quantiles + 1`` bins.

    Both curves only gain area where recall rises, so the bins are split at quantiles of the
    *fraud* scores, regardless of class imbalance. Each quantile gets its own bin, which separates
    tied scores from neighbouring values. Only bin counts are shuffled, not individual scores.
    """
    input_cols = list(score_cols.values())
    bin_cols = {m: f"_bin_{m}" for m in score_cols}
    # Adding zero normalises -0.0 to 0.0; otherwise they would fall into different bins.
    labelled_df = filter_labelled(scored_df, label_col).select(
        label_col, *((F.col(s) + 0.0).alias(s) for s in input_cols)
    )
    probabilities = [step / num_quantiles for step in range(num_quantiles + 1)]
    fraud_quantiles = labelled_df.filter(F.col(label_col) == 1).approxQuantile(
        input_cols, probabilities, 0.1 / num_quantiles
    )
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *quantiles,
                *(math.nextafter(q, math.inf) for q in quantiles),
            }
        )
        for quantiles in fraud_quantiles
    ]
    bucketizer = Bucketizer(
        inputCols=input_cols, outputCols=list(bin_cols.values()), handleInvalid="keep"
    )
    binned_df = bucketizer.setSplitsArray(splits).transform(labelled_df)
    valid_bins = {
        bin_cols[m]: F.when(~F.isnan(s), F.col(bin_cols[m]))
        for m, s in score_cols.items()
    }
    grouped_bins = unpivot_scores(
        binned_df.withColumns(valid_bins), label_col, bin_cols
    ).groupBy("model", "score")

    score_window = Window.partitionBy("model").orderBy(F.desc("score"))
    points_df = (
        grouped_bins.agg(*_class_counts())
        .withColumns(
            {
                "tp": F.sum("frauds").over(score_window),
                "fp": F.sum("legits").over(score_window),
            }
        )
        .withColumn(
            "earlier", F.coalesce(F.lag(_precision()).over(score_window), _precision())
        )
    )
    trapezoid_sum = F.sum(F.col("frauds") * (F.col("earlier") + _precision()) / 2)
    auc_df = points_df.groupBy("model").agg(
        F.sum(F.col("frauds") + F.col("legits")).alias("scored_rows"),
        _roc_auc().alias("roc_auc"),
        F.when(
            F.sum("legits") > 0, _capped_ratio(trapezoid_sum, F.sum("frauds"))
        ).alias("pr_auc_trapezoid"),
    )
    return fill_missing_models(auc_df, list(score_cols))
