"""Confusion matrices and the reports built on them.

All models or policies are evaluated in a single aggregation, so each report scans its input
once and shuffles only a few counters per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import risk
from cardsieve.functions.numbers import finite, finite_or_zero, safe_divide
from cardsieve.functions.rates import (
    ALERT_RATES,
    CONFUSION_COUNTS,
    PERCENTAGES,
    STANDARD_RATES,
    f1,
    rate,
    rate_columns,
)
from cardsieve.functions.times import card_time
from cardsieve.functions.verdicts import (
    DEPLOYED_THRESHOLDS,
    LIVE_LABEL,
    MODELS,
    Thresholds,
    fraud_votes,
    predicts_fraud,
)
from cardsieve.operators import curves
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.categories import with_category_group
from cardsieve.operators.frames import alias_columns, records, round_columns, stack_rows

REPORT_DECIMALS = 4
AUC_METRICS = ("roc_auc", "pr_auc")
COMPARED_METRICS = ("accuracy", "precision", "recall", "f1_score", *AUC_METRICS)
RANKED_METRICS = ("recall", "precision", "f1_score", "pr_auc")
NO_SEGMENT = "(none)"


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str, Column],
    key_col: str = "model",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count tp, fp, tn and fn for each prediction expression, per group of labelled rows.

    Without grouping columns, returns one row per expression even if the input is empty.
    """
    is_fraud = F.col(label_col) == 1
    agg_exprs = {"_frauds": F.count_if(is_fraud), "_legits": F.count_if(~is_fraud)}
    for index, prediction in enumerate(predictions.values()):
        agg_exprs[f"_tp{index}"] = F.count_if(is_fraud & prediction)
        agg_exprs[f"_fp{index}"] = F.count_if(~is_fraud & prediction)

    def build_matrix_row(index: int, name: str) -> dict[str, Column]:
        tp = F.col(f"_tp{index}")
        fp = F.col(f"_fp{index}")
        counts = (tp, fp, F.col("_legits") - fp, F.col("_frauds") - tp)
        return {key_col: F.lit(name), **dict(zip(CONFUSION_COUNTS, counts))}

    totals_df = (
        filter_labelled(df, label_col).groupBy(*group_by).agg(*alias_columns(agg_exprs))
    )
    return totals_df.select(
        *group_by,
        stack_rows(build_matrix_row(*entry) for entry in enumerate(predictions)),
    )


def model_confusion_matrices(
    scored_df: DataFrame,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
    label_col: str = LIVE_LABEL,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the confusion matrix for each of the three models."""
    predictions = {model: predicts_fraud(model, thresholds) for model in MODELS}
    return confusion_matrix(scored_df, label_col, predictions, group_by=group_by)


def model_rates(
    scored_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Return each model's confusion matrix with all derived rates."""
    return model_confusion_matrices(scored_df, thresholds).withColumns(
        rate_columns(*STANDARD_RATES, *PERCENTAGES)
    )


def per_class_report(
    scored_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus the weighted F1, for each model."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COUNTS)
    class_rows = (
        {
            "label": F.lit(label),
            "support": class_tp + class_fn,
            "predicted_rows": class_tp + class_fp,
            "precision": safe_divide(class_tp, class_tp + class_fp),
            "recall": safe_divide(class_tp, class_tp + class_fn),
            "f1_score": f1(class_tp, class_fp, class_fn),
            "weighted_f1": rate("weighted_f1"),
        }
        for label, class_tp, class_fp, class_fn in ((0, tn, fn, fp), (1, tp, fp, fn))
    )
    return model_confusion_matrices(scored_df, thresholds).select(
        "model", stack_rows(class_rows)
    )


def _with_auc(confusion_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    auc_df = curves.exact_auc(scores_df).select("model", *AUC_METRICS)
    row_counts = {
        "test_rows": sum(map(F.col, CONFUSION_COUNTS)),
        "test_fraud_rows": F.col("tp") + F.col("fn"),
    }
    metrics_df = confusion_df.join(auc_df, "model", "left").fillna(
        0.0, list(AUC_METRICS)
    )
    metrics_df = metrics_df.withColumns(row_counts | rate_columns(*STANDARD_RATES))
    return round_columns(metrics_df, (*STANDARD_RATES, *AUC_METRICS), REPORT_DECIMALS)


def model_metrics(
    scored_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Return counts, rates and exact ROC and PR AUC per model, rounded for reporting."""
    return _with_auc(
        model_confusion_matrices(scored_df, thresholds),
        curves.unpivot_scores(scored_df),
    )


def long_model_metrics(scores_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute ``model_metrics`` from long-format (model, score, label) rows with no missing scores."""
    wide_df = scores_df.withColumns(
        {name: F.col("score") for name in curves.SCORE_COLUMNS.values()}
    )
    prediction = F.coalesce(
        *(F.when(F.col("model") == m, predicts_fraud(m, thresholds)) for m in MODELS)
    )
    confusion_df = confusion_matrix(
        wide_df, "label", {"own": prediction}, "vote", ["model"]
    ).drop("vote")
    return _with_auc(curves.fill_missing_models(confusion_df), scores_df)


def scorer_metrics(
    scored_df: DataFrame, label_col: str, score_col: str, prediction_col: str
) -> dict:
    """Summarise a single scorer with the ``model_metrics`` values, weighted F1 and percentages."""
    confusion_df = confusion_matrix(
        scored_df, label_col, {score_col: F.col(prediction_col) == 1}
    )
    metrics_df = _with_auc(
        confusion_df,
        curves.unpivot_scores(scored_df, label_col, {score_col: score_col}),
    ).drop("model")
    extra_metrics = {
        name: F.round(rate(name), REPORT_DECIMALS)
        for name in ("weighted_f1", *PERCENTAGES)
    }
    return records(metrics_df.withColumns(extra_metrics))[0]


def _unpivot_metrics(
    metrics_df: DataFrame, metric_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    return metrics_df.unpivot(
        ["model", *id_cols], list(metric_cols), "metric", "metric_value"
    )


def comparison_matrix(metrics_df: DataFrame) -> DataFrame:
    """Pivot ``model_metrics`` to one row per metric with its best model; ``MODELS`` order breaks ties."""
    count_cols = ("test_rows", "test_fraud_rows")
    agg_exprs = {
        m: F.max(F.when(F.col("model") == m, F.col("metric_value"))) for m in MODELS
    }
    grouped_metrics = _unpivot_metrics(
        metrics_df, COMPARED_METRICS, *count_cols
    ).groupBy("metric", *count_cols)
    best_model = F.coalesce(
        *(F.when(F.col(m) == F.greatest(*MODELS), m) for m in MODELS)
    )
    return grouped_metrics.agg(*alias_columns(agg_exprs)).select(
        "metric", *MODELS, best_model.alias("best_model"), *count_cols
    )


def leaderboard(metrics_df: DataFrame) -> DataFrame:
    """Rank the models in ``model_metrics`` output per metric; tied models share a rank."""
    rank = F.rank().over(Window.partitionBy("metric").orderBy(F.desc("metric_value")))
    ranked_df = _unpivot_metrics(metrics_df, RANKED_METRICS).withColumn("place", rank)
    is_best = (F.col("place") == 1).alias("is_best")
    return ranked_df.select("metric", "model", "metric_value", "place", is_best)


def daily_quality(
    scored_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Compute each model's precision and recall per transaction date."""
    dated_df = scored_df.withColumn(
        "txn_date", card_time(F.col("trans_date_trans_time")).cast("date")
    )
    confusion_df = model_confusion_matrices(
        dated_df.dropna(subset="txn_date"), thresholds, group_by=["txn_date"]
    )
    return confusion_df.withColumns(rate_columns("precision", "recall"))


def segment_quality(
    scored_df: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Evaluate each model by category, state, merchant and amount bucket."""
    dimensions = {name: F.col(name) for name in ("category", "state", "merchant")}
    dimensions["amount_bucket"] = risk.amount_bucket(finite(F.col("amt")))
    segments = stack_rows(
        {"dimension": F.lit(name), "segment": F.coalesce(value, F.lit(NO_SEGMENT))}
        for name, value in dimensions.items()
    )
    segmented_df = scored_df.select(
        LIVE_LABEL, *curves.SCORE_COLUMNS.values(), segments
    )
    confusion_df = model_confusion_matrices(
        segmented_df, thresholds, group_by=["dimension", "segment"]
    )
    return confusion_df.withColumns(rate_columns(*ALERT_RATES))


def policy_quality(
    scored_df: DataFrame,
    category_map_df: DataFrame,
    thresholds: Thresholds = DEPLOYED_THRESHOLDS,
) -> DataFrame:
    """Evaluate alert policies based on the alert rule, the models' votes, or both."""
    signals_df = with_category_group(scored_df, category_map_df).select(
        LIVE_LABEL,
        risk.triggers_alert_rule(
            finite(F.col("amt")), F.col("merchant_category")
        ).alias("rule"),
        fraud_votes(thresholds).alias("votes"),
    )
    rule_triggered = F.col("rule")
    votes = F.col("votes")
    policies = {
        "rule": rule_triggered,
        "any_model": votes >= 1,
        "majority": votes >= 2,
        "all_models": votes >= 3,
        "rule_or_majority": rule_triggered | (votes >= 2),
        "rule_and_majority": rule_triggered & (votes >= 2),
    }
    return confusion_matrix(signals_df, LIVE_LABEL, policies, "policy").withColumns(
        rate_columns(*ALERT_RATES)
    )


def rule_quality(payments_df: DataFrame) -> DataFrame:
    """Evaluate the alert rule per observed amount bucket, with an 'All' row for the grand total."""
    amount = finite_or_zero(F.col("amount"))
    total_label = "All"
    predictions_df = payments_df.select(
        F.col("is_fraud").cast("int").alias("label"),
        risk.amount_bucket(amount).alias("bucket"),
        risk.triggers_alert_rule(amount, F.col("merchant_category")).alias("fires"),
    )
    confusion_df = confusion_matrix(
        predictions_df, "label", {"rule": F.col("fires")}, group_by=["bucket"]
    )
    # A row of zeros guarantees a grand total, which a rollup would omit for empty input.
    zeros_df = payments_df.sparkSession.range(1).select(
        *alias_columns({name: F.lit(0) for name in CONFUSION_COUNTS})
    )
    return (
        confusion_df.unionByName(zeros_df, allowMissingColumns=True)
        .withColumn(
            "amount_bucket",
            F.explode(F.array_compact(F.array("bucket", F.lit(total_label)))),
        )
        .groupBy("amount_bucket")
        .agg(*alias_columns({name: F.sum(name) for name in CONFUSION_COUNTS}))
        .withColumns(rate_columns(*ALERT_RATES))
    )
