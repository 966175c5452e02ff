"""Tune the decision threshold at which each model raises an alert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cardsieve.functions.rates import f1, rate
from cardsieve.functions.times import card_time
from cardsieve.functions.verdicts import (
    DEPLOYED_THRESHOLDS,
    DEFAULT_THRESHOLD,
    LIVE_LABEL,
    MODELS,
    Thresholds,
    model_score,
)
from cardsieve.operators import curves
from cardsieve.operators.balance import filter_labelled
from cardsieve.operators.frames import alias_columns, stack_rows

# The candidate thresholds 0.05, 0.10, ..., 0.60.
GRID = tuple(percent / 100 for percent in range(5, 61, 5))

# The random forest predicts the most probable class, so it needs no threshold.
CALIBRATED_MODELS = ("lr", "xgb")

# Candidate analyst review capacities, in alerts per thousand transactions.
ALERT_BUDGETS = (5, 10, 20, 50)


def sweep_thresholds(
    scored: DataFrame,
    label_col: str = LIVE_LABEL,
    models: Sequence[str] = CALIBRATED_MODELS,
    grid: Sequence[float] = GRID,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute tp, fp, fn and F1 per group, model and threshold in a single aggregation."""
    is_fraud = F.col(label_col) == 1
    scores_by_class = {
        f"{model}_{metric}": F.when(is_class, model_score(model))
        for model in models
        for metric, is_class in (("tp", is_fraud), ("fp", ~is_fraud))
    }
    alert_counts = {
        name: F.expr(f"array({', '.join(f'count_if({name} >= {t!r}d)' for t in grid)})")
        for name in scores_by_class
    }
    totals = (
        filter_labelled(scored, label_col)
        .select(*group_by, label_col, *alias_columns(scores_by_class))
        .groupBy(*group_by)
        .agg(F.count_if(is_fraud).alias("frauds"), *alias_columns(alert_counts))
    )
    per_model = stack_rows(
        {"model": F.lit(m), "tp": F.col(f"{m}_tp"), "fp": F.col(f"{m}_fp")}
        for m in models
    )
    per_threshold = F.inline(
        F.arrays_zip(F.lit(list(grid)).alias("threshold"), "tp", "fp")
    )
    return (
        totals.select(*group_by, "frauds", per_model)
        .select(*group_by, "frauds", "model", per_threshold)
        .withColumn("fn", F.col("frauds") - F.col("tp"))
        .withColumn("f1_score", rate("f1_score"))
        .drop("frauds")
    )


def _best_threshold(f1_score: Column, window: WindowSpec) -> Column:
    """Return the lowest threshold that maximizes F1, or the default if no F1 is positive."""
    sort_key = F.when(f1_score > 0, F.struct(f1_score, -F.col("threshold")))
    return F.coalesce(
        F.max_by("threshold", sort_key).over(window), F.lit(DEFAULT_THRESHOLD)
    )


def calibrate(scored: DataFrame, label_col: str = LIVE_LABEL) -> DataFrame:
    """Sweep thresholds for the linear and boosted models and add each one's ``chosen_threshold``."""
    chosen = _best_threshold(F.col("f1_score"), Window.partitionBy("model"))
    return sweep_thresholds(scored, label_col).withColumn("chosen_threshold", chosen)


def calibrated_thresholds(scored: DataFrame, label_col: str) -> Thresholds:
    """Collect the thresholds chosen by ``calibrate``."""
    chosen = calibrate(scored, label_col).select("model", "chosen_threshold").distinct()
    return Thresholds(**dict(chosen.collect()))


def weekly_backtest(
    scored: DataFrame, thresholds: Thresholds = DEPLOYED_THRESHOLDS
) -> DataFrame:
    """Compute weekly F1 at the threshold calibrated on all prior weeks and at the deployed one.

    Counts are additive across weeks, so one sweep grouped by week is enough. The windows then
    process one row per week and threshold, regardless of traffic volume.
    """
    week_start = F.trunc(card_time(F.col("trans_date_trans_time")).cast("date"), "week")
    scored_with_week = scored.withColumn("week_start", week_start).dropna(
        subset="week_start"
    )
    grid = sorted({*GRID, DEFAULT_THRESHOLD, *map(thresholds.of, CALIBRATED_MODELS)})
    prior_weeks = (
        Window.partitionBy("model", "threshold")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    week_window = Window.partitionBy("week_start", "model")
    threshold = F.col("threshold")
    past_f1 = f1(*(F.sum(metric).over(prior_weeks) for metric in ("tp", "fp", "fn")))
    deployed = F.coalesce(
        *(F.when(F.col("model") == m, thresholds.of(m)) for m in CALIBRATED_MODELS)
    )
    return (
        sweep_thresholds(scored_with_week, grid=grid, group_by=["week_start"])
        .withColumn("past_f1", F.when(threshold.isin(*GRID), past_f1))
        .withColumns(
            {
                "chosen": _best_threshold(F.col("past_f1"), week_window),
                "deployed_f1": F.max(
                    F.when(threshold == deployed, F.col("f1_score"))
                ).over(week_window),
            }
        )
        .filter(threshold == F.col("chosen"))
        .drop("past_f1", "chosen")
    )


def best_exact_thresholds(scored: DataFrame) -> DataFrame:
    """Return each model's F1-optimal threshold among all its scores, alongside its best grid F1."""
    grid_results = (
        sweep_thresholds(scored, models=MODELS)
        .groupBy("model")
        .agg(
            F.max("f1_score").alias("grid_f1"),
            F.max(F.col("tp") + F.col("fn")).alias("to_find"),
        )
    )
    # Unscored frauds are false negatives at every threshold, so use the sweep's fraud total.
    # The broadcast side has one row per model.
    points = (
        curves.operating_points(curves.unpivot_scores(scored))
        .join(F.broadcast(grid_results), "model")
        .withColumns(
            {"threshold": F.col("score"), "fn": F.col("to_find") - F.col("tp")}
        )
        .withColumn("f1_score", rate("f1_score"))
    )
    point = F.struct("threshold", "tp", "fp", "fn", "f1_score", "grid_f1")
    best_point = F.max_by(point, F.struct("f1_score", -F.col("threshold")))
    return (
        points.groupBy("model").agg(best_point.alias("best")).select("model", "best.*")
    )


def budget_thresholds(
    scored: DataFrame,
    budgets: Sequence[int] = ALERT_BUDGETS,
    relative_error: float = 0.0001,
) -> DataFrame:
    """Estimate each model's threshold for each alert budget, given in alerts per thousand rows.

    The first scan estimates the thresholds; the second counts exactly what they would flag.
    """
    scores = scored.select(
        LIVE_LABEL, *(model_score(model).alias(model) for model in MODELS)
    )
    probabilities = [1 - budget / 1000 for budget in budgets]
    quantiles = scores.approxQuantile(list(MODELS), probabilities, relative_error)

    def build_alert_metrics(model: str, budget: int, threshold: float | None) -> Column:
        is_alert = F.col(model) > F.lit(threshold)
        metrics = {
            "model": F.lit(model),
            "budget_per_mille": F.lit(budget),
            "scored_rows": F.count(model),
            "threshold": F.lit(threshold).cast("double"),
            "alerts": F.count_if(is_alert),
            "frauds_caught": F.count_if(is_alert & (F.col(LIVE_LABEL) == 1)),
        }
        return F.struct(*alias_columns(metrics))

    alert_metrics = [
        build_alert_metrics(model, budget, threshold)
        for model, thresholds in zip(MODELS, quantiles)
        for budget, threshold in zip(budgets, thresholds or [None] * len(budgets))
    ]
    results = scores.agg(F.array(*alert_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return results.filter(F.col("scored_rows") > 0)
