"""Queries that evaluate the deployed models, their thresholds and the alert rule."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import reports
from cardsieve.operators import curves, evaluation, thresholds
from cardsieve.plans.catalog import Catalog
from cardsieve.session import work_folder


def _read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).scored()


def _model_auc(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    auc_df = curves.exact_auc(curves.unpivot_scores(_read_scored(spark, data_dir)))
    return curves.fill_missing_models(auc_df.select("model", *columns))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and derived rates."""
    return evaluation.model_rates(_read_scored(spark, data_dir))


def weighted_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus support-weighted F1."""
    return evaluation.per_class_report(_read_scored(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC over all pairs of fraud and legitimate rows."""
    return _model_auc(spark, data_dir, "fraud_rows", "legit_rows", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision (PR AUC), which suits imbalanced classes."""
    return _model_auc(spark, data_dir, "fraud_rows", "distinct_scores", "pr_auc")


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curve points at every distinct score."""
    return curves.curve_points(curves.unpivot_scores(_read_scored(spark, data_dir)))


def binned_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and trapezoidal PR AUC from score bins to avoid a sort."""
    return curves.binned_auc(_read_scored(spark, data_dir))


def model_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three models on six metrics and also write the result as a JSON report."""
    report_path = f"{work_folder(spark, 'report')}/comparison.json"
    scored_path = Catalog(spark, data_dir).path("scored_txns")
    return reports.compare_stored_scores(spark, scored_path, report_path)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by recall, precision, F1 and average precision."""
    return evaluation.leaderboard(
        evaluation.model_metrics(_read_scored(spark, data_dir))
    )


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rates by category, state, merchant and amount bucket."""
    return evaluation.segment_quality(_read_scored(spark, data_dir))


def rule_quality_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the alert rule finds fraud among stored payments, per amount bucket and in all."""
    return evaluation.rule_quality(Catalog(spark, data_dir).payments())


def rule_and_vote_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six alert policies built from the rule and model votes on the same transactions."""
    catalog = Catalog(spark, data_dir)
    return evaluation.policy_quality(catalog.scored(), catalog.category_map())


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at each grid threshold for the linear and boosted models, and each one's best."""
    return thresholds.calibrate(_read_scored(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly recalibration on prior data against the deployed thresholds."""
    return thresholds.weekly_backtest(_read_scored(spark, data_dir))


def best_threshold_full_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all of each model's scores for the best F1 threshold, which the grid may miss."""
    return thresholds.best_exact_thresholds(_read_scored(spark, data_dir))


def alert_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that keep each model's alert volume within analyst capacity."""
    return thresholds.budget_thresholds(_read_scored(spark, data_dir))
