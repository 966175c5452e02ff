"""Tests that physical query plans scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from cardsieve import schemas
from cardsieve.models.card_models import CardModels
from cardsieve.models.encoding import fit_card_encoding
from cardsieve.models.learners import (
    GradientBoostingLearner,
    RandomForestLearner,
    LinearLearner,
    TrainingSet,
)
from cardsieve.models.payment_model import PaymentModel
from cardsieve.operators import cleaning, features, messages, monitoring
from cardsieve.plans.catalog import Catalog
from cardsieve.plans.registry import named_queries
from tests.support import settings

# The JVM interprets larger methods instead of JIT-compiling them, which is at least 10x slower.
JIT_METHOD_LIMIT_BYTES = 8000

# Maximum number of shuffles per query. Aggregations shuffle only partial results.
SHUFFLE_COUNTS = {
    "card_features": 0,
    "payment_features": 0,
    "card_flat_features": 0,
    "external_features": 0,
    "payment_vectors": 0,
    "flat_model_inputs": 0,
    "split_stable": 0,
    "split_stratified": 0,
    "score_verdicts": 0,
    "parse_service_logs": 0,
    "confusion_metrics": 1,
    "weighted_f1_report": 1,
    "segment_error_rates": 1,
    "rule_and_vote_policies": 1,
    "alert_budget_thresholds": 1,
    "delivery_reconciliation": 1,
    "train_test_overlap": 1,
    "ledger_type_profile": 1,
    "amount_quantiles": 1,
    "ingest_audit": 2,
    "merchant_card_reach": 2,
    "message_field_drift": 2,
    "live_feature_drift": 2,
    "threshold_calibration": 2,
    "scoring_delay_quantiles": 2,
    "service_log_tails": 2,
    "threshold_backtest": 3,
    "roc_pr_curve": 3,
    "roc_auc_exact": 5,
    "average_precision": 5,
}


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(spark):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def get_max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_query_stays_within_shuffle_and_jit_limits(spark, awkward_dir, explain, name):
    result_df = named_queries()[name](spark, awkward_dir)
    plan = explain(result_df)
    assert len(re.findall(r"\bExchange ", plan)) <= SHUFFLE_COUNTS[name]
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert get_max_method_size(explain(result_df, "codegen")) < JIT_METHOD_LIMIT_BYTES


@pytest.mark.parametrize("name", ["roc_pr_curve", "batch_summary", "downsample_legit"])
def test_ordered_windows_use_range_buckets(spark, awkward_dir, explain, name):
    windows = re.findall(
        r"Window .*", explain(named_queries()[name](spark, awkward_dir))
    )
    assert windows
    assert all(
        "_band" in window
        for window in windows
        if " ASC " in window or " DESC " in window
    )


@pytest.mark.parametrize("name", ["roc_pr_curve", "roc_auc_exact", "average_precision"])
def test_curves_reuse_materialized_score_counts(spark, awkward_dir, name):
    files = named_queries()[name](spark, awkward_dir).inputFiles()
    assert files and all("score-counts" in path for path in files)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, explain):
    metrics_plan = explain(
        named_queries()["confusion_metrics"](spark, awkward_dir), "formatted"
    )
    assert (
        "struct<actual_is_fraud:int,lr_score:double,rf_score:double,xgb_score:double>"
        in metrics_plan
    )
    assert "PushedFilters: [In(actual_is_fraud, [0,1])]" in metrics_plan
    feed_plan = explain(
        named_queries()["live_prediction_feed"](spark, awkward_dir), "formatted"
    )
    assert "GreaterThanOrEqual(batch_id," in feed_plan
    assert "TakeOrderedAndProject" in feed_plan


def test_filter_does_not_duplicate_json_or_csv_parsing(spark, awkward_dir, explain):
    catalog = Catalog(spark, awkward_dir)
    for df in (
        catalog.card_messages(),
        cleaning.parse_typed_records(catalog.card_lines()),
    ):
        plans = explain(df), explain(df.filter("amt > 5 AND state = 'CA'"))
        assert len({len(re.findall("from_json|from_csv", plan)) for plan in plans}) == 1


def test_message_processing_stays_within_jit_limit(spark, awkward_dir, explain):
    catalog = Catalog(spark, awkward_dir)
    raw_df = cleaning.parse_raw_records(catalog.card_lines())
    envelopes_df = catalog.card_envelopes()
    enriched_df = features.enrich_payments(messages.read_payment_messages(envelopes_df))
    steps = {
        "ingest": cleaning.clean_cards(catalog.card_lines()),
        "flat replay": messages.card_messages(raw_df, "now"),
        "nested replay": messages.payment_messages(
            raw_df, catalog.category_map(), "now"
        ),
        "validation": messages.validate_payments(envelopes_df),
        "enrichment": messages.to_envelopes(
            enriched_df, schemas.ENRICHED_PAYMENT, "message_id"
        ),
    }
    method_sizes = {
        name: get_max_method_size(explain(df, "codegen")) for name, df in steps.items()
    }
    assert max(method_sizes.values()) < JIT_METHOD_LIMIT_BYTES, method_sizes


def test_encoding_and_scoring_stay_within_jit_limit(spark, awkward_dir, explain):
    catalog = Catalog(spark, awkward_dir)
    stump = GradientBoostingLearner(trees=1, depth=1)
    cards_df = features.with_card_features(catalog.cards())
    card_training_set = TrainingSet.as_stored(
        cards_df, "is_fraud", features.CARD_FEATURES
    )
    encoding = fit_card_encoding(card_training_set.rows)
    tree_vector = encoding.tree_vector()
    fitted_models = {
        "lr": LinearLearner().fit(card_training_set, encoding),
        "rf": RandomForestLearner(trees=1, depth=1).fit(card_training_set, tree_vector),
        "xgb": stump.fit(card_training_set, tree_vector, fraud_weight=1.0),
    }
    card_models = CardModels(encoding, fitted_models)
    payments_df = features.with_payment_features(catalog.payments())
    payment_training_set = TrainingSet.of(
        payments_df, "label", features.PAYMENT_FEATURES, ["transaction_id"]
    )
    payment_model = PaymentModel.fit_boosted(
        payment_training_set, stump, fraud_weight=1.0
    )
    live_payments_df = messages.read_payment_messages(catalog.card_envelopes())
    steps = {
        "tree training": card_training_set.examples(tree_vector, fraud_weight=1.0),
        "linear training": encoding.with_sparse_vector(
            card_training_set.rows, "features"
        ),
        "staging": encoding.with_arrays(cards_df),
        "stored cards": card_models.score(catalog.cards()),
        "live cards": monitoring.with_verdicts(
            card_models.score(catalog.card_messages())
        ),
        "stored payments": payment_model.score(payments_df),
        "live payments": payment_model.score(
            features.with_payment_features(live_payments_df)
        ),
        "foreign table": payment_model.score(
            features.map_external_to_payment_features(catalog.external())
        ),
    }
    method_sizes = {
        name: get_max_method_size(explain(df, "codegen")) for name, df in steps.items()
    }
    assert max(method_sizes.values()) < JIT_METHOD_LIMIT_BYTES, method_sizes
    assert not any("Exchange" in explain(df) for df in steps.values())
