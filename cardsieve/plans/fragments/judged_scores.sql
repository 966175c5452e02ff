-- Every scored row with the three votes at the deployed thresholds.
SELECT *, coalesce({{not_nan lr_score}} >= 0.10e0, false)::INTEGER AS lr_prediction,
    coalesce({{not_nan rf_score}} > 0.5e0, false)::INTEGER AS rf_prediction,
    coalesce({{not_nan xgb_score}} >= 0.60e0, false)::INTEGER AS xgb_prediction,
    (lr_prediction IS NOT DISTINCT FROM actual_is_fraud)::INTEGER AS lr_correct,
    (rf_prediction IS NOT DISTINCT FROM actual_is_fraud)::INTEGER AS rf_correct,
    (xgb_prediction IS NOT DISTINCT FROM actual_is_fraud)::INTEGER AS xgb_correct,
    lr_prediction + rf_prediction + xgb_prediction AS votes,
    ['all_legit', 'one_fraud', 'two_fraud', 'all_fraud'][votes + 1] AS agreement
FROM scored_txns
