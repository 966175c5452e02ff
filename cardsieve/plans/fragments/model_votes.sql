-- One row per labelled scored row and model.
SELECT *, actual_is_fraud = 1 AS fraud, unnest(['lr', 'rf', 'xgb']) AS model,
    unnest([{{not_nan lr_score}}, {{not_nan rf_score}}, {{not_nan xgb_score}}]) AS score,
    unnest([lr_prediction = 1, rf_prediction = 1, xgb_prediction = 1]) AS flagged
FROM {{judged_scores}}
WHERE actual_is_fraud IN (0, 1)
