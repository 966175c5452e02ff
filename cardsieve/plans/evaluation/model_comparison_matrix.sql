SELECT metric, max(metric_value) FILTER (model = 'lr') AS lr,
    max(metric_value) FILTER (model = 'rf') AS rf, max(metric_value) FILTER (model = 'xgb') AS xgb,
    first(model ORDER BY metric_value DESC, model) AS best_model, test_rows, test_fraud_rows
FROM {{model_metrics}}
GROUP BY metric, test_rows, test_fraud_rows
