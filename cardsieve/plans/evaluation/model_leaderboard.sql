SELECT metric, model, metric_value,
    (rank() OVER (PARTITION BY metric ORDER BY metric_value DESC))::INTEGER AS place,
    place = 1 AS is_best
FROM {{model_metrics}}
WHERE metric IN ('recall', 'precision', 'f1_score', 'pr_auc')
