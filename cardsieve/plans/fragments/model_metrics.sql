-- One row per model and metric, rounded for reports.
SELECT model, tp + fp + tn + fn AS test_rows, tp + fn AS test_fraud_rows,
    unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc', 'pr_auc']) AS metric,
    unnest(list_transform([accuracy, "precision", recall, f1_score, roc_auc, pr_auc],
        lambda value: {{shown_score value}})) AS metric_value
FROM {{confusion_metrics}} JOIN {{roc_auc_exact}} USING (model)
    JOIN {{average_precision}} USING (model)
