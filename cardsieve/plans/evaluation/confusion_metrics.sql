WITH matrices AS (
    SELECT model, count(*) FILTER (fraud AND flagged) AS tp,
        count(*) FILTER (NOT fraud AND flagged) AS fp,
        count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM {{all_models}} LEFT JOIN {{model_votes}} USING (model)
    GROUP BY model
)
SELECT model, tp, fp, tn, fn, {{share (tp + tn) / (tp + fp + tn + fn)}} AS accuracy, "precision",
    recall, {{share 2 * tp / (2 * tp + fp + fn)}} AS f1_score, false_positive_rate,
    {{share fn / (fn + tp)}} AS false_negative_rate, 100 * recall AS catch_rate_pct,
    100 * false_positive_rate AS false_alarm_pct
FROM {{with_alert_rates matrices}}
