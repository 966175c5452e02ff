WITH on_grid AS (
    SELECT model, max(frauds) AS frauds, max({{share 2 * hits / (alerts + frauds)}}) AS grid_f1
    FROM (
        SELECT model, count(*) FILTER (fraud AND score >= threshold) AS hits,
            count(*) FILTER (score >= threshold) AS alerts, count(*) FILTER (fraud) AS frauds
        FROM (SELECT unnest(['lr', 'rf', 'xgb']) AS model, threshold FROM {{threshold_grid}})
            JOIN {{model_votes}} USING (model)
        GROUP BY model, threshold
    )
    GROUP BY model
)
SELECT model, score AS threshold, tp, fp, frauds - tp AS fn,
    {{share 2 * tp / (tp + fp + frauds)}} AS f1_score, grid_f1
FROM {{roc_pr_curve}} JOIN on_grid USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1_score DESC, score) = 1
