WITH rated AS (
    SELECT model, score, fraud,
        avg(fraud::INTEGER) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM {{model_votes}} WHERE score IS NOT NULL
)
SELECT model, count(*) FILTER (fraud) AS fraud_rows, count(DISTINCT score) AS distinct_scores,
    coalesce(avg(precision_here) FILTER (fraud), 0) AS pr_auc
FROM {{all_models}} LEFT JOIN rated USING (model)
GROUP BY model
