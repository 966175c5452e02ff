WITH swept AS (
    SELECT model, threshold, count(*) FILTER (fraud AND score >= threshold) AS tp,
        count(*) FILTER (NOT fraud AND score >= threshold) AS fp,
        count(*) FILTER (fraud) - tp AS fn
    FROM (SELECT unnest(['lr', 'xgb']) AS model, threshold FROM {{threshold_grid}})
        LEFT JOIN {{model_votes}} USING (model)
    GROUP BY model, threshold
)
SELECT *, CASE WHEN max(f1_score) OVER (PARTITION BY model) = 0 THEN 0.5e0
    ELSE first_value(threshold) OVER (PARTITION BY model ORDER BY f1_score DESC, threshold)
    END AS chosen_threshold
FROM (SELECT *, {{share 2 * tp / (2 * tp + fp + fn)}} AS f1_score FROM swept)
