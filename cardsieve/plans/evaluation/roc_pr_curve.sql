WITH points AS (
    SELECT DISTINCT model, dense_rank() OVER downwards AS point_no, score,
        count(*) FILTER (fraud) OVER downwards AS tp,
        count(*) FILTER (NOT fraud) OVER downwards AS fp,
        count(*) FILTER (fraud) OVER (PARTITION BY model) AS frauds,
        count(*) FILTER (NOT fraud) OVER (PARTITION BY model) AS legits
    FROM {{model_votes}} WHERE score IS NOT NULL
    WINDOW downwards AS (PARTITION BY model ORDER BY score DESC)
)
SELECT model, point_no, score, tp, fp, {{share tp / frauds}} AS recall,
    {{share fp / legits}} AS false_positive_rate, tp / (tp + fp) AS "precision"
FROM points
