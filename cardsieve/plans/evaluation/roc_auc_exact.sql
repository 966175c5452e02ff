-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT model, fraud, rank() OVER (PARTITION BY model ORDER BY score)
        + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mean_rank
    FROM {{model_votes}} WHERE score IS NOT NULL
), sums AS (
    SELECT model, count(*) FILTER (fraud) AS fraud_rows, count(*) FILTER (NOT fraud) AS legit_rows,
        sum(mean_rank) FILTER (fraud) - fraud_rows * (fraud_rows + 1) / 2 AS pairs_won
    FROM {{all_models}} LEFT JOIN ranked USING (model)
    GROUP BY model
)
SELECT model, fraud_rows, legit_rows, {{share pairs_won / (fraud_rows * legit_rows)}} AS roc_auc
FROM sums
