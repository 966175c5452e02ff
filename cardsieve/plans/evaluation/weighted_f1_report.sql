WITH classes AS (
    SELECT model, label, count(*) FILTER (actual_is_fraud = label) AS support,
        count(*) FILTER (flagged::INTEGER = label) AS predicted_rows,
        count(*) FILTER (actual_is_fraud = label AND flagged::INTEGER = label) AS hits
    FROM (SELECT model, unnest([0, 1]) AS label FROM {{all_models}})
        LEFT JOIN {{model_votes}} USING (model)
    GROUP BY model, label
), rated AS (
    SELECT * EXCLUDE (hits), {{share hits / predicted_rows}} AS "precision",
        {{share hits / support}} AS recall,
        {{share 2 * hits / (support + predicted_rows)}} AS f1_score
    FROM classes
)
SELECT *, coalesce(sum(f1_score * support) OVER m / nullif(sum(support) OVER m, 0), 0) AS weighted_f1
FROM rated
WINDOW m AS (PARTITION BY model)
