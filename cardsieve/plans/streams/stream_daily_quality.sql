WITH matrices AS (
    SELECT {{card_time trans_date_trans_time}}::DATE AS txn_date, model,
        count(*) FILTER (fraud AND flagged) AS tp, count(*) FILTER (NOT fraud AND flagged) AS fp,
        count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM {{model_votes}} WHERE txn_date IS NOT NULL
    GROUP BY txn_date, model
)
SELECT * EXCLUDE (false_positive_rate) FROM {{with_alert_rates matrices}}
