WITH segments AS (
    SELECT model, fraud, flagged,
        unnest(['category', 'state', 'merchant', 'amount_bucket']) AS dimension,
        coalesce(unnest([category, state, merchant, {{amount_bucket amount}}]), '(none)') AS segment
    FROM (SELECT *, {{finite amt}} AS amount FROM {{model_votes}})
), matrices AS (
    SELECT dimension, segment, model, count(*) FILTER (fraud AND flagged) AS tp,
        count(*) FILTER (NOT fraud AND flagged) AS fp,
        count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM segments GROUP BY dimension, segment, model
)
SELECT * FROM {{with_alert_rates matrices}}
