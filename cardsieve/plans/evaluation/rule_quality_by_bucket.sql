WITH judged AS (
    SELECT {{amount_bucket paid}} AS bucket, is_fraud AS fraud,
        coalesce(paid > 3000 OR merchant_category IN ('electronics', 'travel'), false) AS flagged
    FROM (SELECT *, coalesce({{finite amount}}, 0) AS paid FROM payment_history)
    WHERE is_fraud IS NOT NULL
), matrices AS (
    SELECT coalesce(bucket, 'All') AS amount_bucket, count(*) FILTER (fraud AND flagged) AS tp,
        count(*) FILTER (NOT fraud AND flagged) AS fp,
        count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM judged GROUP BY ROLLUP (bucket)
)
SELECT * FROM {{with_alert_rates matrices}}
