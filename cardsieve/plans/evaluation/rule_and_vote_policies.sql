WITH judged AS (
    SELECT actual_is_fraud = 1 AS fraud, votes, coalesce({{finite amt}} > 3000
        OR coalesce(m.merchant_category, lower(s.category)) IN ('electronics', 'travel'), false)
        AS fires
    FROM {{judged_scores}} s LEFT JOIN category_map m ON m.category = lower(s.category)
    WHERE actual_is_fraud IN (0, 1)
), policies AS (
    SELECT unnest(range(6)) AS place, unnest(['rule', 'any_model', 'majority', 'all_models',
        'rule_or_majority', 'rule_and_majority']) AS policy
), flags AS (
    SELECT fraud, unnest(range(6)) AS place, unnest([fires, votes >= 1, votes >= 2, votes >= 3,
        fires OR votes >= 2, fires AND votes >= 2]) AS flagged
    FROM judged
), matrices AS (
    SELECT policy, count(*) FILTER (fraud AND flagged) AS tp,
        count(*) FILTER (NOT fraud AND flagged) AS fp,
        count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
        count(*) FILTER (fraud AND NOT flagged) AS fn
    FROM policies LEFT JOIN flags USING (place) GROUP BY policy
)
SELECT * FROM {{with_alert_rates matrices}}
