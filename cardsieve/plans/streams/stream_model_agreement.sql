SELECT agreement, count(votes) AS row_count, count(*) FILTER (actual_is_fraud = 1) AS fraud_rows,
    agreement IN ('one_fraud', 'two_fraud') AS is_disagreement
FROM (SELECT unnest(['all_legit', 'one_fraud', 'two_fraud', 'all_fraud']) AS agreement)
    LEFT JOIN {{judged_scores}} USING (agreement)
GROUP BY agreement
