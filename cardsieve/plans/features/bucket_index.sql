SELECT amount_bucket, (row_number() OVER (ORDER BY amount_bucket) - 1)::INTEGER AS alphabet_index,
    (list_position(['Low', 'Medium', 'High', 'Very High'], amount_bucket) - 1)::INTEGER
        AS ordinal_index,
    count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows
FROM (SELECT *, {{amount_bucket amount}} AS amount_bucket FROM payment_history)
WHERE isfinite(amount)
GROUP BY amount_bucket
