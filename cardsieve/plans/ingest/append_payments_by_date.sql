SELECT coalesce(strftime({{iso_time "timestamp"}}, '%Y-%m-%d'), 'unknown') AS event_date,
    count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows,
    coalesce(sum({{finite amount}}), 0) AS total_amount
FROM payment_history
GROUP BY event_date
