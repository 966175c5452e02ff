SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, count(*) AS sent,
    count(*) FILTER (actual_is_fraud = 1) AS fraud_sent, 100 * fraud_sent / sent AS fraud_pct,
    sent / 10 AS per_second
FROM {{stream_parse_flat_messages}}
GROUP BY window_start
