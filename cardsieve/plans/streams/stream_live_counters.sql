SELECT count(*) AS total_seen, count(*) FILTER (label = 'FRAUD') AS fraud_count,
    count(*) FILTER (label = 'legit') AS legit_count,
    coalesce((20000 * fraud_count + total_seen) // nullif(2 * total_seen, 0), 0) / 100 AS fraud_rate
FROM {{sent_lines}}
