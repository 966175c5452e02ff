SELECT batch_id, count(*) AS processed_rows, count(*) FILTER (votes > 0) AS flagged_rows,
    count(DISTINCT transaction_id) AS distinct_transactions,
    (sum(processed_rows) OVER (ORDER BY batch_id))::BIGINT AS total_processed,
    (sum(flagged_rows) OVER (ORDER BY batch_id))::BIGINT AS total_flagged
FROM {{judged_scores}}
GROUP BY batch_id
