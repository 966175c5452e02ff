SELECT *, CASE WHEN scored_count = 0 THEN 'lost' WHEN sent_count = 0 THEN 'unlogged'
    WHEN scored_count > sent_count THEN 'scored_more' ELSE 'scored_less' END AS status
FROM (
    SELECT transaction_id, coalesce(sent, 0) AS sent_count, coalesce(scored, 0) AS scored_count
    FROM (SELECT transaction_id, count(*) AS sent FROM {{sent_lines}} GROUP BY transaction_id)
        FULL JOIN (SELECT transaction_id, count(*) AS scored FROM scored_txns GROUP BY ALL)
        USING (transaction_id)
)
WHERE sent_count <> scored_count
