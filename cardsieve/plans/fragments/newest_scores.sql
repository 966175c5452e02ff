-- The judged rows of the given number of newest batches.
SELECT * FROM {{judged_scores}}
WHERE batch_id IN (SELECT DISTINCT batch_id FROM scored_txns ORDER BY batch_id DESC LIMIT @)
