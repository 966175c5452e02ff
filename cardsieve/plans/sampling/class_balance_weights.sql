WITH labels AS (
    SELECT 'card_train' AS source, is_fraud AS label FROM card_train
    UNION ALL SELECT 'card_test', is_fraud FROM card_test
    UNION ALL SELECT 'payment_history', is_fraud::INTEGER FROM payment_history
    UNION ALL SELECT 'wallet_ledger', isfraud FROM wallet_ledger
), counts AS (
    SELECT s.source, count(*) FILTER (label = 1) AS fraud_rows,
        count(*) FILTER (label = 0) AS legit_rows,
        count(l.source) - fraud_rows - legit_rows AS unlabelled_rows
    FROM (SELECT unnest(['card_train', 'card_test', 'payment_history', 'wallet_ledger']) AS source) s
        LEFT JOIN labels l ON l.source = s.source
    GROUP BY s.source
)
SELECT *, {{share 100 * fraud_rows / (fraud_rows + legit_rows)}} AS fraud_pct,
    (fraud_rows + legit_rows) / (2 * greatest(fraud_rows, 1)) AS fraud_weight,
    (fraud_rows + legit_rows) / (2 * greatest(legit_rows, 1)) AS legit_weight,
    legit_rows / greatest(fraud_rows, 1) AS pos_weight,
    least(pos_weight, 25) AS capped_pos_weight, fraud_rows > 0 AS trainable
FROM counts
