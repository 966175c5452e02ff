WITH labels AS (
    SELECT is_fraud, count(*) AS label_rows, round(label_rows / 5)::BIGINT AS test_rows
    FROM card_train WHERE is_fraud IN (0, 1) GROUP BY is_fraud
), sides AS (
    SELECT is_fraud, unnest(['train', 'test']) AS split,
        unnest([label_rows - test_rows, test_rows]) AS side_rows
    FROM labels
)
SELECT split, sum(side_rows)::BIGINT AS row_count, sum(side_rows * is_fraud)::BIGINT AS fraud_rows,
    100 * fraud_rows / row_count AS fraud_pct
FROM sides
GROUP BY split
HAVING row_count > 0
