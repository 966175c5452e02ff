SELECT merchant, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_rows,
    count(DISTINCT nullif(cc_num, '')) AS cards,
    count(DISTINCT nullif(cc_num, '')) FILTER (is_fraud = 1) AS defrauded_cards
FROM card_train
WHERE merchant IS NOT NULL
GROUP BY merchant
