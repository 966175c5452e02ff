SELECT trans_num, train.uses AS train_rows, test.uses AS test_rows,
    list_has_all(train.labels || test.labels, [0, 1]) AS label_conflict
FROM (SELECT trans_num, count(*) AS uses, list(is_fraud) AS labels FROM card_train GROUP BY ALL) train
    JOIN (SELECT trans_num, count(*) AS uses, list(is_fraud) AS labels FROM card_test GROUP BY ALL) test
    USING (trans_num)
WHERE trans_num <> ''
