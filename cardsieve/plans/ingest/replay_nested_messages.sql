SELECT line_id, coalesce(cells[17], 'tx_' || line_id) AS transaction_id,
    coalesce(nullif(replace(texts[2], ' ', 'T'), ''), '2025-01-01T00:00:00+00:00') AS "timestamp",
    CASE WHEN texts[3] <> '' THEN 'user_' || texts[3] ELSE texts[7] || '_' || texts[8] END
        AS user_id,
    texts[3] AS card_number, texts[4] AS merchant,
    coalesce(m.merchant_category, lower(texts[5])) AS merchant_category,
    round(numbers[6], 2) AS amount, 'USD' AS currency,
    {'city': texts[10], 'country': 'US', 'lat': numbers[13], 'lon': numbers[14]} AS location,
    says_fraud AS is_fraud
FROM {{replayed_cells}} LEFT JOIN category_map m ON m.category = lower(texts[5])
