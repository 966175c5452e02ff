SELECT line_id,
    coalesce(nullif(texts[17], ''), nullif(texts[1], ''), 'line-' || line_id) AS transaction_id,
    texts[3] AS cc_num, texts[17] AS trans_num,
    coalesce(nullif(texts[2], ''), '2025-01-01 00:00:00') AS trans_date_trans_time,
    coalesce(TRY_CAST(trunc(numbers[18]) AS BIGINT), 0) AS unix_time,
    texts[4] AS merchant, lower(texts[5]) AS category, numbers[6] AS amt, texts[7] AS "first",
    texts[8] AS "last", upper(texts[9]) AS gender, texts[16] AS dob, texts[10] AS city,
    upper(texts[11]) AS state, texts[12] AS zip,
    coalesce(TRY_CAST(trunc(numbers[15]) AS BIGINT), 0) AS city_pop,
    numbers[13] AS lat, numbers[14] AS long, numbers[19] AS merch_lat, numbers[20] AS merch_long,
    says_fraud::INTEGER AS actual_is_fraud
FROM {{replayed_cells}}
