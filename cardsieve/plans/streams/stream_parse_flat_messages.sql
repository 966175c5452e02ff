SELECT message_id, received_at, body ->> 'transaction_id' AS transaction_id,
    body ->> 'cc_num' AS cc_num, body ->> 'trans_num' AS trans_num,
    body ->> 'trans_date_trans_time' AS trans_date_trans_time,
    {{json_integer body -> 'unix_time'}} AS unix_time, body ->> 'merchant' AS merchant,
    body ->> 'category' AS category, {{json_number body -> 'amt'}} AS amt,
    body ->> 'first' AS "first", body ->> 'last' AS "last", body ->> 'gender' AS gender,
    body ->> 'dob' AS dob, body ->> 'city' AS city, body ->> 'state' AS state,
    body ->> 'zip' AS zip, {{json_integer body -> 'city_pop'}} AS city_pop,
    {{json_number body -> 'lat'}} AS lat, {{json_number body -> 'long'}} AS long,
    {{json_number body -> 'merch_lat'}} AS merch_lat,
    {{json_number body -> 'merch_long'}} AS merch_long,
    TRY_CAST({{json_integer body -> 'actual_is_fraud'}} AS INTEGER) AS actual_is_fraud
FROM (SELECT *, {{json_object payload}} AS body FROM card_messages)
WHERE (body ->> 'transaction_id') IS NOT NULL
