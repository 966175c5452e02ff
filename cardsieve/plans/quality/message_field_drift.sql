WITH layout AS (
    SELECT ['transaction_id', 'cc_num', 'trans_num', 'trans_date_trans_time', 'merchant',
            'category', 'first', 'last', 'gender', 'dob', 'city', 'state', 'zip'] AS texts,
        ['unix_time', 'city_pop', 'actual_is_fraud', 'amt', 'lat', 'long', 'merch_lat',
            'merch_long'] AS numbers
), objects AS (
    SELECT received_at::DATE AS received_date, {{json_object payload}} AS body,
        (SELECT texts FROM layout) AS texts, (SELECT numbers FROM layout) AS numbers
    FROM card_messages WHERE body IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(body) || texts || numbers)) AS field_name FROM objects
), typed AS (
    SELECT received_date, field_name, texts, numbers,
        CASE coalesce(json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), '')
            WHEN '' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type
    FROM fields
)
SELECT received_date, field_name, json_type,
    CASE WHEN NOT list_contains(texts || numbers, field_name) THEN 'unknown'
        WHEN json_type IN ('absent', 'null') THEN 'missing'
        WHEN json_type = 'string' AND list_contains(texts, field_name) THEN 'expected'
        WHEN json_type = 'number' AND list_contains(numbers, field_name) THEN 'expected'
        ELSE 'wrong_type' END AS status,
    count(*) AS message_count
FROM typed
GROUP BY ALL
