SELECT message_id, problems = '' AS is_valid, problems
FROM (
    SELECT message_id, CASE WHEN body IS NULL THEN 'payload' ELSE concat_ws(',',
        CASE WHEN {{json_number body -> 'amount'}} IS NULL THEN 'amount' END,
        CASE WHEN json_type(body -> 'card_number') IS DISTINCT FROM 'VARCHAR'
            THEN 'card_number' END,
        CASE WHEN (body ->> 'currency') IS DISTINCT FROM 'USD' THEN 'currency' END,
        CASE WHEN json_type(body -> 'is_fraud') IS DISTINCT FROM 'BOOLEAN' THEN 'is_fraud' END,
        CASE WHEN json_type(place) IS DISTINCT FROM 'OBJECT' THEN 'location' ELSE nullif(concat_ws(',',
            CASE WHEN json_type(place -> 'city') IS DISTINCT FROM 'VARCHAR'
                THEN 'location.city' END,
            CASE WHEN regexp_full_match(place ->> 'country', '[A-Z][A-Z]') IS NOT TRUE
                THEN 'location.country' END,
            CASE WHEN (abs({{json_number place -> 'lat'}}) <= 90) IS NOT TRUE
                THEN 'location.lat' END,
            CASE WHEN (abs({{json_number place -> 'lon'}}) <= 180) IS NOT TRUE
                THEN 'location.lon' END
        ), '') END,
        CASE WHEN json_type(body -> 'merchant') IS DISTINCT FROM 'VARCHAR' THEN 'merchant' END,
        CASE WHEN ((body ->> 'merchant_category') IN (
            'retail', 'food', 'travel', 'entertainment', 'electronics', 'healthcare'
        )) IS NOT TRUE THEN 'merchant_category' END,
        CASE WHEN {{iso_time sent_at}} IS NULL THEN 'timestamp' END,
        CASE WHEN json_type(body -> 'transaction_id') IS DISTINCT FROM 'VARCHAR'
            THEN 'transaction_id' END,
        CASE WHEN json_type(body -> 'user_id') IS DISTINCT FROM 'VARCHAR' THEN 'user_id' END
    ) END AS problems
    FROM (SELECT *, body -> 'location' AS place, body ->> 'timestamp' AS sent_at
        FROM {{payment_objects}})
)
